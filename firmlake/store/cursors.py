"""Cursors that track the processed offset of each ordered input."""

from firmlake.store.location import Location


class Cursors:
    """Named, monotonically increasing offsets, each stored as the highest marker in its folder."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder

    def read(self, name: str) -> int | None:
        """Return the saved offset, or None if there is none yet."""
        return max(map(int, (self._folder / name).names()), default=None)

    def advance(self, name: str, offset: int | None) -> None:
        """Save ``offset`` if it is greater than the saved offset."""
        saved_offset = self.read(name)
        if offset is not None and (saved_offset is None or offset > saved_offset):
            (self._folder / name).add_file(str(offset))

    def start_of_feed(self, name: str) -> int | None:
        """Return the feed's starting offset, up to which changes count as applied without a read.

        This is the last cursor value that was set externally. Offsets committed by a job do not
        count, because an earlier page may still arrive late.
        """
        cursor = self.read(name)
        max_read_offset = self.read(f"{name}_read")
        if max_read_offset is None or cursor is not None and cursor > max_read_offset:
            self.advance(f"{name}_start", cursor)
        return self.read(f"{name}_start")

    def note_read(self, name: str, offset: int | None) -> None:
        """Record a feed's read offset without advancing its cursor."""
        self.advance(f"{name}_read", offset)

    def catch_up(self, name: str) -> None:
        """Advance a feed's cursor to its read offset. Call once all changes read are applied."""
        self.advance(name, self.read(f"{name}_read"))
