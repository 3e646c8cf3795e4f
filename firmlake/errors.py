"""User-facing exceptions with actionable messages."""


class JobError(RuntimeError):
    """Raised when a job cannot run with the given input or settings."""
