"""Atomic, versioned writes to plain folders.

Versions are immutable. Each write goes to a new numbered folder, and readers only see folders that
contain Spark's ``_SUCCESS`` marker. A failed or interrupted write therefore has no effect, and a
job can safely read the table it is overwriting. Each folder supports one writer at a time and any
number of concurrent readers.
"""

import logging
import re
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame

from firmlake.operators.frames import observe_metrics
from firmlake.store.location import SUCCESS_MARKER, Location

_log = logging.getLogger(__name__)

_NOTE = "_NOTE"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Use Hive-style partition names so that a single scan can read multiple versions.
_VERSION_NAME_PATTERN = re.compile(r"version=(?P<number>\d{8})-(?P<label>\w+)")


def iter_complete_versions(folder: Location) -> Iterator[Location]:
    """Yield the committed versions in ``folder``, newest first."""
    for name in reversed(_list_version_names(folder)):
        if (folder / name / SUCCESS_MARKER).exists():
            yield folder / name


def get_version_label(version: Location) -> str:
    """Return the label from a version's folder name."""
    return _VERSION_NAME_PATTERN.fullmatch(version.name)["label"]


def read_version_note(version: Location) -> str:
    """Read the metadata note stored with a version."""
    return (version / _NOTE).read_text()


def write_version(
    folder: Location,
    label: str,
    rows: DataFrame,
    metrics: Mapping[str, Column],
    note: str = "",
    **save_options,
) -> dict:
    """Write the next version, and return its ``rows`` count and the given metrics."""
    version = _begin_version(folder, label, note)
    rows, observation = observe_metrics(rows, **metrics)
    rows.write.save(
        version.path,
        mode="append" if note else None,
        **save_options,
        **_SUCCESS_MARKER_OPTIONS,
    )
    _log.info("wrote %s", version.path)
    return observation.get


def write_empty_version(folder: Location, label: str, note: str = "") -> None:
    """Commit an empty version without running a Spark job."""
    _begin_version(folder, label, note).add_file(SUCCESS_MARKER)


def _list_version_names(folder: Location) -> list[str]:
    return [name for name in folder.names() if _VERSION_NAME_PATTERN.fullmatch(name)]


def _begin_version(folder: Location, label: str, note: str) -> Location:
    """Allocate the next version, numbered after all earlier attempts, committed or not."""
    names = _list_version_names(folder)
    number = (
        int(_VERSION_NAME_PATTERN.fullmatch(names[-1])["number"]) + 1 if names else 1
    )
    version = folder / f"version={number:08d}-{label}"
    if note:
        version.add_file(_NOTE, note)
    return version
