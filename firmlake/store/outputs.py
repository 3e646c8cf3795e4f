"""Reports and extracts, published as Parquet, CSV or JSON Lines that round-trip losslessly."""

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from firmlake.errors import JobError
from firmlake.store.location import Location
from firmlake.store.versions import (
    iter_complete_versions,
    get_version_label,
    write_version,
)

_TEXT_FILE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "lineSep": "\n",
}

_FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": _TEXT_FILE_OPTIONS,
    "csv": {
        **_TEXT_FILE_OPTIONS,
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class PublishedOutput(NamedTuple):
    """An output read back from its files, with its write metrics, including the ``rows`` count."""

    rows: DataFrame
    measures: dict


class Outputs:
    """A folder of named outputs. Republishing an output replaces it atomically."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder

    def publish(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        /,
        **metrics: Column,
    ) -> PublishedOutput:
        """Write ``df`` as a new version of ``name``. Format ``text`` requires a single column."""
        if file_format not in _FORMAT_OPTIONS:
            raise ValueError(
                f"unknown format {file_format!r}; choose from {sorted(_FORMAT_OPTIONS)}"
            )
        options = {"format": file_format, **_FORMAT_OPTIONS[file_format]}
        metric_values = write_version(
            self._folder / name, file_format, df, metrics, **options
        )
        return PublishedOutput(self.read(name, df.schema), metric_values)

    def location(self, name: str) -> Location:
        """Return the folder that holds the current version of ``name``."""
        for version in iter_complete_versions(self._folder / name):
            return version
        raise JobError(f"{name} has not been published in {self._folder.path}")

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the current version of ``name`` in the format it was published in."""
        version = self.location(name)
        file_format = get_version_label(version)
        options = dict(_FORMAT_OPTIONS[file_format])
        if file_format == "csv":
            # Nulls are written as empty fields and empty strings as "". The reader only tells them
            # apart if nullValue is something else, so use a sentinel that cannot occur in the data.
            options.update(multiLine="true", nullValue=uuid.uuid4().hex)
        return version.spark.read.load(version.path, file_format, schema, **options)
