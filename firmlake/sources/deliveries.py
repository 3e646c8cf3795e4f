"""Discover landed dumps and check whether each delivery is complete.

A partial dump is indistinguishable from a small one, so the fetcher must signal when a multi-part
dump is complete. It either writes ``_SUCCESS`` to the dump's dated folder after the last part, or
writes a manifest at any time. A manifest is a ``*.manifest`` file with the dump date in its path,
containing ``{"files": 12, "documents": 1170000}`` or just one of the two counts.
"""

from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from firmlake.functions.json import (
    BIGINT,
    Field,
    column_types,
    document_schema,
    parse_json,
)
from firmlake.operators.frames import empty_frame
from firmlake.sources.dumps import DumpFiles, extract_path_date
from firmlake.store.location import SUCCESS_MARKER, Location

_MANIFEST_FIELDS = (
    Field("files", "files", BIGINT),
    Field("documents", "documents", BIGINT),
)


class Delivery(NamedTuple):
    """Delivery status of a single dump.

    ``receipt`` is a fingerprint that changes whenever more data lands. ``documents`` is the expected
    document count from the manifest, if any; it can only be verified by reading the dump.
    """

    dump_date: date
    receipt: int
    complete: bool
    documents: int | None


class LandedDumps(NamedTuple):
    """A snapshot of ``deliveries``, oldest first, with a function to ``read`` them by date."""

    deliveries: list[Delivery]
    read: Callable[[Collection[date]], DataFrame]


def discover_file_dumps(folder: Location, undated: date | None = None) -> LandedDumps:
    """Discover dumps in a download folder. A single file outside a dated folder is a full dump."""

    def has_success_markers(dump: Row) -> bool:
        markers = [
            Location(folder.spark, path) / SUCCESS_MARKER for path in dump.folders
        ]
        return bool(markers) and all(marker.exists() for marker in markers)

    def is_complete(dump: Row) -> bool:
        if dump.files is not None:
            return dump.parts == dump.files
        if dump.documents is not None:
            return True
        return dump.receipt in marked_receipts if dump.folders else dump.parts == 1

    files = DumpFiles(folder.spark, folder.path, undated)
    dumps = _summarize_deliveries(files.listing, folder)
    if marked_receipts := {dump.receipt for dump in dumps if has_success_markers(dump)}:
        # Avoid a race: the last part and its marker may both have landed after the first listing.
        # List again, and trust a marker only if its dump is unchanged.
        files = DumpFiles(folder.spark, folder.path, undated)
        dumps = _summarize_deliveries(files.listing, folder)
    deliveries = [
        Delivery(dump.dump_date, dump.receipt, is_complete(dump), dump.documents)
        for dump in dumps
    ]
    return LandedDumps(deliveries, files.documents)


def discover_table_dumps(
    documents: DataFrame, manifest_folder: Location
) -> LandedDumps:
    """Discover one dump per date in a table, complete unless a manifest expects more documents."""
    parts = documents.selectExpr(
        "dump_date", "xxhash64(doc_no) file", "string(null) dated_folder"
    )
    deliveries = [
        Delivery(
            dump.dump_date,
            dump.receipt,
            dump.parts >= (dump.documents or 0),
            dump.documents,
        )
        for dump in _summarize_deliveries(parts, manifest_folder)
    ]
    dump_date = F.col("dump_date")
    return LandedDumps(
        deliveries, lambda dates: documents.filter(dump_date.isin(list(dates)))
    )


def _summarize_deliveries(parts: DataFrame, manifest_folder: Location) -> list[Row]:
    """Collect one row per dump date, oldest first, with its landed and expected counts."""
    landed = parts.groupBy("dump_date").agg(
        F.count("*").alias("parts"),
        F.bit_xor("file").alias("digest"),
        F.collect_set("dated_folder").alias("folders"),
    )
    fingerprint = F.xxhash64("dump_date", "parts", "digest", "files", "documents")
    dumps = landed.filter("dump_date is not null").join(
        _read_manifests(manifest_folder), "dump_date", "left"
    )
    return sorted(dumps.withColumn("receipt", fingerprint).collect())


def _read_manifests(folder: Location) -> DataFrame:
    """Return the maximum expected counts across each dump's manifests, ignoring malformed ones."""
    options = {
        "wholetext": True,
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.manifest",
    }
    files = folder.spark.read.text(folder.path, **options) if folder.exists() else None
    if files is None or not files.inputFiles():
        return empty_frame(
            folder.spark, {"dump_date": "date", **column_types(_MANIFEST_FIELDS)}
        )
    raw_manifests = files.select(extract_path_date().alias("dump_date"), "value")
    return (
        parse_json(raw_manifests, "value", manifest=document_schema(_MANIFEST_FIELDS))
        .groupBy("dump_date")
        .agg(
            *(
                F.max(field.read("manifest")).alias(field.name)
                for field in _MANIFEST_FIELDS
            )
        )
    )
