"""Read register dumps from JSON files, one row per document, without schema inference."""

import re
from collections.abc import Collection, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.dates import utc_date
from firmlake.functions.shipping import register_pickle_by_value
from firmlake.operators.frames import empty_frame, union_all
from firmlake.sources.json_blocks import (
    split_documents,
    few_blocks_at_a_time,
    with_outline,
)
from firmlake.store.scratch import materialize

register_pickle_by_value(__name__)

DATE_PATTERN = r"\d{4}-\d\d-\d\d"

_FILE_ID_SQL = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) as file"
_DUMP_FILE_GLOB = "*.{json,jsonl,jsonl.*,json.gz,txt.gz}"
_LINES, _PLAIN, _GZIP = "lines", "plain", "gzip"
_FILE_FORMAT_SQL = f"""case
    when endswith(_metadata.file_name, '.gz') then '{_GZIP}'
    when endswith(_metadata.file_name, '.json') then '{_PLAIN}'
    else '{_LINES}'
end"""

# A whole JSON array may be on one line, so such files are read in pieces delimited by this letter.
# It occurs in every document's number key and never between documents. A truncated file loses its
# incomplete last piece, so the remaining text always ends in the middle of a document.
_PIECE_END = b"j"
_PIECES_PER_BLOCK = 128
# Upper bound on the size of an empty gzip file, regardless of the file name in its header.
_EMPTY_GZIP_BYTES = 1024


class DumpFiles:
    """A snapshot of the dump files under a folder. Files that arrive later are not read.

    A file's dump date is the last date in its path. If the path has none, it falls back to
    ``undated``, then to the file's UTC modification date.

    ``listing`` is built without opening any files and has one row per file: ``file`` (a hash of
    its path, size and modification time), ``dump_date``, and the enclosing ``dated_folder``, if any.
    """

    def __init__(
        self, spark: SparkSession, folder: str, undated: date | None = None
    ) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        modified_date = utc_date("_metadata.file_modification_time")
        self._dump_date = F.coalesce(extract_path_date(), F.lit(undated), modified_date)
        root_pattern = re.escape(self._folder.rpartition("/")[2])
        dated_folder = F.regexp_extract(
            "path", rf"^(.*/{root_pattern}/.*{DATE_PATTERN}[^/]*)/", 1
        )
        self.listing = self._open("binaryFile").select(
            F.expr(_FILE_ID_SQL),
            self._dump_date.alias("dump_date"),
            F.nullif(dated_folder, F.lit("")).alias("dated_folder"),
            F.expr(_FILE_FORMAT_SQL).alias("form"),
        )

    def documents(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return each document's ``dump_date`` and JSON (``doc``), optionally filtered by ``dates``.

        Only matching files are opened. They are decompressed once and materialized as tables that
        can be read in parallel. ``*.jsonl`` files, compressed or not, have one document per line.
        ``*.json``, ``*.json.gz`` and ``*.txt.gz`` may also contain a single array of any size.
        Decompressing a gzip file is the only step limited to a single task.

        Text that cannot be split into documents yields an unparseable document. So does a corrupt
        or truncated gzip file, wherever the read fails, without blocking other files.
        """

        def matches_dates(dump_date: Column) -> Column:
            return F.lit(True) if dates is None else dump_date.isin(list(dates))

        def text_of(fmt: str, **options) -> DataFrame:
            # Only ignore read errors in non-splittable files: a failed split would leave a gap.
            text_df = self._open("text", ignoreCorruptFiles=fmt == _GZIP, **options)
            return text_df.filter(
                matches_dates(self._dump_date) & (F.expr(_FILE_FORMAT_SQL) == fmt)
            )

        files_df = self.listing.filter(matches_dates(F.col("dump_date")))
        formats = files_df.agg(F.collect_set("form")).first()[0]
        doc_dfs = [empty_frame(self._spark, {"file": "bigint", "doc": "string"})]
        if _LINES in formats:
            doc_dfs.append(_lines_to_documents(text_of(_LINES)))
        if block_formats := [fmt for fmt in formats if fmt != _LINES]:
            blocks = _build_blocks(
                [text_of(fmt, lineSep=_PIECE_END.decode()) for fmt in block_formats]
            )
            doc_dfs.append(split_documents(blocks, ["file"], ["split", "block_no"]))
            if _GZIP in formats:
                gzip_files_df = files_df.filter(F.col("form") == _GZIP)
                doc_dfs.append(
                    _flag_unreadable_files(
                        gzip_files_df, blocks, text_of(_GZIP, wholetext=True)
                    )
                )
        return union_all(doc_dfs).join(files_df, "file").select("dump_date", "doc")

    def _open(self, file_format: str, **options) -> DataFrame:
        options |= {"recursiveFileLookup": True, "pathGlobFilter": _DUMP_FILE_GLOB}
        return self._spark.read.load(self._folder, file_format, **options)


def read_json_dump(
    spark: SparkSession,
    folder: str,
    dates: Collection[date] | None = None,
    undated: date | None = None,
) -> DataFrame:
    """Read the dump files currently under ``folder``. See :meth:`DumpFiles.documents`."""
    return DumpFiles(spark, folder, undated).documents(dates)


def extract_path_date() -> Column:
    """Return the last date in a row's source file path, or null if there is none."""
    return F.regexp_extract("_metadata.file_path", f".*({DATE_PATTERN})", 1).try_cast(
        "date"
    )


def _lines_to_documents(lines: DataFrame) -> DataFrame:
    docs_df = lines.selectExpr(_FILE_ID_SQL, "value as doc")
    return materialize(docs_df.filter(F.col("doc").rlike(r"\S")).hint("rebalance"))


def _flag_unreadable_files(
    files_df: DataFrame, blocks: DataFrame, whole_text_df: DataFrame
) -> DataFrame:
    """Return an unparseable placeholder document for each non-empty file that produced no blocks."""
    readable_df = whole_text_df.filter(
        f"_metadata.file_size <= {_EMPTY_GZIP_BYTES}"
    ).selectExpr(_FILE_ID_SQL)
    processed_df = blocks.select("file").union(readable_df).distinct()
    return files_df.join(processed_df, "file", "left_anti").selectExpr(
        "file", "'' as doc"
    )


def _build_blocks(scans: list[DataFrame]) -> DataFrame:
    columns = (
        _FILE_ID_SQL,
        "_metadata.file_block_start as split",
        "binary(value) as text",
    )
    pieces = union_all(scan.selectExpr(*columns) for scan in scans)
    blocks = pieces.mapInArrow(
        _blocks, "file long, split long, block_no long, text binary"
    )
    with few_blocks_at_a_time(blocks.sparkSession):
        return materialize(with_outline(blocks.hint("rebalance")))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate the pieces of each file split into blocks. Pieces must arrive in order."""
    block_count, last_split = 0, None
    for batch in batches:
        splits = np.column_stack([batch["file"], batch["split"]])
        is_split_start = np.append(
            tuple(splits[0]) != last_split, np.diff(splits, axis=0).any(axis=1)
        )
        offsets = np.flatnonzero(
            is_split_start | (np.arange(len(batch)) % _PIECES_PER_BLOCK == 0)
        )
        # The reader strips the delimiter, so restore it before every piece except a file's first.
        is_file_start = (is_split_start & (splits[:, 1] == 0))[offsets]
        pieces = pa.ListArray.from_arrays(
            [*offsets, len(batch)], batch["text"].cast(pa.binary())
        )
        text = pc.binary_join_element_wise(
            pc.if_else(is_file_start, b"", _PIECE_END),
            pc.binary_join(pieces, _PIECE_END),
            b"",
        )
        block_numbers = pa.array(block_count + np.arange(len(offsets)))
        block_keys = batch.drop_columns("text").take(offsets)
        yield block_keys.append_column("block_no", block_numbers).append_column(
            "text", text
        )
        block_count = block_count + len(offsets)
        last_split = tuple(splits[-1])
