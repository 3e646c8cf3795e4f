"""Schemas and readers for the landing folder, where fetchers write raw input for the jobs."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.errors import JobError
from firmlake.functions.dates import utc_date
from firmlake.operators.frames import empty_frame, union_all
from firmlake.session import apply_job_defaults
from firmlake.sources.deliveries import (
    LandedDumps,
    discover_file_dumps,
    discover_table_dumps,
)
from firmlake.sources.dumps import read_json_dump
from firmlake.store.location import Location
from firmlake.tables import RESPONSE_COLUMNS, Table

# By default, Spark skips files more than a week older than the newest file it has read.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}

ENTITY_DUMP = Table(
    "entity_dump",
    {"doc_no": "bigint", "dump_date": "date", "doc": "string"},
    key=("doc_no",),
)

SUB_ENTITY_DUMP = Table("sub_entity_dump", ENTITY_DUMP.columns, ENTITY_DUMP.key)

# A role dump may provide each file's download timestamp instead of a dump date.
ROLE_DUMP = Table(
    "role_dump", {**ENTITY_DUMP.columns, "fetched_at": "timestamp"}, ENTITY_DUMP.key
)

RESPONSES = Table("responses", RESPONSE_COLUMNS, key=("response_id",), unique=False)

API_PAGES = Table(
    "api_pages",
    {
        "page_id": "bigint",
        "endpoint": "string",
        "request_id": "bigint",
        "stratum": "string",
        "page_no": "int",
        "fetched_at": "timestamp",
        "body": "string",
    },
    key=("page_id",),
    unique=False,
)

# Workplace feed pages and lookups share one input and are distinguished by endpoint.
SUB_ENTITY_RESPONSES = Table(
    "sub_entity_responses",
    {
        "response_id": "bigint",
        "endpoint": "string",
        "org_id": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
        "transport_error": "string",
    },
    key=("response_id",),
    unique=False,
)

FX_FILES = Table(
    "fx_files",
    {"file_id": "bigint", "fetched_at": "timestamp", "content": "string"},
    key=("file_id",),
)

_BAR = "struct<trade_date:date,open:double,high:double,low:double,close:double,volume:bigint>"

ISSUER_QUOTES = Table(
    "issuer_quotes",
    {"ticker": "string", "issuer_name": "string", "bars": f"array<{_BAR}>"},
    key=("ticker",),
)

VERIFIED_LINKS = Table(
    "verified_links",
    {"ticker": "string", "org_id": "string", "verified_at": "timestamp"},
    key=("ticker",),
    unique=False,
)

REPORT_PAGES = Table(
    "report_pages",
    {
        "org_id": "string",
        "fiscal_year": "int",
        "page_no": "int",
        "fetched_at": "timestamp",
        "text": "string",
        "page_id": "bigint",
        "scanned": "boolean",
    },
    key=("org_id", "fiscal_year", "page_no"),
    unique=False,
)


def read_fx_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per CSV file, using its path as the ID and modification time as fetch time."""
    files = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return files.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("content"),
    )


class Landing:
    """Reader for the landing folder. Inputs are always read with a fixed schema.

    An input is either the Parquet file or folder ``NAME.parquet``, or a folder ``NAME`` of raw
    downloads: JSON for dumps, CSV for rates, and JSON Lines records for the rest. Records may land
    in both formats, and any file may be in a subfolder. A missing input is read as empty.

    Streams read up to ``batch_bytes`` per micro-batch, but always at least one file. ``undated`` is
    the fallback date for dump files with no date in their path.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        batch_bytes: int = 64 * 2**30,
        undated: date | None = None,
    ) -> None:
        apply_job_defaults(spark)
        self._spark = spark
        self._folder = Location(spark, folder)
        self._batch_bytes = batch_bytes
        self._undated = undated
        if not self._folder.exists():
            raise JobError(f"the landing folder {folder} does not exist")

    def read(self, table: Table) -> DataFrame:
        """Read the records from all files of an input."""
        scans = []
        for file_format, location in self._forms(table).items():
            if location.exists():
                reader = self._spark.read.option("recursiveFileLookup", True)
                df = reader.load(location.path, file_format, table.schema)
                scans.append(_with_partition_values(df, location, table))
        return union_all(scans) if scans else empty_frame(self._spark, table.columns)

    def stream(self, table: Table) -> DataFrame:
        """Read an input as a stream that picks up files in either format as they land.

        Spark tracks files by path, so new content must be written under a new file name.
        """
        scans = []
        for file_format, location in self._forms(table).items():
            reader = self._spark.readStream.options(
                recursiveFileLookup=True,
                maxBytesPerTrigger=self._batch_bytes,
                **_NO_FILE_AGE_LIMIT,
            )
            # A glob pattern allows the input to be a single file or not exist yet.
            pattern = self._folder / f"{{{location.name}}}"
            df = reader.load(pattern.path, file_format, table.schema)
            scans.append(_with_partition_values(df, location, table))
        return union_all(scans)

    def dumps(
        self, table: Table = ENTITY_DUMP, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Read the documents of all full dumps, optionally filtered to the given dates."""
        if download_path := self._downloads(table):
            return read_json_dump(self._spark, download_path, dates, self._undated)
        dumps = self.read(table)
        if "fetched_at" in table.columns:
            dumps = dumps.withColumn(
                "dump_date", F.coalesce("dump_date", utc_date("fetched_at"))
            )
        return (
            dumps
            if dates is None
            else dumps.filter(F.col("dump_date").isin(list(dates)))
        )

    def landed_dumps(self, table: Table) -> LandedDumps:
        """Discover the dumps that have landed for ``table``, including incomplete ones."""
        if self._downloads(table):
            return discover_file_dumps(self._folder / table.name, self._undated)
        return discover_table_dumps(self.dumps(table), self._folder / table.name)

    def rate_files(self) -> DataFrame:
        """Read the downloaded exchange rate files."""
        if download_path := self._downloads(FX_FILES):
            return read_fx_csv(self._spark, download_path)
        return self.read(FX_FILES)

    def responses(self) -> DataFrame:
        """Read all per-company API responses, including duplicate deliveries."""
        return self.read(RESPONSES)

    def pages(self) -> DataFrame:
        """Read all search result and change feed pages, including duplicate deliveries."""
        return self.read(API_PAGES)

    def quotes(self) -> DataFrame:
        """Read the listed shares with their daily prices."""
        return self.read(ISSUER_QUOTES)

    def verified_links(self) -> DataFrame:
        """Read manually verified ticker-to-company links. A null ``org_id`` means no company."""
        return self.read(VERIFIED_LINKS)

    def report_pages(self) -> DataFrame:
        """Read the text of each page of the filed annual reports."""
        return self.read(REPORT_PAGES)

    def _forms(self, table: Table) -> dict[str, Location]:
        return {
            "parquet": self._folder / f"{table.name}.parquet",
            "json": self._folder / table.name,
        }

    def _downloads(self, table: Table) -> str | None:
        """Return the raw download path, or None if it is missing or a Parquet input exists."""
        parquet, downloads = self._forms(table).values()
        return downloads.path if downloads.exists() and not parquet.exists() else None


def _with_partition_values(df: DataFrame, folder: Location, table: Table) -> DataFrame:
    """Fill partition columns from Hive-style folder names such as ``source=roles``."""
    partition_values = {}
    while folder := folder.first_match(f"{{{','.join(table.columns)}}}=*"):
        name = folder.name.partition("=")[0]
        encoded_value = F.regexp_substr(
            "_metadata.file_path", F.lit(f"(?<=/{name}=)[^/]*(?=/)")
        )
        # The value is URL-encoded twice: once in the folder name and again in the file URI.
        value = F.url_decode(F.url_decode(encoded_value)).try_cast(table.columns[name])
        partition_values[name] = F.coalesce(name, value)
    return df.withColumns(partition_values) if partition_values else df
