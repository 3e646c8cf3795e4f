"""Versioned storage for the Parquet tables that the jobs maintain."""

from collections.abc import Iterable, Mapping
from functools import cached_property, lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from firmlake.config import DEFAULT_COMPANY_BUCKETS
from firmlake.functions.expressions import quoted
from firmlake.operators.entities import filter_by_companies
from firmlake.operators.frames import empty_frame
from firmlake.operators.merge import latest_per_key, replace_by_key
from firmlake.session import apply_job_defaults
from firmlake.store.cursors import Cursors
from firmlake.store.journal import Journal
from firmlake.store.ledger import DumpLedger
from firmlake.store.location import Location
from firmlake.store.outputs import Outputs
from firmlake.store.scratch import materialize_measured, scratch_scope
from firmlake.store.versions import (
    iter_complete_versions,
    get_version_label,
    read_version_note,
    write_empty_version,
    write_version,
)
from firmlake.tables import RUNS, Table

BUCKET_COLUMN = "company_bucket"
_BYTES_PER_BUCKET = 2**30
_MAX_BUCKETS = 256


class _TableSnapshot(NamedTuple):
    """A table's last full version, and the current version of each partition rewritten since."""

    whole: str | None
    rewritten: dict[str, Location]
    buckets: int


class Store:
    """Tables, outputs, cursors and the run journal under one root folder.

    Large tables are hash-partitioned by company into ``buckets``, and dated tables are partitioned
    by date. A merge is an anti-join and a union over the affected partitions, written to a new
    folder; other partitions are neither read nor written. A table keeps its bucket count until its
    next full overwrite.

    ``adopted_paths`` maps tables to existing external Parquet tables to bootstrap from. These are
    read in place and never modified, and missing columns are read as null. If ``buckets`` is None,
    the bucket count is derived from their size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        adopted_paths: Mapping[Table, str] | None = None,
        buckets: int | None = DEFAULT_COMPANY_BUCKETS,
    ) -> None:
        apply_job_defaults(spark)
        self.spark = spark
        self.root = Location(spark, root)
        self.outputs = Outputs(self.root / "outputs")
        self.cursors = Cursors(self.root / "cursors")
        self.journal = Journal(self.root / "journal")
        self._adopted = adopted_paths or {}
        self._buckets = buckets

    @cached_property
    def buckets(self) -> int:
        """The bucket count used when a table is fully overwritten."""
        if self._buckets is not None:
            return self._buckets
        paths = (Location(self.spark, path) for path in self._adopted.values())
        max_bytes = max((path.size() for path in paths if path.exists()), default=0)
        return min(max_bytes // _BYTES_PER_BUCKET + 1, _MAX_BUCKETS)

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created, written or adopted."""
        return table in self._adopted or any(
            iter_complete_versions(self._folder(table))
        )

    def is_written(self, table: Table) -> bool:
        """Return whether the table has been written or adopted, not just created or cleared."""
        return self._find(table).whole is not None

    def is_adopted(self, table: Table) -> bool:
        """Return whether the table was adopted and has not been modified since."""
        return table in self._adopted and not any(
            iter_complete_versions(self._folder(table))
        )

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self.clear(table)

    def clear(self, table: Table) -> None:
        """Truncate the table without running a Spark job."""
        write_empty_version(self._folder(table), "empty")

    def read(self, table: Table) -> DataFrame:
        """Read the current snapshot, isolated from later writes. A missing table reads as empty."""
        return self._scan(table, self._find(table)).selectExpr(*table.columns)

    def read_adopted(self, table: Table) -> DataFrame:
        """Read the original adopted table, or return an empty DataFrame if there is none."""
        snapshot = _TableSnapshot(self._adopted.get(table), {}, 1)
        return self._scan(table, snapshot).selectExpr(*table.columns)

    def read_for(self, table: Table, companies_df: DataFrame) -> DataFrame:
        """Read the rows for the given companies.

        Partition pruning limits the scan to their buckets. Files are sorted by company, so for a
        small set of companies most of each file is skipped as well.
        """
        snapshot = self._find(table)
        df = self._scan(table, snapshot)
        if snapshot.buckets > 1:
            bucket_ids, min_id, max_id = _get_pruning_bounds(
                companies_df, snapshot.buckets
            )
            df = df.filter(
                F.col(BUCKET_COLUMN).isin(bucket_ids)
                & F.col("org_id").between(min_id, max_id)
            )
        return filter_by_companies(df.selectExpr(*table.columns), companies_df)

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Atomically overwrite the table and return the new row count."""
        rows = table.derive(rows).selectExpr(*table.columns)
        return self._write(table, rows, self.buckets if table.by_company else 1)

    def merge(
        self, table: Table, rows: DataFrame, keys: DataFrame | None = None
    ) -> int:
        """Atomically upsert ``rows``, replacing the stored rows that have the same keys.

        Pass ``keys`` to specify the keys to replace when some may have no replacement rows. It is
        required for tables with a non-unique key. Returns the number of input rows.
        """
        if keys is None and not table.unique:
            raise ValueError(
                f"the key of {table.name} is not unique, so give the keys to replace"
            )
        if not self.is_written(table):
            return self.replace(table, rows)
        snapshot = self._find_to_rewrite(table)
        rows = _with_bucket(
            table.derive(rows).selectExpr(*table.columns), snapshot.buckets
        )
        with scratch_scope():
            rows, metrics = materialize_measured(
                rows, touched=_collect_partitions_expr(table, snapshot.buckets)
            )
            partitions = (
                metrics["touched"]
                if keys is None
                else _get_affected_partitions(table, snapshot.buckets, keys)
            )
            keys = (rows if keys is None else keys).selectExpr(*table.key)
            self._rewrite(table, snapshot, partitions, rows.drop(BUCKET_COLUMN), keys)
        return metrics["rows"]

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete the rows that match ``keys`` on all of its columns."""
        if self.is_written(table):
            snapshot = self._find_to_rewrite(table)
            partitions = _get_affected_partitions(table, snapshot.buckets, keys)
            self._rewrite(
                table,
                snapshot,
                partitions,
                empty_frame(self.spark, table.columns),
                keys,
            )

    def compact(self, table: Table) -> None:
        """Rewrite the full table, unless it is a single version with the store's bucket count."""
        base_path, rewritten, buckets = self._find(table)
        needs_rebucketing = table.by_company and buckets != self.buckets
        if base_path is not None and (
            rewritten or needs_rebucketing or self.is_adopted(table)
        ):
            self.replace(table, self.read(table))

    def superseded(self, table: Table) -> list[str]:
        """Return the paths of superseded versions, which new readers never open.

        Deleting them is left to the store's owner, who knows when existing readers have finished.
        """
        folder, (base_path, rewritten, _) = self._folder(table), self._find(table)
        latest_path = next(
            (version.path for version in iter_complete_versions(folder)), ""
        )
        active_paths = {base_path, *(version.path for version in rewritten.values())}
        paths = ((folder / name).path for name in folder.names())
        return [
            path for path in paths if path < latest_path and path not in active_paths
        ]

    def ledger(self, dump_table: Table) -> DumpLedger:
        """Load the current ledger for one type of landed dump."""
        return DumpLedger(self.root / "dumps" / dump_table.name)

    def runs(self) -> DataFrame:
        """Return the latest record for each run across the runs table and the journal."""
        runs_df = self.read(RUNS)
        journal_df = self.journal.entries()
        if journal_df is None:
            return runs_df
        return latest_per_key(
            runs_df.unionByName(journal_df), RUNS.key, ["finished_at"]
        )

    def _folder(self, table: Table) -> Location:
        return self.root / "tables" / table.name

    def _find(self, table: Table) -> _TableSnapshot:
        rewritten: dict[str, Location] = {}
        buckets = "1"
        for version in iter_complete_versions(self._folder(table)):
            if get_version_label(version) == "empty":
                return _TableSnapshot(None, {}, 1)
            write_scope, buckets = get_version_label(version).split("_")
            if write_scope == "whole":
                return _TableSnapshot(version.path, rewritten, int(buckets))
            rewritten = (
                dict.fromkeys(read_version_note(version).split(), version) | rewritten
            )
        return _TableSnapshot(self._adopted.get(table), rewritten, int(buckets))

    def _scan(self, table: Table, snapshot: _TableSnapshot) -> DataFrame:
        """Read a table snapshot, including the bucket column if there are multiple buckets."""
        if snapshot.whole is None:
            return empty_frame(self.spark, table.columns)
        schema = table.schema + (
            f", {BUCKET_COLUMN} int" if snapshot.buckets > 1 else ""
        )
        if snapshot.whole == self._adopted.get(table):
            adopted_df = self.spark.read.schema(table.schema).parquet(snapshot.whole)
            base_df = _with_bucket(table.derive(adopted_df), snapshot.buckets)
        else:
            base_df = self.spark.read.schema(schema).parquet(snapshot.whole)
        if not snapshot.rewritten:
            return base_df
        partition_sql = _partition_path_sql(table, snapshot.buckets)
        version_paths = sorted(
            {version.path for version in snapshot.rewritten.values()}
        )
        active_partitions = (
            f"{version.name}/{name}" for name, version in snapshot.rewritten.items()
        )
        rewritten_df = (
            self.spark.read.schema(f"{schema}, version string")
            .option("basePath", self._folder(table).path)
            .parquet(*version_paths)
            .filter(
                _is_in(
                    f"concat('version=', version, '/', {partition_sql})",
                    active_partitions,
                )
            )
        )
        return base_df.filter(~_is_in(partition_sql, snapshot.rewritten)).unionByName(
            rewritten_df.drop("version")
        )

    def _find_to_rewrite(self, table: Table) -> _TableSnapshot:
        snapshot = self._find(table)
        needs_bucketing = table.by_company and self.is_adopted(table)
        return snapshot._replace(buckets=self.buckets) if needs_bucketing else snapshot

    def _rewrite(
        self,
        table: Table,
        snapshot: _TableSnapshot,
        partitions: list[str],
        rows: DataFrame,
        keys: DataFrame,
    ) -> None:
        """Rewrite ``partitions``, replacing the stored rows that match ``keys`` with ``rows``."""
        if partitions:
            partition_filter = _is_in(
                _partition_path_sql(table, snapshot.buckets), partitions
            )
            existing_df = (
                self._scan(table, snapshot)
                .filter(partition_filter)
                .selectExpr(*table.columns)
            )
            partition_subset = (
                []
                if table.dated_by is None and len(partitions) == snapshot.buckets
                else partitions
            )
            self._write(
                table,
                replace_by_key(existing_df, rows, keys),
                snapshot.buckets,
                partition_subset,
            )

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        buckets: int,
        partitions: Iterable[str] = (),
    ) -> int:
        """Write the next version, covering only ``partitions`` if given, or else the full table."""
        rows = _with_bucket(rows, buckets)
        partition_cols = _partition_columns(table, buckets)
        if partition_cols:
            # Without rebalancing, every task would write a file for every partition.
            rows = rows.hint("rebalance", *partition_cols).sortWithinPartitions(
                *partition_cols, *table.key
            )
        note = "\n".join(sorted(partitions))
        label = f"{'partitions' if note else 'whole'}_{buckets}"
        options = {"format": "parquet", "partitionBy": partition_cols}
        return write_version(self._folder(table), label, rows, {}, note, **options)[
            "rows"
        ]


def _bucket_expr(buckets: int) -> Column:
    return F.expr(f"int(pmod(xxhash64(org_id), {buckets}))")


@lru_cache(maxsize=8)
def _get_pruning_bounds(companies_df: DataFrame, buckets: int) -> Row:
    """Return the companies' bucket ids and min/max ``org_id``, cached across a job's tables."""
    return companies_df.agg(
        F.collect_set(_bucket_expr(buckets)), F.min("org_id"), F.max("org_id")
    ).first()


def _with_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    return (
        rows.withColumn(BUCKET_COLUMN, _bucket_expr(buckets)) if buckets > 1 else rows
    )


def _partition_columns(table: Table, buckets: int) -> list[str]:
    return [
        name
        for name in (table.dated_by, BUCKET_COLUMN if buckets > 1 else None)
        if name
    ]


def _partition_path_sql(table: Table, buckets: int) -> str:
    """Build SQL for a row's partition path within a version, which is empty if unpartitioned."""
    segments = "".join(
        f", '{name}=' || {name}" for name in _partition_columns(table, buckets)
    )
    return f"concat_ws('/'{segments})"


def _collect_partitions_expr(table: Table, buckets: int) -> Column:
    """Build an aggregate of distinct partition paths, bounded by the date and bucket counts."""
    return F.expr(f"collect_set({_partition_path_sql(table, buckets)})")


def _get_affected_partitions(table: Table, buckets: int, keys: DataFrame) -> list[str]:
    if not _partition_columns(table, buckets):
        return [""]
    return (
        _with_bucket(keys, buckets)
        .agg(_collect_partitions_expr(table, buckets))
        .first()[0]
    )


def _is_in(sql_expr: str, values: Iterable[str]) -> Column:
    return F.expr(f"{sql_expr} in ({', '.join(map(quoted, values))})")
