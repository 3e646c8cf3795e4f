"""Partition a corpus into balanced shards that support data skipping on multiple columns.

Each dimension is quantized into cells with equal document counts. The cells are ordered along a
Hilbert curve, which only moves between adjacent cells, so a contiguous segment covers a narrow
range of every dimension. Each shard is one such segment. Only built-in Spark functions are used.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.staging import Workspace, deduplicate_by_id, workspace
from firmlake.store.scratch import materialize

# Size of a row excluding its text, i.e. the id.
_ROW_OVERHEAD_BYTES = 8


def document_size() -> Column:
    """Return the size in bytes of a document within a shard."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    )


def plan_shards(
    docs: DataFrame, dimensions: Sequence[Column | str], shards: int, bits: int = 8
) -> DataFrame:
    """Assign each document a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it.

    Shards are balanced by bytes, to within the size of the largest document. The result also has
    ``doc_id``, ``size``, ``text_crc32`` and the Hilbert index ``curve``. ``dimensions`` are columns
    of any sortable type, each quantized into up to ``2 ** bits`` cells.

    Nulls go in the lowest cell, and null text is treated as empty. Within a cell, documents are
    sorted by checksum and then id, so duplicates are adjacent and even a huge cell splits evenly.
    Rows with a null id are dropped, and duplicate ids keep the greatest text. Other columns are
    ignored, and empty input gives empty output. A text larger than a shard may leave others empty.
    """
    if shards < 1 or not 0 < len(dimensions) * bits < 64:
        raise ValueError(
            "give at least one shard, and from 1 to 63 bits over all dimensions"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    metadata_df = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"),
        document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        *(
            _to_column(dim).alias(axis)
            for dim, axis in zip(dimensions, axes, strict=True)
        ),
    )
    with workspace(docs.sparkSession) as work:
        corpus = work.stage(metadata_df, bytes=F.coalesce(F.sum("size"), F.lit(1)))
        df = corpus.rows
        for axis in axes:
            df = _quantize_axis(
                df,
                axis,
                _compute_cell_boundaries(work, corpus.rows, axis, corpus.size, bits),
            )
        indexed_df = with_hilbert_index(df, axes, bits).drop(*axes)
        sort_cols = ["curve", "text_crc32", "doc_id"]
        ranked_df = _with_prefix_sums(
            work, indexed_df, sort_cols, {"rank": "1L", "offset": "size"}
        )
        # Assign each document to the shard that contains the midpoint of its byte range.
        shard = _weighted_bucket_index(
            "offset", "size", corpus.measures["bytes"], shards
        )
        assigned_df = work.stage(ranked_df.withColumn("shard", shard)).rows
        shard_starts_df = assigned_df.groupBy("shard").agg(F.min("rank").alias("first"))
        return materialize(
            assigned_df.join(shard_starts_df, "shard").selectExpr(
                "doc_id", "size", "text_crc32", "curve", "shard", "rank - first as slot"
            )
        )


def write_shards(docs: DataFrame, plan: DataFrame, path: str) -> None:
    """Write the documents as Parquet, partitioned into ``shard=N`` directories and sorted by slot.

    Readers can then skip files using their statistics. A large shard is written by several tasks.
    Adds the ``shard`` and ``slot`` columns, replacing any existing columns with those names.
    """
    assigned_df = (
        deduplicate_by_id(docs)
        .drop("shard", "slot")
        .join(plan["doc_id", "shard", "slot"], "doc_id")
    )
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Add ``curve``, the Hilbert index of the cell whose coordinates are ``axes``.

    Uses Skilling's algorithm, which overwrites the axis columns. From the highest bit down, the
    lower bits are inverted or swapped to undo the curve's rotations. Interleaving the bits then
    gives the Gray code of the index.
    """
    first_axis = axes[0]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = f"bit_get({axis}, {bit}) = 1"
            swap_mask = f"({first_axis} ^ {axis}) & {low_mask}"
            rotated_axes = {
                axis: F.expr(f"{axis} ^ if({is_set}, 0, {swap_mask})"),
                first_axis: F.expr(
                    f"{first_axis} ^ if({is_set}, {low_mask}, {swap_mask})"
                ),
            }
            df = df.withColumns(rotated_axes)
    interleaved = " | ".join(
        f"shiftleft(bigint(bit_get({axis}, {bit})), {bit * len(axes) + offset})"
        for bit in range(bits)
        for offset, axis in enumerate(reversed(axes))
    )
    df = df.withColumn("curve", F.expr(interleaved))
    for power in range((bits * len(axes) - 1).bit_length()):
        df = df.withColumn("curve", F.expr(f"curve ^ shiftright(curve, {1 << power})"))
    return df


def _to_column(dimension: Column | str) -> Column:
    return F.col(dimension) if isinstance(dimension, str) else dimension


def _compute_cell_boundaries(
    work: Workspace, df: DataFrame, axis: str, num_docs: int, bits: int
) -> list:
    """Return each cell's lower bound: the minimum in it or any later cell, over all documents."""
    counts_df = work.stage(df.groupBy(axis).count()).rows
    min_by_cell = dict(
        _with_prefix_sums(work, counts_df, [axis], {"before": "count"})
        .groupBy(_weighted_bucket_index("before", "count", max(num_docs, 1), 1 << bits))
        .agg(F.min(axis))
        .collect()
    )
    boundaries = [None]
    for cell in reversed(range(1 << bits)):
        boundaries.append(
            boundaries[-1] if min_by_cell.get(cell) is None else min_by_cell[cell]
        )
    return boundaries[:0:-1]


def _quantize_axis(df: DataFrame, axis: str, boundaries: list) -> DataFrame:
    """Replace each value of an axis with its cell index, found by bitwise binary search."""
    lower_bounds = F.lit(boundaries).cast(
        f"array<{df.schema[axis].dataType.simpleString()}>"
    )
    df = df.withColumn("cell", F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length() - 1)):
        candidate = F.col("cell") + (1 << bit)
        next_cell = F.when(lower_bounds[candidate] <= F.col(axis), candidate).otherwise(
            F.col("cell")
        )
        df = df.withColumn("cell", next_cell)
    return df.withColumn(axis, F.col("cell")).drop("cell")


def _weighted_bucket_index(
    offset_col: str, weight_col: str, total: int, num_buckets: int
) -> Column:
    """Return which equal-width bucket of ``total`` holds a row's midpoint, in exact arithmetic."""
    return F.expr(
        f"int(cast(2 * {offset_col} + {weight_col} as decimal(20)) * {num_buckets} div {2 * total})"
    )


def _with_prefix_sums(
    work: Workspace, df: DataFrame, sort_cols: Sequence[str], exprs: Mapping[str, str]
) -> DataFrame:
    """Add exclusive prefix sums of SQL ``exprs``, ordered by ``sort_cols``, which must have no ties.

    Rows are range-partitioned and staged so that a retry cannot change the partition boundaries.
    Each partition is summed independently; only one row each is collected to compute the offsets.
    """
    partitioned_df = df.repartitionByRange(*sort_cols).withColumn(
        "slice", F.spark_partition_id()
    )
    partitioned_df = work.stage(partitioned_df).rows
    sums = {name: F.expr(f"sum({expr})") for name, expr in exprs.items()}
    totals_df = partitioned_df.groupBy("slice").agg(
        *(total.alias(name) for name, total in sums.items())
    )
    partition_totals = {row.slice: row for row in totals_df.collect()}
    running_window = (
        Window.partitionBy("slice")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_prefix_sum(name: str) -> Column:
        offsets = [0]
        for i in range(max(partition_totals, default=0)):
            offsets.append(
                offsets[-1]
                + (partition_totals[i][name] if i in partition_totals else 0)
            )
        partition_offset = F.expr(
            f"array({', '.join(f'{offset}L' for offset in offsets)})[slice]"
        )
        return partition_offset + sums[name].over(running_window) - F.expr(exprs[name])

    return partitioned_df.withColumns(
        {name: build_prefix_sum(name) for name in exprs}
    ).drop("slice")
