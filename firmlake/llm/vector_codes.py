"""Compress embeddings to a few bytes each using integer product quantisation.

Each vector is split into subvectors, and each subvector is replaced by the index of its nearest
centroid in a small codebook. Codebooks are trained on all vectors. In each iteration, tasks compute
partial sums per centroid, so only the sums are shuffled and only the codebooks are collected to the
driver. Integer arithmetic makes the result independent of partitioning.
"""

from collections.abc import Iterable, Iterator
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.shipping import register_pickle_by_value
from firmlake.llm.arrays import binary_column, segment_ids, expand_ranges
from firmlake.llm.hadamard import nearest_entries
from firmlake.llm.staging import broadcast_or_salted_join, workspace
from firmlake.store.scratch import materialize

register_pickle_by_value(__name__)

_COMPONENTS_PER_CHUNK = 1 << 19


class CompressedVectors(NamedTuple):
    """Vector ``codes`` and their ``codebooks``, indexed by (subspace, centroid, component)."""

    codes: DataFrame
    codebooks: np.ndarray


def compress_vectors(
    embeddings: DataFrame,
    num_subspaces: int = 8,
    num_centroids: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> CompressedVectors:
    """Train codebooks on ``vec_id``, ``embedding`` and ``label`` rows, and encode every vector.

    Each component x is quantised to ``floor(scale * x)``. Codebooks are initialised from the
    vectors with the lowest ids. Each k-means round updates every non-empty cluster's centroid to
    the mean of its subvectors, rounded down. Distance ties go to the first centroid.

    The codes contain ``vec_id``, ``label``, ``code`` (one byte per subspace), ``error`` (squared
    quantisation error) and ``label_error`` (total error for the label). Null labels form one group,
    and errors that overflow 64 bits are null.

    Rows are dropped if the id or vector is null, or if a component is null, non-finite or overflows
    64 bits after scaling. Short or empty vectors are zero-padded to the maximum length, rounded up
    to a multiple of ``num_subspaces``. Rows are not deduplicated. With fewer rows than
    ``num_centroids``, codebooks have one centroid per row, and empty input gives empty output.
    Other columns are ignored.
    """
    if num_subspaces < 1 or not 1 <= num_centroids <= 256:
        raise ValueError("give at least one part, and from 1 to 256 entries")
    in_range = f"forall(embedding, x -> abs(double(x) * {scale}) < {2.0**63}d)"
    scaled = F.expr(f"transform(embedding, x -> floor(double(x) * {scale})) as vector")
    valid_df = embeddings.filter(f"vec_id is not null and {in_range}").select(
        "vec_id", "label", scaled
    )
    with workspace(embeddings.sparkSession) as work:
        vectors = work.stage(valid_df, longest=F.max(F.size("vector")))
        subspace_dim = max(-(-(vectors.measures["longest"] or 0) // num_subspaces), 1)
        seed_rows = (
            vectors.rows.orderBy("vec_id", "vector").limit(num_centroids).toArrow()
        )
        codebooks = _split_subvectors(
            seed_rows["vector"].combine_chunks(), num_subspaces, subspace_dim
        )
        for _ in range(rounds if vectors.size else 0):
            codebooks = _update_centroids(vectors.rows, codebooks)

        schema = valid_df.selectExpr(
            "vec_id", "label", "binary('') code", "0L error"
        ).schema
        encoded = vectors.rows.mapInArrow(
            partial(_encode, codebooks), schema.toNullable()
        )
        # Wrap the label in a struct to make the join key null-safe.
        labelled = work.stage(encoded).rows.withColumn("labelled", F.struct("label"))
        total_error = F.expr(
            "if(count(error) = count(*), try_sum(error), null) as label_error"
        )
        label_errors = work.stage(
            labelled.groupBy("labelled").agg(total_error),
            bytes=F.sum(F.octet_length(F.to_json("labelled")) + 32),
        )
        joined = broadcast_or_salted_join(
            labelled,
            label_errors.rows,
            "labelled",
            label_errors.measures["bytes"] or 0,
            "vec_id",
        )
        return CompressedVectors(materialize(joined.drop("labelled")), codebooks)


def reconstruct_vectors(compressed: CompressedVectors, scale: int = 4096) -> DataFrame:
    """Return each ``vec_id`` with its decoded ``embedding``, including any padding."""
    codebooks = F.from_json(
        F.lit(str(compressed.codebooks.tolist())), "array<array<array<long>>>"
    )

    def get_centroid(codebook: Column, subspace: Column) -> Column:
        return codebook[
            F.conv(F.hex(F.substr("code", subspace + 1, F.lit(1))), 16, 10).cast("int")
        ]

    embedding = F.transform(
        F.flatten(F.transform(codebooks, get_centroid)), lambda x: x / scale
    )
    return compressed.codes.select("vec_id", embedding.alias("embedding"))


def _update_centroids(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    schema = "cell long, total decimal(38), members long"
    sums = (
        vectors.select("vector")
        .mapInArrow(partial(_sum_by_centroid, codebooks), schema)
        .groupBy("cell")
        .agg(F.sum("total"), F.sum("members"))
    )
    updated = codebooks.copy()
    for cell, total, count in sums.collect():
        updated.flat[cell] = int(total) // count
    return updated


def _sum_by_centroid(
    codebooks: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's sum and count for each component of each non-empty cluster."""
    totals = np.zeros(codebooks.shape, object)
    counts = np.zeros(codebooks.shape, np.int64)
    for _, subvectors in _iter_chunks(batches, codebooks):
        for subspace, (vectors, codebook) in enumerate(
            zip(subvectors, codebooks, strict=True)
        ):
            nearest, _ = nearest_entries(vectors, codebook)
            counts[subspace] += np.bincount(nearest, minlength=len(codebook))[:, None]
            # Sum the high and low 32 bits separately to avoid overflow within a chunk.
            for half, factor in ((vectors >> 32, 1 << 32), (vectors & 0xFFFFFFFF, 1)):
                sums = np.zeros_like(codebook)
                np.add.at(sums, nearest, half)
                totals[subspace] += sums.astype(object) * factor
    cells = np.flatnonzero(counts)
    decimal_totals = pa.array(map(Decimal, totals.flat[cells]), pa.decimal128(38))
    yield pa.record_batch(
        [cells, decimal_totals, counts.flat[cells]], ["cell", "total", "members"]
    )


def _encode(
    codebooks: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk, subvectors in _iter_chunks(batches, codebooks):
        indices, distances = zip(
            *map(nearest_entries, subvectors, codebooks), strict=True
        )
        codes = binary_column(
            np.column_stack(indices).astype(np.uint8), np.arange(len(chunk) + 1)
        )
        errors = sum(distance.astype(object) for distance in distances)
        int64_errors = pa.array(
            [error if error < 2**63 else None for error in errors], pa.int64()
        )
        encoded = chunk.drop_columns("vector").append_column("code", codes)
        yield encoded.append_column("error", int64_errors)


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], codebooks: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of rows with their subvectors, sized to bound per-task memory use."""
    num_subspaces, num_centroids, subspace_dim = codebooks.shape
    chunk_size = max(
        _COMPONENTS_PER_CHUNK // max(num_subspaces * subspace_dim, num_centroids), 1
    )
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk, _split_subvectors(chunk["vector"], num_subspaces, subspace_dim)


def _split_subvectors(
    vectors: pa.Array, num_subspaces: int, subspace_dim: int
) -> np.ndarray:
    """Zero-pad a vector column and reshape it to (subspace, vector, component)."""
    bounds = vectors.offsets.to_numpy() if len(vectors) else np.zeros(1, np.int64)
    padded = np.zeros((len(vectors), num_subspaces * subspace_dim), np.int64)
    padded[segment_ids(bounds), expand_ranges(0, np.diff(bounds))] = (
        vectors.flatten().to_numpy()
    )
    return np.ascontiguousarray(
        padded.reshape(len(vectors), num_subspaces, subspace_dim).swapaxes(0, 1)
    )
