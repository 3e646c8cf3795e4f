"""Extract word shingles and reduce them to weighted tokens shared between documents.

Shingles that occur in exactly the same documents are interchangeable. They are merged into one
token weighted by their count, so the overlap of two documents is the total weight of their common
tokens. A shingle unique to one document contributes only to that document's size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.shipping import register_pickle_by_value
from firmlake.llm.arrays import (
    Words,
    binary_column,
    lengths_to_bounds,
    byte_view,
    list_column,
    mix64,
    range_sums,
    run_bounds,
    expand_ranges,
    chunk_text_batches,
    window_hashes,
    window_starts,
)
from firmlake.llm.staging import Workspace, group_by_bucket, with_group_aggregates

register_pickle_by_value(__name__)

_MIN_BUCKETS = 256
_LOAD_SAMPLES_PER_BUCKET = 256
_SIZES_SCHEMA = "doc_id long, size long, load array<long>"
_TOKENS_SCHEMA = "doc_id long, token long, holders long, first_holder long, weight long"


def find_shared_tokens(
    work: Workspace, texts: DataFrame, width: int, shingles_per_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's shingle set ``size``, and the ``tokens`` of those that share shingles.

    Each token has a document frequency (``holders``), id (``token``), minimum document id
    (``first_holder``) and ``weight``. The rarest come first. Shingles are compared by 64-bit hash.

    Shingles are packed into blocks and shuffled once, into buckets that average at most
    ``shingles_per_bucket``. Buckets skewed by very common shingles are instead distributed across
    all tasks as rows and aggregated, with the same result.
    """
    stride = max(shingles_per_bucket // _LOAD_SAMPLES_PER_BUCKET, 1)
    sizes_df = texts.mapInArrow(
        partial(_count_and_sample_shingles, width, stride), _SIZES_SCHEMA
    )
    staged_sizes = work.stage(sizes_df, shingles=F.sum("size"))
    full_buckets = (staged_sizes.measures["shingles"] or 0) // shingles_per_bucket + 1
    buckets = max(_MIN_BUCKETS, full_buckets)
    sample_counts_df = (
        staged_sizes.rows.select(F.explode("load"))
        .groupBy(F.pmod("col", F.lit(buckets)))
        .count()
    )
    hot_buckets_df = sample_counts_df.filter(
        F.col("count") * stride > 2 * shingles_per_bucket
    )
    hot_buckets = np.array([row[0] for row in hot_buckets_df.collect()], np.int64)

    blocks = texts.mapInArrow(
        partial(_emit_packed_postings, width, buckets, hot_buckets),
        "bucket long, shingles binary, id_steps binary",
    )
    tokens_df = group_by_bucket(blocks, full_buckets).applyInArrow(
        _build_bucket_tokens, _TOKENS_SCHEMA
    )
    if len(hot_buckets):
        emit_postings = partial(_emit_hot_bucket_postings, width, buckets, hot_buckets)
        hot_tokens_df = with_group_aggregates(
            work.stage(
                texts.mapInArrow(emit_postings, "shingle long, doc_id long")
            ).rows,
            "shingle",
            having="holders > 1",
            token="bit_xor(xxhash64(doc_id))",
            holders="count(*)",
            first_holder="min(doc_id)",
        )
        tokens_df = tokens_df.unionByName(
            hot_tokens_df.drop("shingle").withColumn("weight", F.lit(1))
        )

    token_cols = ["holders", "token", "first_holder"]
    return staged_sizes.rows.drop("load"), (
        tokens_df.groupBy("doc_id", *token_cols)
        .agg(F.sum("weight").alias("weight"))
        .groupBy("doc_id")
        .agg(
            F.sum("weight").alias("shared"),
            F.sort_array(F.collect_list(F.struct(*token_cols, "weight"))).alias(
                "tokens"
            ),
        )
    )


def _hash_shingles(texts: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles, and the row index of each hash."""
    words = Words.of(pc.ascii_lower(texts["text"]))
    word_counts = np.diff(words.bounds)
    # Pad non-empty texts shorter than the shingle width to one full shingle.
    bounds = lengths_to_bounds(
        np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    )
    padded = np.zeros(bounds[-1], np.uint64)
    padded[expand_ranges(bounds[:-1], word_counts)] = words.hashes()
    starts, rows = window_starts(bounds, width)
    hashes = window_hashes(padded, width)[starts].view(np.int64)
    for start, end in pairwise(run_bounds(rows).tolist()):
        hashes[start:end].sort()
    distinct = run_bounds(rows, hashes)[:-1]
    return hashes[distinct], rows[distinct]


def _count_and_sample_shingles(
    width: int, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each text's shingles and sample one in ``stride`` to estimate bucket sizes."""
    for texts in chunk_text_batches(batches):
        shingles, rows = _hash_shingles(texts, width)
        is_sampled = (
            mix64(shingles + texts["doc_id"].to_numpy()[rows]) % np.uint64(stride) == 0
        )
        sizes = np.bincount(rows, minlength=len(texts))
        samples = list_column(
            shingles[is_sampled],
            lengths_to_bounds(range_sums(is_sampled, lengths_to_bounds(sizes))),
        )
        yield pa.record_batch(
            {"doc_id": texts["doc_id"], "size": sizes, "load": samples}
        )


def _emit_packed_postings(
    width: int, buckets: int, crowded: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in chunk_text_batches(batches, 1 << 21):
        shingles, rows = _hash_shingles(texts, width)
        bucket_ids = (shingles % buckets).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        order = order[~np.isin(bucket_ids[order], crowded)]
        bounds = run_bounds(bucket_ids[order])
        # Delta-encode the ids, since deltas compress far better than raw ids.
        doc_ids = texts["doc_id"].to_numpy()[rows[order]]
        deltas = np.diff(doc_ids, prepend=0)
        deltas[bounds[:-1]] = doc_ids[bounds[:-1]]
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[bounds[:-1]]].astype(np.int64),
                "shingles": binary_column(shingles[order], bounds),
                "id_steps": binary_column(deltas, bounds),
            }
        )


def _emit_hot_bucket_postings(
    width: int, buckets: int, crowded: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in chunk_text_batches(batches):
        shingles, rows = _hash_shingles(texts, width)
        in_hot_bucket = np.isin(shingles % buckets, crowded)
        doc_ids = texts["doc_id"].take(rows[in_hot_bucket])
        yield pa.record_batch({"shingle": shingles[in_hot_bucket], "doc_id": doc_ids})


def _build_bucket_tokens(blocks: pa.Table) -> pa.Table:
    shingles = byte_view(blocks["shingles"])[0].view(np.int64)
    deltas, byte_bounds = byte_view(blocks["id_steps"])
    prefix_sums = lengths_to_bounds(deltas.view(np.int64))
    block_bounds = byte_bounds // 8
    doc_ids = prefix_sums[1:] - np.repeat(
        prefix_sums[block_bounds[:-1]], np.diff(block_bounds)
    )

    order = np.argsort(shingles)
    doc_freqs = np.diff(run_bounds(shingles[order]))
    doc_ids = doc_ids[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    doc_freqs = doc_freqs[doc_freqs > 1]
    bounds = lengths_to_bounds(doc_freqs)
    shingle_stats = {
        "token": range_sums(mix64(doc_ids), bounds).view(np.int64),
        "holders": doc_freqs,
        "first_holder": np.minimum.reduceat(doc_ids, bounds[:-1]),
    }
    columns = {
        name: np.repeat(values, doc_freqs) for name, values in shingle_stats.items()
    }
    postings = pa.table({"doc_id": doc_ids, **columns})
    grouped = postings.group_by(postings.column_names, use_threads=False)
    return grouped.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "weight"}
    )
