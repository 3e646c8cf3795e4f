"""Pipeline stages that transform a raw corpus into training sequences.

Each stage is a function of ``(spark, docs, data_dir)``. All but the last preserve their input
columns. The first stage deduplicates by id and drops rows with a null id or with null or empty
text. Empty input gives empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.decontamination import find_benchmark_overlaps
from firmlake.llm.jaccard import group_near_duplicates
from firmlake.llm.packing import pack_documents
from firmlake.llm.pii import redact_pii
from firmlake.llm.quality import score_quality
from firmlake.llm.queries import EOS_TOKEN_ID, read_table, resolve_tokenizer_path
from firmlake.llm.staging import deduplicate_by_id, workspace
from firmlake.store.scratch import materialize, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and are not outliers in their peer group."""
    return _drop_rejected(docs, score_quality(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates."""
    return _drop_rejected(
        docs, group_near_duplicates(docs).filter("doc_id <> component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that reproduce an item from the benchmark table in ``data_dir``."""
    overlaps_df = find_benchmark_overlaps(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return _drop_rejected(docs, overlaps_df.filter("not is_mention"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column exists."""
    length_cols = {
        name: F.length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return redact_pii(docs).withColumns(length_cols)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning each segment's token ids and position."""
    segments_df = pack_documents(docs, resolve_tokenizer_path(), EOS_TOKEN_ID)
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run named stages on the ``documents`` table in ``data_dir``, materializing each result."""
    *intermediate_stages, (_, final_stage) = stages
    docs = read_table(spark, data_dir, "documents")
    previous = None
    with workspace(spark) as work:
        for _, stage in intermediate_stages:
            with scratch_scope():
                staged = work.stage(stage(spark, docs, data_dir))
            if previous:
                previous.folder.remove()
            docs, previous = staged.rows, staged
        return materialize(final_stage(spark, docs, data_dir))


def _drop_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    # The rejected ids grow with the corpus, so use a sort-merge join instead of broadcasting them.
    rejected_ids_df = rejected_df.select("doc_id").hint("merge")
    return (
        deduplicate_by_id(docs)
        .join(rejected_ids_df, "doc_id", "left_anti")
        .to(docs.schema.toNullable())
    )
