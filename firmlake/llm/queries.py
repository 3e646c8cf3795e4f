"""Queries that run each corpus operator on a data directory with its production parameters."""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.llm.alignment import align_tokens
from firmlake.llm.chats import format_chats
from firmlake.llm.decontamination import flag_contamination
from firmlake.llm.exact_repeats import remove_exact_repeats
from firmlake.llm.fuzzy_repeats import remove_fuzzy_repeats
from firmlake.llm.html_text import extract_main_text
from firmlake.llm.jaccard import group_near_duplicates
from firmlake.llm.licenses import scan_licenses
from firmlake.llm.packing import pack_documents
from firmlake.llm.pii import BASE_PII_RECOGNIZERS, find_pii
from firmlake.llm.quality import score_quality
from firmlake.llm.sharding import document_size, plan_shards
from firmlake.llm.vector_codes import compress_vectors
from firmlake.llm.vocabularies import load_byte_level_bpe, load_sentencepiece

EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(
    folder: str | None = None, name: str = "word_bpe_49k.json"
) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, quality flags and Mahalanobis distance."""
    scored_df = score_quality(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with base-kind counts and digest."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    base_kinds = [recognizer.kind for recognizer in BASE_PII_RECOGNIZERS]
    pii_df = find_pii(read_table(spark, data_dir, "documents")).withColumnRenamed(
        "spans", "found"
    )
    return pii_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as ChatML, dropping any that are a prefix of another."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at Jaccard 0.75."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def fuzzy_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate passages of 50+ words and its deduplicated text."""
    return remove_fuzzy_repeats(read_table(spark, data_dir, "documents"))


def exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all occurrences of duplicate 200-byte substrings."""
    deduped_df = remove_exact_repeats(
        read_table(spark, data_dir, "documents"), keep_first=False
    )
    return deduped_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) as n_removed",
        "bigint(size(removed)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in a 4096-token sequence and its token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces_df = pack_documents(docs, resolve_tokenizer_path(), EOS_TOKEN_ID)
    piece_cols = [
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return pieces_df.select(*piece_cols, "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and locate benchmark contamination in each document."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contamination(docs, read_table(spark, data_dir, "benchmark"))


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licence, if any, and the match positions."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations by end offset and return per-document counts and a groups digest."""
    vocab_a = load_byte_level_bpe(resolve_tokenizer_path(name="byte_bpe_50k.json"))
    vocab_b = load_sentencepiece(resolve_tokenizer_path(name="piece_bpe_32k.model"))
    return align_tokens(
        read_table(spark, data_dir, "documents"), vocab_a, vocab_b, "end"
    ).documents.selectExpr(
        "doc_id",
        "bigint(size(a_ids)) as n_a",
        "bigint(size(b_ids)) as n_b",
        "n_groups",
        "bigint(size(a_links)) as n_links",
        "n_best",
        "count_sum",
        "if(groups = '', '', sha2(groups, 256)) as groups_sha256",
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of equal byte size, ordered by language, source and size."""
    docs = read_table(spark, data_dir, "documents")
    plan_df = plan_shards(docs, ["lang", "source", document_size()], shards=24)
    doc_cols = "doc_id", "size", "text_crc32"
    return plan_df.selectExpr(
        *doc_cols, "'bytes' law", "shard", "slot", "int(null) grown_shard", "curve"
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's eight-part code and quantization error, with a codebook digest."""
    codes_df, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return codes_df.selectExpr(
        "vec_id",
        "lower(hex(code)) code",
        "error",
        "label_error",
        f"'{digest}' codebooks_sha256",
    )
