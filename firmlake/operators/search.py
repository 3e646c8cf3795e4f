"""Reassemble paginated register search results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.json import BIGINT, Field, document_schema, parse_json
from firmlake.operators.merge import latest_per_key
from firmlake.store.scratch import materialize

_HITS_PATH = "_embedded.enheter"
_TOTAL_HITS = Field("total_hits", "page.totalElements", BIGINT)


def explode_search_pages(pages: DataFrame, block_pages: int = 256) -> DataFrame:
    """Return one row per search hit, with a 1-based ``hit_no`` and its JSON text in ``doc``.

    The latest version of each page is used, and a search ends at its first missing or empty page.
    To handle skew when one search has most of the pages, hits are counted within blocks of
    ``block_pages`` pages, and block offsets are computed from one summary row per block.
    """
    nonempty_pages = materialize(
        _get_latest_nonempty_pages(pages).withColumn(
            "block", F.floor(F.col("page_no") / block_pages)
        )
    )
    block_counts = nonempty_pages.groupBy("request_id", "block").agg(
        F.count("*").alias("pages"),
        F.sum("hits").alias("hits"),
        F.max(F.when(F.col("page_no") == 0, F.col("total_hits"))).alias("total_hits"),
    )
    search_window = Window.partitionBy("request_id").orderBy("block")
    block_offsets = block_counts.select(
        "request_id",
        "block",
        (F.sum("pages").over(search_window) - F.col("pages")).alias("pages_before"),
        (F.sum("hits").over(search_window) - F.col("hits")).alias("hits_before"),
        F.max("total_hits").over(search_window).alias("total_hits"),
    )
    block_window = Window.partitionBy("request_id", "block").orderBy("page_no")
    return (
        nonempty_pages.drop("total_hits")
        .join(block_offsets, ["request_id", "block"])
        .withColumns(
            {
                "pages_before": F.col("pages_before")
                + F.row_number().over(block_window)
                - 1,
                "hits_before": F.col("hits_before")
                + F.sum("hits").over(block_window)
                - F.col("hits"),
            }
        )
        .filter(F.col("pages_before") == F.col("page_no"))
        .select("*", F.posexplode("docs").alias("position", "doc"))
        .select(
            "request_id",
            (F.col("hits_before") + F.col("position") + 1).cast("int").alias("hit_no"),
            "stratum",
            "page_no",
            F.coalesce("total_hits", F.lit(0)).alias("total_hits"),
            "doc",
        )
    )


def _get_latest_nonempty_pages(pages: DataFrame) -> DataFrame:
    """Parse the latest version of each search page and drop pages with no documents."""
    search_pages = pages.filter(
        (F.col("endpoint") == "search") & (F.col("page_no") >= 0)
    )
    latest_pages = latest_per_key(
        search_pages, ["request_id", "page_no"], ["fetched_at", "page_id"]
    )
    schema = document_schema([_TOTAL_HITS], extra={_HITS_PATH: "array<string>"})
    docs = F.col(f"result.{_HITS_PATH}")
    return (
        parse_json(latest_pages, "body", result=schema)
        .filter(F.size(docs) > 0)
        .select(
            "request_id",
            "page_no",
            "stratum",
            _TOTAL_HITS.read("result"),
            docs.alias("docs"),
            F.size(docs).alias("hits"),
        )
    )
