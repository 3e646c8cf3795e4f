"""Flag documents whose text statistics are outliers for their language and source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.covariance import (
    GRID_STEP,
    chi_square_quantile,
    fit_robust_estimates,
    shrink_estimates,
    with_distances,
)
from firmlake.llm.staging import select_texts, workspace
from firmlake.llm.text_counts import COUNT_COLUMNS, compute_text_counts
from firmlake.store.scratch import materialize

_FAILS_BASE_RULES = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"


def _arcsine_transform_sql(numerator: str, denominator: str) -> str:
    """Build SQL for the variance-stabilizing arcsine square root transform of a proportion."""
    return f"asin(sqrt({numerator} / greatest({denominator}, 1)))"


# Transformed text statistics. Each varies in ordinary prose, so its variance can be estimated.
QUALITY_FEATURES = {
    "word_length": "ln(greatest(word_chars, 1) / greatest(n_words, 1))",
    "short_words": _arcsine_transform_sql("n_short_words", "n_words"),
    "echoes": _arcsine_transform_sql("n_echoes", "n_words"),
    "marks": _arcsine_transform_sql("(n_symbols + n_punctuation)", "word_chars"),
    "capitals": _arcsine_transform_sql("n_capitals", "word_chars"),
}
# Scales the features to roughly unit variance. This has no effect on distances.
_SCALE = 64


def score_quality(
    docs: DataFrame,
    support_fraction: float = 0.6,
    tail_probability: float = 1e-4,
    prior_weight: int = 30,
    noise_words: int = 300,
) -> DataFrame:
    """Return each document's ``doc_id``, text counts, ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules if it has fewer than 50 words or more than half are repeated. The
    remaining texts are used to fit a minimum covariance determinant (MCD) estimate per ``lang`` and
    ``source``, robust to an outlier fraction of up to ``1 - support_fraction``. Source estimates
    are shrunk towards their language's estimate, and language estimates towards the corpus. Smaller
    groups are shrunk more; a group of ``prior_weight`` texts is shrunk halfway.

    A document is kept unless its Mahalanobis ``distance`` falls in the outer ``tail_probability``
    of a normal distribution. Proportions are noisier in short texts, so the covariance is inflated
    per text: by a factor of two at ``noise_words`` words, and negligibly for long texts.

    Null and empty texts fail the base rules, and failing texts have a null distance. Long texts are
    not truncated. Duplicate texts get the same result and count once per estimate. A document
    exactly at the threshold is kept. A null language or source forms its own group. See
    ``deduplicate_by_id`` for null and duplicate ids. Other columns are ignored, and empty input
    produces empty output.
    """
    feature_cols = list(QUALITY_FEATURES)
    with workspace(docs.sparkSession) as ws:
        counts_df = compute_text_counts(select_texts(docs, "lang", "source"))
        flagged_df = ws.stage(
            counts_df.withColumn("base_failed", F.expr(_FAILS_BASE_RULES))
        ).rows
        population_keys = (
            f"xxhash64(to_json(array({columns})))"
            for columns in ("string(lang), string(source)", "string(lang)")
        )
        features_df = flagged_df.filter("not base_failed").selectExpr(
            "doc_id",
            "n_words",
            *(
                f"rint({x} * {_SCALE / GRID_STEP}) * {GRID_STEP}d as {name}"
                for name, x in QUALITY_FEATURES.items()
            ),
            f"array({', '.join(population_keys)}, 0L) as lineage",
        )
        points = ws.stage(
            features_df.withColumn("population", F.explode("lineage"))
            .groupBy("population", "n_words", *feature_cols)
            .agg(F.min("doc_id").alias("doc_id"))
        )
        mcd_df = fit_robust_estimates(
            ws, points.rows, feature_cols, support_fraction
        ).rows
        estimates = ws.stage(
            shrink_estimates(
                mcd_df, features_df.select("lineage").distinct(), prior_weight
            )
        )
        keyed_df = features_df.withColumn("population", F.col("lineage")[0])
        distances_df = with_distances(keyed_df, estimates, feature_cols).selectExpr(
            "doc_id",
            f"sqrt(squared_distance / (1 + {noise_words} / n_words)) as distance",
        )
        threshold = chi_square_quantile(1 - tail_probability, len(feature_cols)) ** 0.5
        is_kept = F.coalesce(F.col("distance") <= threshold, F.lit(False)).alias("kept")
        scored_df = flagged_df.join(distances_df.hint("merge"), "doc_id", "left")
        return materialize(
            scored_df.select(
                "doc_id", *COUNT_COLUMNS, "base_failed", "distance", is_kept
            )
        )
