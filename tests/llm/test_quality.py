"""Tests for text statistics, robust covariance estimation and quality filtering."""

from itertools import combinations

import numpy as np
import pytest

from firmlake.llm.covariance import (
    chi_square_quantile,
    chi_square_cdf,
    regularize_covariances,
    fit_robust_estimates,
    small_sample_factor,
)
from firmlake.llm.quality import QUALITY_FEATURES, score_quality
from firmlake.llm.staging import workspace
from tests.llm import brute_force
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    documents,
    make_df,
    make_edge_case_documents,
)


def test_counts_match_brute_force_on_edge_cases(spark):
    text_gen = TextGenerator(1)
    fragments = [
        "a",
        "b",
        "É",
        "😀",
        "#",
        "<|>",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        "\0",
    ]
    noise = [
        "".join(text_gen.choices(fragments, k=text_gen.randint(1, 80)))
        for _ in range(200)
    ]
    repeated = text_gen.words(15)
    filler = text_gen.words(30)
    at_threshold = " ".join([*repeated, *filler, *repeated])
    edge_cases = [None, "", " \n ", "x\nx\nx \n\n\n", "a a a a", at_threshold]
    edge_cases.append(at_threshold.replace(filler[0], ""))
    length_cases = [text_gen.prose(49), text_gen.prose(50), text_gen.prose(150_000)]
    texts = dict(enumerate(noise + edge_cases + length_cases, -3))

    rows = score_quality(make_edge_case_documents(spark, texts)).collect()

    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        counts = brute_force.compute_text_counts(texts[row.doc_id])
        assert {name: row[name] for name in counts} == counts
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert (row.distance is None) == row.base_failed
        assert not (row.kept and row.base_failed)


def test_uses_per_source_baselines_with_fallback_for_small_sources(spark):
    text_gen = TextGenerator(2)

    def make_table_text() -> str:
        return " | ".join(text_gen.words(120))

    groups = {
        "prose": [
            (text_gen.prose(text_gen.randint(60, 400)), "en", "news")
            for _ in range(200)
        ],
        "tables among prose": [(make_table_text(), "en", "news")] * 40,
        "shouting": [(text_gen.prose(99).upper().replace(" ", "!! "), "en", "news")]
        * 40,
        "more prose": [(text_gen.prose(100), "en", None) for _ in range(100)],
        "tables among tables": [(make_table_text(), "en", "tables") for _ in range(60)],
        "prose of a rare source": [(text_gen.prose(100), "en", "rare")],
        "tables of a rare source": [(make_table_text(), "en", "rare")] * 3,
        "prose of no language": [(text_gen.prose(100), None, None)],
    }
    labeled_rows = [(name, row) for name, rows in groups.items() for row in rows]
    docs = make_df(
        spark, [(i, *row) for i, (_, row) in enumerate(labeled_rows)], DOCUMENTS_SCHEMA
    )

    actual = {
        (labeled_rows[row.doc_id][0], row.kept) for row in score_quality(docs).collect()
    }

    rejected = {"tables among prose", "shouting", "tables of a rare source"}
    assert actual == {(name, name not in rejected) for name in groups}


def make_punctuated_text(
    text_gen: TextGenerator, n_periods: int, n_capitals: int
) -> str:
    words = text_gen.words(1200)
    punctuated = [f"{word}." for word in words[:n_periods]]
    return " ".join(
        [
            *punctuated,
            *words[n_periods:-n_capitals],
            *(f"A{word}" for word in words[-n_capitals:]),
        ]
    )


def test_rejects_multivariate_outlier_only_when_features_are_correlated(spark):
    text_gen = TextGenerator(4)
    counts = [text_gen.randint(60, 240) for _ in range(400)]
    outlier = make_punctuated_text(text_gen, 210, 80)
    rows = [(outlier, "en", "strict"), (outlier, "fr", "loose")]
    rows += [
        (make_punctuated_text(text_gen, count, count), "en", "strict")
        for count in counts
    ]
    rows += [
        (make_punctuated_text(text_gen, count, text_gen.choice(counts)), "fr", "loose")
        for count in counts
    ]

    scored_df = score_quality(
        make_df(spark, [(i, *row) for i, row in enumerate(rows)], DOCUMENTS_SCHEMA)
    )

    assert [row.doc_id for row in scored_df.collect() if not row.kept] == [0]


def test_filtering_matches_exhaustive_search_despite_duplicates(spark):
    text_gen = TextGenerator(5)
    texts = [
        make_punctuated_text(text_gen, *text_gen.sample(range(90, 130), 2))
        for _ in range(16)
    ]
    texts += [
        make_punctuated_text(text_gen, *outlier)
        for outlier in ((900, 100), (100, 900), (1, 1), (590, 590))
    ]

    scored_df = score_quality(
        documents(spark, dict(enumerate(texts + texts[-1:] * 60))), 0.75
    )

    rows = sorted(
        scored_df.selectExpr("doc_id", "kept", *QUALITY_FEATURES.values()).collect()
    )[:20]
    points = 64 * np.array([row[2:] for row in rows])

    def squared_mahalanobis(support: np.ndarray, fraction: float) -> np.ndarray:
        consistency = fraction / chi_square_cdf(chi_square_quantile(fraction, 5), 7)
        precision = np.linalg.inv(
            regularize_covariances(consistency * np.cov(support.T, bias=True))
        )
        centered = points - support.mean(axis=0)
        return (centered @ precision * centered).sum(axis=1)

    subsets = (points[list(indices)] for indices in combinations(range(20), 15))
    min_det_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    inliers = points[
        squared_mahalanobis(min_det_subset, 0.75) <= chi_square_quantile(0.975, 5)
    ]
    inflation = small_sample_factor(len(inliers), 5) * (1 + 300 / 1200)
    expected = squared_mahalanobis(inliers, 0.975) / inflation <= chi_square_quantile(
        1 - 1e-4, 5
    )
    assert [row.kept for row in rows] == expected.tolist() == [True] * 16 + [False] * 4


def test_estimate_is_robust_to_one_third_outliers(spark, without_broadcasts):
    rng = np.random.default_rng(3)
    covariance = np.array([[400.0, 360.0], [360.0, 400.0]])
    inliers = rng.multivariate_normal([100, -50], covariance, 4000)
    # Each coordinate is within the usual range; only the combination is anomalous.
    outliers = rng.normal([135, -85], 4, (2000, 2))
    rows = [
        (i, 7, *point)
        for i, point in enumerate(np.vstack([inliers, outliers]).round().tolist())
    ]
    points_df = make_df(spark, rows, "doc_id long, population long, x double, y double")

    with workspace(spark) as work:
        (estimate,) = fit_robust_estimates(
            work, points_df, ["x", "y"], 0.6
        ).rows.collect()

    assert estimate.center == pytest.approx([100, -50], abs=1.5)
    estimated_covariance = np.linalg.inv(np.reshape(estimate.precision, (2, 2)))
    assert estimated_covariance == pytest.approx(covariance, rel=0.15)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


def test_empty_input(spark):
    assert score_quality(documents(spark, {})).collect() == []
