"""Distributed minimum covariance determinant (MCD) estimation per population, without subsampling.

A concentration step (C-step) refits each estimate to its nearest points, which lowers its
determinant (Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant
Estimator", 1999). Each C-step is a single aggregation: moments are summed per narrow distance
bucket (shell), then the innermost shells are combined. No task collects a population's points.

Only degenerate covariances are regularized: eigenvalues are floored at 1/400 of the largest. In the
final fit, a coordinate that is constant across all inliers gets the mean variance of the others.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.shipping import register_pickle_by_value
from firmlake.llm.staging import StagedTable, Workspace, broadcast_or_salted_join

register_pickle_by_value(__name__)

_NUM_SAMPLED_STARTS = 3
_SHELLS_PER_DOUBLING = 16
_REWEIGHTED_COVERAGE = 0.975
_MIN_IMPROVEMENT = 0.01
_MAX_CONDITION = 400
# Quantization step for coordinates, and therefore the smallest spread distinguishable from zero.
GRID_STEP = 1 / 64
_ESTIMATE_SCHEMA = (
    "population long, start int, members double, center array<double>, precision array<double>, "
    "log_determinant double, gain double"
)


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at ``value`` using the incomplete gamma series."""
    shape, half_value = dof / 2, value / 2
    return sum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in range(int(value) + 60)
    )


def chi_square_quantile(share: float, dof: int) -> float:
    """Find the chi-square quantile for cumulative probability ``share`` by bisection."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, dof) < share else (low, middle)
        )
    return high


def regularize_covariances(covariances: np.ndarray) -> np.ndarray:
    """Floor the eigenvalues of each covariance matrix so that it is invertible."""
    eigvals, eigvecs = np.linalg.eigh(covariances)
    floors = np.maximum(eigvals[..., -1:] / _MAX_CONDITION, GRID_STEP**2)
    return eigvecs * np.maximum(eigvals, floors)[..., None, :] @ eigvecs.mT


def small_sample_factor(sample_size: float, dimensions: int) -> float:
    """Return the inflation factor that corrects an MCD covariance for small-sample bias."""
    return (1 + 8 * dimensions / sample_size) ** 2


def fit_robust_estimates(
    work: Workspace, points: DataFrame, feature_cols: Sequence[str], coverage: float
) -> StagedTable:
    """Estimate the ``center``, ``precision`` and inlier count (``members``) per ``population``.

    Initial estimates come from small neighborhoods of the median and of a few hash-sampled points.
    Each gets two C-steps on a ``coverage`` fraction of the points. The best per population is
    iterated until no determinant drops by more than 1%, then refitted to all of its inliers.

    Features should be rounded to ``GRID_STEP``, which keeps the median's memory use low and makes
    sums independent of row order. Initialization works best on features of roughly unit scale.
    """
    dimensions = len(feature_cols)
    center_exprs = [f"array({', '.join(f'median({x})' for x in feature_cols)})"] + [
        f"min_by(array({', '.join(feature_cols)}), xxhash64(doc_id, {seed}))"
        for seed in range(_NUM_SAMPLED_STARTS)
    ]
    initial_estimates = work.stage(
        points.groupBy("population")
        .agg(F.array(*map(F.expr, center_exprs)).alias("centers"))
        .select(
            "population",
            F.posexplode("centers").alias("start", "center"),
            F.lit(np.eye(dimensions).ravel()).alias("precision"),
            F.lit(math.inf).alias("log_determinant"),
        )
    )

    def run_c_step(estimates: StagedTable, share: float = coverage) -> DataFrame:
        return _refit(
            with_distances(points, estimates, feature_cols), feature_cols, share
        )

    local_fits = run_c_step(initial_estimates, coverage / 3).withColumn(
        "log_determinant", F.lit(math.inf)
    )
    refined = run_c_step(work.stage(run_c_step(work.stage(local_fits))))
    best_fit_expr = F.expr(
        "min(struct(log_determinant, start, center, precision, gain)) as best"
    )
    refined = (
        refined.groupBy("population").agg(best_fit_expr).select("population", "best.*")
    )
    num_unconverged = F.count_if(F.col("gain") > _MIN_IMPROVEMENT)
    while (best := work.stage(refined, unsettled=num_unconverged)).measures[
        "unsettled"
    ]:
        refined = run_c_step(best)

    inliers = with_distances(points, best, feature_cols).filter(
        F.col("squared_distance")
        <= chi_square_quantile(_REWEIGHTED_COVERAGE, dimensions)
    )
    return work.stage(_refit(inliers, feature_cols, _REWEIGHTED_COVERAGE, trimmed=True))


def shrink_estimates(
    estimates: DataFrame, lineages: DataFrame, prior_size: int
) -> DataFrame:
    """Shrink each population's estimate towards the estimates of its ancestors.

    A ``lineage`` lists a population followed by its ancestors, narrowest first. An estimate from n
    members is blended with its parent's in the ratio ``n ** 2`` to ``prior_size ** 2``.
    """
    estimate_struct = F.struct("breadth", "members", "center", "precision")
    return (
        lineages.selectExpr(
            "lineage[0] narrowest", "posexplode(lineage) as (breadth, population)"
        )
        .join(estimates, "population")
        .groupBy(F.col("narrowest").alias("population"))
        .agg(
            F.sort_array(F.collect_list(estimate_struct), asc=False).alias(
                "widest_first"
            )
        )
        .mapInArrow(
            partial(_compute_mixtures, prior_size),
            "population long, center array<double>, precision array<double>",
        )
    )


def with_distances(
    points: DataFrame, estimates: StagedTable, feature_cols: Sequence[str]
) -> DataFrame:
    """Join points to their population's estimates and add the Mahalanobis ``squared_distance``."""
    dimensions = len(feature_cols)
    offsets = [f"({name} - center[{i}])" for i, name in enumerate(feature_cols)]
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimensions + j}] * {offsets[i]} * {offsets[j]}"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    row_bytes = 8 * (dimensions * dimensions + dimensions) + 128
    joined = broadcast_or_salted_join(
        points, estimates.rows, "population", estimates.size * row_bytes
    )
    return joined.withColumn(
        "squared_distance", F.expr(f"greatest({' + '.join(terms)}, 0d)")
    )


def _refit(
    points: DataFrame,
    feature_cols: Sequence[str],
    coverage: float,
    trimmed: bool = False,
) -> DataFrame:
    """Refit to the nearest ``coverage`` fraction of points, or to all if already ``trimmed``."""
    products = (
        f"{x} * {y}" for x, y in combinations_with_replacement(["1d", *feature_cols], 2)
    )
    moments = ", ".join(f"sum({product})" for product in products)
    shell = F.expr(
        f"double(floor({_SHELLS_PER_DOUBLING} * log2(1 + squared_distance))) as shell"
    )
    group_cols = ["population", "start", "log_determinant"]
    # Truncating a normal distribution shrinks its covariance; the consistency factor corrects this.
    cutoff = chi_square_quantile(coverage, len(feature_cols))
    consistency = coverage / chi_square_cdf(cutoff, len(feature_cols) + 2)
    solve = partial(
        _estimate_from_moments,
        len(feature_cols),
        1.0 if trimmed else coverage,
        consistency,
    )
    return (
        points.groupBy(*group_cols, shell)
        .agg(F.expr(f"array({moments}) as moments"))
        .groupBy(group_cols)
        .agg(
            F.expr("sort_array(collect_list(array_prepend(moments, shell))) as shells")
        )
        .mapInArrow(solve, _ESTIMATE_SCHEMA)
    )


def _estimate_from_moments(
    dimensions: int, share: float, consistency: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    upper = np.triu_indices(dimensions + 1)
    for batch in filter(len, batches):
        moments = np.empty((len(batch), dimensions + 1, dimensions + 1))
        member_counts = []
        for matrix, shells in zip(moments, batch["shells"]):
            sums = np.array(shells.as_py())[:, 1:]
            counts = sums[:, 0]
            member_counts.append(counts.sum())
            # The shell that straddles the cutoff gets a fractional weight.
            weights = np.clip(
                (share * counts.sum() - counts.cumsum()) / counts + 1, 0, 1
            )
            matrix[upper] = matrix.T[upper] = weights @ sums / (weights @ counts)
        centers = moments[:, 0, 1:]
        raw_covariances = moments[:, 1:, 1:] - centers[:, :, None] * centers[:, None, :]
        if share == 1:
            variances = np.einsum("nii->ni", raw_covariances)
            variances += (variances < GRID_STEP**2) * variances.mean(
                axis=1, keepdims=True
            )
        covariances = regularize_covariances(consistency * raw_covariances)
        log_determinants = np.linalg.slogdet(covariances).logabsdet
        prev_log_determinants = batch["log_determinant"].to_numpy()
        yield pa.record_batch(
            {
                "population": batch["population"],
                "start": batch["start"],
                "members": member_counts,
                "center": centers.tolist(),
                "precision": np.linalg.inv(covariances)
                .reshape(len(batch), -1)
                .tolist(),
                # Keep the running minimum so that bucketing error cannot prevent convergence.
                "log_determinant": np.minimum(prev_log_determinants, log_determinants),
                "gain": prev_log_determinants - log_determinants,
            }
        )


def _compute_mixtures(
    prior_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def blend_estimates(widest_first: list[dict]) -> tuple[list[float], list[float]]:
        root, *descendants = widest_first
        center = np.array(root["center"])

        def get_covariance(estimate: dict) -> np.ndarray:
            return np.linalg.inv(np.reshape(estimate["precision"], (len(center), -1)))

        covariance = get_covariance(root)
        for child in descendants:
            weight = 1 / (1 + (prior_size / child["members"]) ** 2)
            offset = child["center"] - center
            between_cov = weight * np.outer(offset, offset)
            covariance = weight * get_covariance(child) + (1 - weight) * (
                covariance + between_cov
            )
            center = center + weight * offset
        covariance *= small_sample_factor(root["members"], len(center))
        return center.tolist(), np.linalg.inv(covariance).ravel().tolist()

    for batch in filter(len, batches):
        centers, precisions = zip(
            *map(blend_estimates, batch["widest_first"].to_pylist()), strict=True
        )
        yield pa.record_batch(
            {
                "population": batch["population"],
                "center": centers,
                "precision": precisions,
            }
        )
