"""Mahalanobis distances from per-group minimum covariance determinant (MCD) estimates in Spark SQL.

The MCD estimate is the mean and covariance of the fixed fraction of a group's rows whose covariance
has the smallest determinant. It is computed with concentration steps (Rousseeuw and Van Driessen,
1999): select the rows nearest to the current estimate, refit on them, and repeat until the
determinant converges. Rows are never sorted. Instead, their moments are aggregated into narrow
distance buckets ("shells"), which reduces a group of any size to a few hundred rows before the
shuffle. The steps only find a local minimum, so each group is initialised twice: from its own
medians and from the global estimate.

As in the regularised estimator of Boudt et al. (2020), each covariance is shrunk towards a
well-conditioned target. The global estimate acts as a prior with the weight of a few rows, so it
dominates for a group of three rows and is negligible for a group of thousands.

Only the sums over rows use one expression per term. After bucketing, moments and matrices are stored
as arrays; otherwise the driver would plan and compile one expression per cell in every iteration.
"""

from __future__ import annotations

import logging
import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    min_by,
    percentile,
    rint,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from casemill.operators.groups import join_broadcast_or_salted
from casemill.storage import materialize

log = logging.getLogger(__name__)

# Small variance added to every feature to keep the covariance matrix invertible.
RIDGE = 1e-6

# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349

# Number of distance buckets per unit of log squared distance.
_SHELLS = 16

# Broadcast size of one estimate, as an equivalent number of narrow rows.
_ESTIMATE_WIDTH = 16

# Columns of an estimate that are needed to compute distances and check convergence.
_METRIC_COLUMNS = ("centre", "inverse", "log_det")

# Accumulate the sorted buckets' sums until the support fraction is reached; sums[0] is the weighted
# row count. The bucket that crosses the support boundary is included pro rata.
_NEAREST_SUPPORT_SQL = """aggregate(
    shells,
    named_struct(
        'room', {support}D * aggregate(shells, 0D, (rows, shell) -> rows + shell.sums[0]),
        'sums', array_repeat(0D, {width})),
    (taken, shell) -> named_struct(
        'room', taken.room - shell.sums[0],
        'sums', zip_with(taken.sums, shell.sums, (total, part) -> total + CASE
            WHEN taken.room <= 0 THEN 0D
            WHEN taken.room >= shell.sums[0] THEN part
            ELSE taken.room / shell.sums[0] * part END)),
    taken -> taken.sums)"""

# Covariance of the nearest rows plus the smoothing variances on the diagonal, pooled with the prior.
_POOLING_SQL = """transform({scatter}, (line, i) -> transform(line, (cell, j) ->
    ({consistency}D * (moments[i + 1][j + 1] - moments[0][least(i, j) + 1] * means[greatest(i, j)])
        + if(i = j, blurs[i], 0D)) / (rows + {prior_rows}D)
    + (1 - own) * (cell + own * apart[i] * apart[j])))"""

# In-place Gauss-Jordan elimination. The determinant of a positive definite matrix is the product
# of its pivots.
_INVERSION_SQL = """aggregate(
    sequence(0, size(regularised) - 1),
    named_struct('inverse', regularised, 'log_det', 0D),
    (m, k) -> named_struct(
        'inverse', transform(m.inverse, (line, i) -> transform(line, (cell, j) -> CASE
            WHEN i = k AND j = k THEN 1 / cell
            WHEN i = k THEN cell / line[k]
            WHEN j = k THEN -cell / m.inverse[k][k]
            ELSE cell - line[k] * m.inverse[k][j] / m.inverse[k][k] END)),
        'log_det', m.log_det + ln(m.inverse[k][k])))"""


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at ``value`` for ``dof`` degrees of freedom."""
    half_value, shape = value / 2, (dof % 2) / 2
    tail = math.erfc(math.sqrt(half_value)) if shape else 0.0
    terms = (
        half_value ** (shape + k) / math.gamma(shape + k + 1) for k in range(dof // 2)
    )
    return 1 - tail - math.exp(-half_value) * sum(terms)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the inverse of ``chi_square_cdf``, accurate to 0.001."""
    grid = range(10**6)
    return (
        bisect_left(grid, probability, key=lambda i: chi_square_cdf(i / 1000, dof))
        / 1000
    )


def weighted_percentiles(
    values: Column,
    weight: Column,
    probabilities: float | list[float],
    step: float = 0.001,
) -> Column:
    """Return a weighted percentile aggregate, rounding values to ``step`` to bound memory use."""
    frequency = ceil(zeroifnull(weight) * 10**6)
    return percentile(rint(values / step) * step, probabilities, frequency)


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator for the numeric feature columns named by the keys of ``blurs``.

    ``blurs`` maps each feature to a per-row smoothing variance, usually 0, for values that are less
    precise than they appear. ``support`` is the fraction of rows used to fit an estimate, and
    ``prior_rows`` is the weight of the global estimate in each group's. Iteration stops once no log
    determinant changes by more than ``tolerance``, or with a warning after ``max_steps``.
    """

    blurs: Mapping[str, Column]
    support: float = 0.6
    prior_rows: float = 20.0
    tolerance: float = 0.05
    max_steps: int = 20

    def distances(self, features_df: DataFrame, group_col: str) -> DataFrame:
        """Add ``distance``, the squared Mahalanobis distance of each row within its group.

        ``features_df`` must not contain nulls and should be materialized, as every iteration reads
        it. Rows are weighted by ``weight`` when fitting; zero-weight rows still get a distance. A
        row's covariance is modelled as its group's covariance divided by the row's ``precision``.
        """
        global_estimate = self._overall(features_df)
        salt = F.hash(*features_df.columns)
        medians_df = self._at_medians(features_df, [group_col]).withColumn(
            "start", _explode_initializations()
        )
        is_group_init = col("start") == "own"
        init_cols = [
            when(is_group_init, col(c)).otherwise(lit(global_estimate[c])).alias(c)
            for c in _METRIC_COLUMNS
        ]
        trial_key = struct(group_col, "start").alias("trial")
        # Initial estimates aren't fitted to a support, so their determinant can't signal convergence.
        estimates_df = medians_df.select(trial_key, *init_cols).withColumn(
            "log_det", lit(math.inf)
        )
        estimates_df = materialize(estimates_df, "estimates")
        lookup_size = estimates_df.count() * _ESTIMATE_WIDTH

        trials_df = features_df.withColumn("start", _explode_initializations()).select(
            *features_df.columns, trial_key
        )
        is_unconverged = col("change") > self.tolerance
        converged_dfs = []
        for _ in self._steps():
            lookup_df = estimates_df.select("trial", *_METRIC_COLUMNS)
            joined_df = join_broadcast_or_salted(
                trials_df, lookup_df, lookup_size, "trial", salt
            )
            moments_df = self._concentrated(joined_df, ["trial"])
            estimates_df = materialize(
                self._estimates(moments_df, global_estimate, self.prior_rows),
                "estimates",
            )
            converged_dfs.append(estimates_df.where(~is_unconverged))
            if (estimates_df := estimates_df.where(is_unconverged)).isEmpty():
                break

        min_det_estimate = min_by(
            struct(*_METRIC_COLUMNS), struct("log_det", "trial")
        ).alias("best")
        estimates_df = reduce(DataFrame.union, converged_dfs, estimates_df)
        best_df = estimates_df.groupBy(col("trial")[group_col].alias(group_col)).agg(
            min_det_estimate
        )
        joined_df = join_broadcast_or_salted(
            features_df,
            best_df.select(group_col, "best.*"),
            lookup_size,
            group_col,
            salt,
        )
        return joined_df.select(
            *features_df.columns, self._distance().alias("distance")
        )

    def _steps(self) -> Iterator[int]:
        yield from range(self.max_steps)
        log.warning(
            "A covariance has not settled in %d steps and is used as it is",
            self.max_steps,
        )

    def _at_medians(self, features_df: DataFrame, keys: list[str]) -> DataFrame:
        """Build initial estimates from each feature's median and interquartile range."""
        weight = col("weight")
        quartiles = [
            weighted_percentiles(col(name), weight, [0.25, 0.5, 0.75])
            for name in self.blurs
        ]
        mean_smoothing = [
            try_divide(F.sum(weight * variance), F.sum(weight))
            for variance in self.blurs.values()
        ]
        quartiles_df = features_df.groupBy(*keys).agg(
            array(*quartiles).alias("quartiles"), array(*mean_smoothing).alias("blurs")
        )
        stddev_sql = f"((q[2] - q[0]) / {_NORMAL_IQR}D)"
        cell_sql = f"if(i = j, coalesce({stddev_sql} * {stddev_sql} + blur, 0D), 0D)"
        scatter_sql = (
            f"transform(quartiles, (q, i) -> transform(blurs, (blur, j) -> {cell_sql}))"
        )
        centre_sql = "transform(quartiles, q -> coalesce(q[1], 0D))"
        initial_df = quartiles_df.withColumns(
            {"centre": expr(centre_sql), "scatter": expr(scatter_sql)}
        )
        return _with_inverse(initial_df.drop("quartiles", "blurs"))

    def _overall(self, features_df: DataFrame) -> Row:
        """Fit the global estimate over all rows."""
        estimate = self._at_medians(features_df, []).first()
        for _ in self._steps():
            moments_df = self._concentrated(_with_estimate(features_df, estimate), [])
            # A negligible prior weight makes the previous estimate the fallback if there are no rows.
            estimate = self._estimates(moments_df, estimate, prior_rows=1e-9).first()
            if estimate.change <= self.tolerance:
                break
        return estimate

    def _distance(self) -> Column:
        offsets = [f"(`{name}` - centre[{i}])" for i, name in enumerate(self.blurs)]
        terms = [
            f"{1 if i == j else 2} * {offsets[i]} * {offsets[j]} * inverse[{i}][{j}]"
            for i, j in combinations_with_replacement(range(len(offsets)), 2)
        ]
        return col("precision") * expr(" + ".join(terms))

    def _concentrated(self, joined_df: DataFrame, keys: list[str]) -> DataFrame:
        """Aggregate each group's nearest rows into weighted ``rows``, ``blurs`` and ``moments`` sums.

        The moment matrix is also weighted by precision, and its index 0 is the constant term 1.
        """
        factors = ["1D", *[f"`{name}`" for name in self.blurs]]
        n_features = len(self.blurs)
        indexes = range(len(factors))
        pairs = list(combinations_with_replacement(indexes, 2))
        moments = [expr(f"`precision` * {factors[i]} * {factors[j]}") for i, j in pairs]
        terms = [lit(1.0), *self.blurs.values(), *moments]
        weight = col("weight")
        bucket = floor(F.log(self._distance() + 1e-3) * _SHELLS).alias("shell")
        buckets_df = joined_df.groupBy(*keys, bucket).agg(
            F.max("log_det").alias("log_det"),
            array(*[F.sum(weight * term) for term in terms]).alias("sums"),
        )
        grouped_df = buckets_df.groupBy(*keys).agg(
            F.max("log_det").alias("earlier_log_det"),
            sort_array(collect_list(struct("shell", "sums"))).alias("shells"),
        )
        support_sums = expr(
            _NEAREST_SUPPORT_SQL.format(support=self.support, width=len(terms))
        )
        index_by_pair = {
            pair: index for index, pair in enumerate(pairs, 1 + n_features)
        }
        index_matrix = [
            [index_by_pair[min(i, j), max(i, j)] for j in indexes] for i in indexes
        ]
        return grouped_df.withColumn("sums", support_sums).selectExpr(
            *keys,
            "earlier_log_det",
            "sums[0] AS rows",
            f"slice(sums, 2, {n_features}) AS blurs",
            f"transform({_to_sql_array(index_matrix, 'L')}, line -> transform(line, i -> sums[i])) AS moments",
        )

    def _estimates(
        self, moments_df: DataFrame, prior: Row, prior_rows: float
    ) -> DataFrame:
        """Estimate the centre and scatter, shrunk towards ``prior`` with weight ``prior_rows``."""
        n_features = len(self.blurs)
        # The consistency factor corrects for the lower variance of a truncated normal distribution.
        cutoff = chi_square_quantile(self.support, n_features)
        consistency = self.support / chi_square_cdf(cutoff, n_features + 2)
        means_sql = f"transform(slice(moments[0], 2, {n_features}), m -> m / greatest(moments[0][0], 1e-30))"
        prior_centre_sql = _to_sql_array(prior.centre)
        scatter_sql = _POOLING_SQL.format(
            scatter=_to_sql_array(prior.scatter),
            consistency=consistency,
            prior_rows=prior_rows,
        )
        estimates_df = (
            moments_df.selectExpr(
                "*", f"rows / (rows + {prior_rows}D) AS own", f"{means_sql} AS means"
            )
            .selectExpr(
                "*",
                f"zip_with(means, {prior_centre_sql}, (mean, c) -> mean - c) AS apart",
            )
            .selectExpr(
                *moments_df.drop("rows", "blurs", "moments").columns,
                f"zip_with({prior_centre_sql}, apart, (c, way) -> c + own * way) AS centre",
                f"{scatter_sql} AS scatter",
            )
        )
        log_det_change = zeroifnull(F.abs(col("log_det") - col("earlier_log_det")))
        return _with_inverse(estimates_df).withColumn("change", log_det_change)


def _with_inverse(estimates_df: DataFrame) -> DataFrame:
    """Add the ``inverse`` and ``log_det`` of the ridge-regularised ``scatter`` matrix."""
    ridge_row_sql = f"transform(line, (cell, j) -> cell + if(i = j, {RIDGE}D, 0D))"
    regularised = expr(f"transform(scatter, (line, i) -> {ridge_row_sql})")
    regularised_df = estimates_df.withColumn("regularised", regularised)
    return regularised_df.withColumn("m", expr(_INVERSION_SQL)).select(
        *estimates_df.columns, "m.*"
    )


def _explode_initializations() -> Column:
    return explode(lit(["own", "overall"]))


def _with_estimate(features_df: DataFrame, estimate: Row) -> DataFrame:
    return features_df.withColumns({c: lit(estimate[c]) for c in _METRIC_COLUMNS})


def _to_sql_array(values: Sequence, suffix: str = "D") -> str:
    """Format a vector or matrix as a SQL array literal, with ``suffix`` as the numeric type suffix."""
    items = (
        _to_sql_array(x, suffix) if isinstance(x, Sequence) else f"{x}{suffix}"
        for x in values
    )
    return f"array({', '.join(items)})"
