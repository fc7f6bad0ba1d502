"""Minimum-covariance-determinant estimates for many cohorts at once, with built-in functions only.

Each concentration step (Rousseeuw and Van Driessen, 1999) refits a cohort to the rows nearest its
current estimate, which can only lower the determinant. Several starts take two steps each, and
the best of them goes on. No step sorts a cohort: rows are summed into narrow bands of distance, and
the nearest bands are taken. A floor is added to each variance, as in the regularised estimator
(Boudt et al., 2020), so a feature that is mostly constant does no harm.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    log2,
    pmod,
    transform,
    xxhash64,
)

from opslake.operators.joins import skew_join
from opslake.operators.ordered import first_per_group
from opslake.sources.workspace import stage, temporary_stages

SUPPORT_FRACTION = 0.75
REWEIGHTING_LEVEL = 0.975
RANDOM_STARTS = 8
TOLERANCE = 0.01
_ESTIMATE_KEYS = ("cohort", "start")
_BANDS_PER_DOUBLING = 16
_NORMAL_IQR = 1.349


def chi_square_cdf(value: float, degrees: int) -> float:
    """The chance that a chi-square variable is at most `value`, by the gamma function's series."""
    shape, half = degrees / 2, value / 2
    terms = range(int(value) + 100) if value > 0 else ()
    return sum(
        math.exp((shape + term) * math.log(half) - half - math.lgamma(shape + term + 1))
        for term in terms
    )


def chi_square_quantile(level: float, degrees: int) -> float:
    """The inverse of `chi_square_cdf`, by bisection."""
    low, high = 0.0, 100.0 + 10 * degrees
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < level else (low, middle)
        )
    return high


def _consistency_factor(share: float, size: int) -> float:
    """What undoes the shrinking of a normal covariance that is taken from its central `share`."""
    return share / chi_square_cdf(chi_square_quantile(share, size), size + 2)


def squared_mahalanobis_distance(size: int) -> Column:
    """The squared Mahalanobis distance of `vector` from `center` under `precision`."""
    offsets = [f"(vector[{i}] - center[{i}])" for i in range(size)]

    def row(i: int) -> str:
        terms = (
            f"{2 - (i == j)} * precision[{i * size + j}] * {offsets[j]}"
            for j in range(i + 1)
        )
        return f"{offsets[i]} * ({' + '.join(terms)})"

    return greatest(expr(" + ".join(map(row, range(size)))), lit(0.0))


def _invert_covariance(
    estimates: DataFrame, size: int, keys: Sequence[str] = _ESTIMATE_KEYS
) -> DataFrame:
    """Replace the row-major `covariance` by `precision` and `log_determinant`.

    Sweeping a symmetric matrix on every pivot leaves its negated inverse, and the product of the
    pivots is its determinant.
    """
    swept = expr(f"""
        aggregate(
            sequence(0, {size - 1}),
            named_struct('cells', covariance, 'log_determinant', 0D),
            (state, k) -> named_struct(
                'cells', transform(state.cells, (cell, at) -> CASE
                    WHEN at = k * {size + 1} THEN -1 / cell
                    WHEN k IN (at div {size}, at % {size}) THEN cell / state.cells[k * {size + 1}]
                    ELSE cell - state.cells[at - at % {size} + k]
                        * state.cells[k * {size} + at % {size}] / state.cells[k * {size + 1}]
                END),
                'log_determinant', state.log_determinant + ln(state.cells[k * {size + 1}])))
    """)
    return estimates.withColumn("swept", swept).select(
        *keys,
        "center",
        transform("swept.cells", lambda cell: -cell).alias("precision"),
        "swept.log_determinant",
    )


def _init_from_medians(rows: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Medians and quartile ranges. Rounding bounds the counts that the aggregate has to keep."""
    size = len(floors)
    quartiles = rows.groupBy("cohort", lit(-1).alias("start")).agg(
        *(
            expr(
                f"percentile(rint(vector[{i}] / {floor}D * 8), array(0.25, 0.5, 0.75)) AS q{i}"
            )
            for i, floor in enumerate(floors)
        )
    )
    center = [f"q{i}[1] * {floor / 8}D" for i, floor in enumerate(floors)]
    spreads = [f"(q{i}[2] - q{i}[0]) / {8 * _NORMAL_IQR}D" for i in range(size)]
    cells = [
        f"(1 + pow({spreads[i]}, 2)) * {floors[i] ** 2}D" if i == j else "0D"
        for i, j in product(range(size), repeat=2)
    ]
    return _build_estimates(quartiles, center, cells)


def _build_estimates(
    totals: DataFrame, center: Sequence[str], covariance: Sequence[str]
) -> DataFrame:
    stated = totals.selectExpr(
        *_ESTIMATE_KEYS,
        f"array({', '.join(center)}) AS center",
        f"array({', '.join(covariance)}) AS covariance",
    )
    return _invert_covariance(stated, len(center))


def _moment_expressions(size: int) -> dict[str, str]:
    """What is summed over rows to get their mean and covariance, by the name of the sum."""
    pairs = combinations_with_replacement(range(size), 2)
    return (
        {"n": "1D"}
        | {f"sum_{i}": f"vector[{i}]" for i in range(size)}
        | {f"sum_{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in pairs}
    )


def _sum_by_keys(
    rows: DataFrame, keys: Sequence[Column | str], terms: dict[str, str]
) -> DataFrame:
    sums = (expr(f"sum({term}) AS {name}") for name, term in terms.items())
    return rows.groupBy(*keys).agg(*sums)


def _estimate_from_moments(
    totals: DataFrame, floors: Sequence[float], share: float
) -> DataFrame:
    size = len(floors)
    factor = _consistency_factor(share, size)
    cells = [
        f"{factor}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n"
        f" + {floors[i] ** 2 * (i == j)}D"
        for i, j in product(range(size), repeat=2)
    ]
    return _build_estimates(totals, [f"sum_{i} / n" for i in range(size)], cells)


def _init_from_random_subsets(
    rows: DataFrame, floors: Sequence[float], count: int
) -> DataFrame:
    """Fits to the fewest rows that span the space, so that some are likely to hold no outlier."""
    size = len(floors)
    lot = pmod(F.hash("vector"), count * (size + 1)).alias("lot")
    drawn = first_per_group(
        rows.select("*", lot), ["cohort", "lot"], [xxhash64("vector")]
    )
    start = (col("lot") % count).alias("start")
    return _estimate_from_moments(
        _sum_by_keys(drawn, ["cohort", start], _moment_expressions(size)),
        floors,
        SUPPORT_FRACTION,
    )


def _concentrate(
    rows: DataFrame, estimates: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """Refit each cohort to its nearest rows; the band at the edge counts only in part."""
    moments = _moment_expressions(len(floors))
    band = F.floor(
        _BANDS_PER_DOUBLING * log2(1 + squared_mahalanobis_distance(len(floors)))
    ).alias("band")
    bands = _sum_by_keys(
        skew_join(rows, estimates, ["cohort"]), [*_ESTIMATE_KEYS, band], moments
    )
    cohort = Window.partitionBy(*_ESTIMATE_KEYS)
    nearer = F.sum("n").over(cohort.orderBy("band")) - col("n")
    part = least((support * F.sum("n").over(cohort) - nearer) / col("n"), lit(1.0))
    nearest = bands.withColumn("part", part).filter(col("part") > 0)
    totals = _sum_by_keys(
        nearest, _ESTIMATE_KEYS, {name: f"part * {name}" for name in moments}
    )
    return _estimate_from_moments(totals, floors, support)


def _reweight(
    rows: DataFrame, estimates: DataFrame, floors: Sequence[float]
) -> DataFrame:
    """Refit to all rows that the raw estimate does not flag, which makes it far more efficient."""
    size = len(floors)
    is_near = squared_mahalanobis_distance(size) <= chi_square_quantile(
        REWEIGHTING_LEVEL, size
    )
    near = skew_join(rows, estimates, ["cohort"]).filter(is_near)
    return _estimate_from_moments(
        _sum_by_keys(near, _ESTIMATE_KEYS, _moment_expressions(size)),
        floors,
        REWEIGHTING_LEVEL,
    )


def fit_robust_estimates(
    rows: DataFrame,
    floors: Sequence[float],
    support: float = SUPPORT_FRACTION,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """The `center`, row-major `precision` and `log_determinant` of each `cohort` of `vector`s.

    Every row takes part in every step of its cohort, so pass stored rows. `floors` gives the least
    standard deviation of each feature. Up to 1 - `support` of a cohort may be outliers. A cohort
    takes steps until its log determinant falls by `tolerance` or less, which must happen since the
    floors bound it. As with any such search, the minimum found need not be the global one.
    """
    with temporary_stages(rows.sparkSession) as store:
        starts = _init_from_medians(rows, floors).union(
            _init_from_random_subsets(rows, floors, RANDOM_STARTS)
        )
        for _ in range(2):
            starts = _concentrate(rows, store(starts), floors, support)
        moving = store(
            first_per_group(starts, ["cohort"], ["log_determinant", "start"])
        )
        settled = []
        while not settled or not moving.isEmpty():
            before = moving.select(
                *_ESTIMATE_KEYS, col("log_determinant").alias("before")
            )
            stepped = store(
                _concentrate(rows, moving, floors, support).join(
                    before, [*_ESTIMATE_KEYS]
                )
            )
            has_fallen = col("log_determinant") < col("before") - tolerance
            settled.append(stepped.filter(~has_fallen))
            moving = stepped.filter(has_fallen)
        return stage(
            _reweight(rows, reduce(DataFrame.union, settled), floors).drop("start")
        )


def blend_estimates(weighted: DataFrame, key: str, size: int) -> DataFrame:
    """For each `key`, the mean of a few estimates' centres and covariances by their `weight`."""

    def mean(name: str, length: int) -> Column:
        total = (
            f"sum(weight * {name}[{place}]) / sum(weight)" for place in range(length)
        )
        return expr(f"array({', '.join(total)})")

    # Inverting a precision gives the covariance back.
    precisions = weighted.withColumnRenamed("precision", "covariance")
    inverse = _invert_covariance(precisions, size, [key, "weight"])
    means = inverse.groupBy(key).agg(
        mean("center", size).alias("center"),
        mean("precision", size**2).alias("covariance"),
    )
    return _invert_covariance(means, size, [key])
