"""Predict backup durations for planning backup windows.

The base model is a fleet-wide linear regression of log duration on log size. Corrections are fitted
to the residuals, first per backup kind and then per server, and shrunk toward zero for groups with
few samples. Unseen kinds and servers get no correction.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    var_pop,
    when,
)

from opslake.functions.lists import sum_entries
from opslake.functions.numbers import null_to_zero
from opslake.functions.times import MICROS_PER_SECOND, micros_between
from opslake.operators.joins import skew_join
from opslake.sources.schemas import BACKUP_SETS
from opslake.sources.workspace import stage

FLEET = "fleet"
REFINEMENT_LEVELS = ("kind", "server_name")
# Ridge penalties: act as pseudo-observations that shrink each regression toward zero.
LEVEL_PENALTY = 0.25
SLOPE_PENALTY = 4.0
# Clip predictions to between a microsecond and a few centuries to bound extreme extrapolation.
LOG_SECONDS_RANGE = (-14.0, 23.0)


def filter_timed_sets(backup_sets: DataFrame) -> DataFrame:
    """Return backup sets with positive `total_bytes` and `actual_seconds`."""
    backups = backup_sets.select(
        *BACKUP_SETS.key,
        "kind",
        "started_at",
        sum_entries("files.size_bytes").alias("total_bytes"),
        (micros_between("started_at", "finished_at") / MICROS_PER_SECOND).alias(
            "actual_seconds"
        ),
    )
    return backups.filter((col("total_bytes") > 0) & (col("actual_seconds") > 0))


def fit(training_df: DataFrame) -> DataFrame:
    """Fit one `intercept` and `slope` per `level` and `name` on `filter_timed_sets` output."""
    estimates = training_df.withColumn("estimate", lit(0.0))
    level_models = []
    for level in (FLEET, *REFINEMENT_LEVELS):
        level_models.append(stage(_fit_level_regressions(estimates, level)))
        estimates = _apply_level_corrections(estimates, level_models[-1], level)
    return reduce(DataFrame.unionByName, level_models)


def predict(backups: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_seconds` based on server, kind and size; null if the model is empty."""
    estimates = backups.withColumn("estimate", lit(0.0))
    for level in (FLEET, *REFINEMENT_LEVELS):
        estimates = _apply_level_corrections(
            estimates, model.filter(col("level") == level), level
        )
    lower_bound, upper_bound = map(lit, LOG_SECONDS_RANGE)
    clipped = when(
        isnotnull("estimate"), greatest(lower_bound, least("estimate", upper_bound))
    )
    return estimates.select(*backups.columns, exp(clipped).alias("predicted_seconds"))


def _fit_level_regressions(estimates: DataFrame, level: str) -> DataFrame:
    log_size = log("total_bytes")
    residual = log("actual_seconds") - col("estimate")
    count = F.count("*")
    slope = (
        count
        * covar_pop(log_size, residual)
        / (count * var_pop(log_size) + SLOPE_PENALTY)
    )
    group_key, penalty = (
        (lit(FLEET), 0) if level == FLEET else (col(level), LEVEL_PENALTY)
    )
    intercept = F.sum(residual) / (count + penalty) - slope * avg(log_size)
    return estimates.groupBy(group_key.alias("name")).agg(
        lit(level).alias("level"), intercept.alias("intercept"), slope.alias("slope")
    )


def _apply_level_corrections(
    estimates: DataFrame, level_model: DataFrame, level: str
) -> DataFrame:
    def predict_linear(intercept: Column, slope: Column) -> Column:
        return intercept + slope * log("total_bytes")

    if level == FLEET:
        intercept, slope = level_model.select("intercept", "slope").first() or (
            None,
            None,
        )
        return estimates.withColumn(
            "estimate", predict_linear(lit(intercept), lit(slope))
        )
    coefficients = level_model.select(col("name").alias(level), "intercept", "slope")
    correction = null_to_zero(predict_linear(col("intercept"), col("slope")))
    return (
        skew_join(estimates, coefficients, [level], "left")
        .withColumn("estimate", col("estimate") + correction)
        .drop("intercept", "slope")
    )
