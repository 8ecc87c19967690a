"""Predict a bronze load's run time from its table and start time.

Log run time is modelled as a per-table intercept plus calendar effects shared by all tables: day
of week and a linear trend. Calendar effects are fitted with a fixed-effects regression, so they
are not confounded by which tables run on which days. The fit needs only per-table and per-day
sums, so a single aggregation of the status log trains the whole model.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.control.status_log import get_load_durations
from sluice.functions.times import SECOND, utc_day
from sluice.models.linear import weighted_sum
from sluice.operators.joins import lookup_join
from sluice.scratch import materialize

# Prior weight, in loads, for shrinking each table's intercept towards the mean across tables.
PRIOR_LOADS = 0.2

# Default number of days to extrapolate the trend.
HORIZON_DAYS = 365

# Keeps the regression solvable when the history is too short to estimate every calendar effect.
RIDGE_PENALTY = 0.01

# Multiples of a power of two sum without rounding error, regardless of row order.
_QUANTIZATION_STEP = 2.0**-16


def _build_calendar_features(
    day: Column, train_before: datetime, horizon_days: int
) -> list[Column]:
    elapsed_days = F.date_diff(day, utc_day(F.lit(train_before)))
    half_years = F.least(elapsed_days, F.lit(horizon_days)) / 180
    return [
        half_years,
        *((F.weekday(day) == weekday).cast("double") for weekday in range(1, 7)),
    ]


def _aggregate_totals(loads_df: DataFrame, values: list[Column]) -> DataFrame:
    """Count loads and sum ``values`` per table and per day; daily rows have a null table name."""
    sums = (
        F.sum(F.rint(value / _QUANTIZATION_STEP) * _QUANTIZATION_STEP)
        for value in values
    )
    grouped = loads_df.groupingSets(
        [["table_name"], ["load_day"]], "table_name", "load_day"
    )
    return grouped.agg(F.count("*").alias("loads"), F.array(*sums).alias("sums"))


def _fit_calendar_weights(totals_df: DataFrame, num_features: int) -> np.ndarray:
    """Regress the last summed value on the first ``num_features``, with table fixed effects.

    Features are constant within a day, so daily totals give the cross-products over all loads.
    Per-table totals give the between-table component, which is subtracted.
    """
    sums = F.col("sums")
    weight = F.when(F.isnull("table_name"), 1).otherwise(-1) / F.col("loads")
    cross_products = (
        F.zeroifnull(F.sum(sums[row] * sums[column] * weight))
        for row in range(num_features)
        for column in range(num_features + 1)
    )
    normal_equations = np.reshape(
        totals_df.select(*cross_products).first(), (num_features, num_features + 1)
    )
    return np.linalg.solve(
        normal_equations[:, :-1] + RIDGE_PENALTY * np.eye(num_features),
        normal_equations[:, -1],
    )


def predict_run_times(
    status: DataFrame, train_before: datetime, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Train on loads that started before ``train_before`` and predict run times for later ones.

    Tables without training data use the mean intercept. The trend is fitted on the full history.
    Because it is exponential, it is extrapolated for only ``horizon_days`` and then held constant.
    """
    loads_df = get_load_durations(status).withColumn(
        "actual_seconds", F.col("duration") / SECOND
    )
    is_training = F.col("start_time") < train_before
    day = utc_day("start_time")
    features = _build_calendar_features(day, train_before, horizon_days)
    training_df = loads_df.filter(is_training).withColumn("load_day", day)
    totals_df = materialize(
        _aggregate_totals(training_df, [*features, F.log1p("actual_seconds")])
    )
    weights = _fit_calendar_weights(totals_df, len(features))
    calendar_effect = weighted_sum(weights, features)

    *feature_sums, log_time_sum = (F.col("sums")[i] for i in range(len(features) + 1))
    residual_sum = (log_time_sum - weighted_sum(weights, feature_sums)).alias(
        "level_sum"
    )
    residuals_df = totals_df.filter(F.isnotnull("table_name")).select(
        "table_name", "loads", residual_sum
    )
    mean_intercept = F.avg((F.col("level_sum") / F.col("loads")).cast("decimal(18,9)"))
    prior_mean = float(residuals_df.select(mean_intercept).first()[0] or 0)
    intercept = (F.col("level_sum") + PRIOR_LOADS * prior_mean) / (
        F.col("loads") + PRIOR_LOADS
    )
    return (
        lookup_join(loads_df.filter(~is_training), residuals_df, "table_name", "left")
        .fillna(0, ["level_sum", "loads"])
        .select(
            "table_name",
            "start_time",
            "end_time",
            "actual_seconds",
            F.greatest(F.expm1(intercept + calendar_effect), F.lit(0.0)).alias(
                "predicted_seconds"
            ),
        )
    )
