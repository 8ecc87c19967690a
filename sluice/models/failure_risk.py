"""Predict the probability that a bronze load fails from its table's load history.

Failures occur in streaks, and some tables are consistently unreliable. A logistic regression uses
the last two results and the table's historical failure odds. Loads are pre-aggregated by feature
combination, so the optimizer iterates over a few hundred rows regardless of the log size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.control.status_log import get_load_results
from sluice.models.linear import weighted_sum
from sluice.operators.measures import lag, trailing_sum, row_number, running_sum
from sluice.operators.ordered import Windows, apply_per_key
from sluice.scratch import materialize

# Pseudocounts that smooth the failure odds of tables with little history.
PRIOR_FAILURES = 0.25
PRIOR_SUCCESSES = 4.0

HISTORY_STEPS_PER_LOGIT = 4


def _with_load_history(status: DataFrame, windows: Windows) -> DataFrame:
    """Return loads with ``recent``, a bitmask of the previous two results, and ``record``, the
    smoothed and binned log odds of failure over earlier loads.
    """
    failure_flag = F.col("failed").cast("int")
    loads_df = get_load_results(status, "start_time")
    history_df = windows.scan(
        loads_df,
        ["start_time"],
        number=row_number(),
        so_far=running_sum(failure_flag),
        last=lag(failure_flag),
        last_two=trailing_sum(failure_flag, 2),
    )
    failure_lag_2 = F.col("last_two") - F.col("last")
    recent_bitmask = F.coalesce(2 * failure_lag_2 + F.col("last"), F.lit(0))
    past_failures = F.col("so_far") - failure_flag
    past_successes = F.col("number") - 1 - past_failures
    log_odds = F.ln(
        (past_failures + PRIOR_FAILURES) / (past_successes + PRIOR_SUCCESSES)
    )
    binned_log_odds = (
        F.rint(log_odds * HISTORY_STEPS_PER_LOGIT) / HISTORY_STEPS_PER_LOGIT
    )
    return history_df.select(
        *loads_df.columns,
        recent_bitmask.alias("recent"),
        binned_log_odds.alias("record"),
    )


def _build_features() -> list[Column]:
    """Build features that give each ``recent`` pattern its own intercept and ``record`` slope."""
    indicators = [
        (F.col("recent") == bits).cast("double") for bits in (0b01, 0b10, 0b11)
    ]
    return [
        F.col("record"),
        *indicators,
        *(indicator * F.col("record") for indicator in indicators),
    ]


def _fit(training_df: DataFrame) -> Column:
    """Fit the model and return a failure probability expression over ``recent`` and ``record``."""
    counts_df = materialize(training_df.groupBy("recent", "record", "failed").count())
    label_counts = dict(counts_df.groupBy("failed").sum("count").collect())
    if len(label_counts) < 2:
        prior_loads = PRIOR_FAILURES + PRIOR_SUCCESSES
        return F.lit(
            (label_counts.get(True, 0) + PRIOR_FAILURES)
            / (sum(label_counts.values()) + prior_loads)
        )
    model = LogisticRegression(weightCol="count", regParam=1e-4, maxIter=30).fit(
        counts_df.select(
            array_to_vector(F.array(*_build_features())).alias("features"),
            F.col("failed").cast("double").alias("label"),
            "count",
        )
    )
    logit = weighted_sum(
        [model.intercept, *model.coefficients], [F.lit(1), *_build_features()]
    )
    return 1 / (1 + F.exp(-logit))


def predict_failure_probabilities(
    status: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on loads that started before ``train_before`` and score all later ones.

    Each score uses only loads that started earlier. ``failed`` is the actual outcome.
    """
    loads_df = materialize(apply_per_key(status, ["table_name"], _with_load_history))
    is_training = F.col("start_time") < train_before
    probability = _fit(loads_df.filter(is_training))
    return loads_df.filter(~is_training).select(
        "table_name", "start_time", "failed", probability.alias("failure_probability")
    )
