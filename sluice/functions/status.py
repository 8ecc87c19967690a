"""Load status constants and expressions. Comparisons are case- and whitespace-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses reported by loaders.
COMPLETED = "Completed"
FAILED = "Failed"
RUNNING = "Running"
CANCELLED = "Cancelled"

# Audit message for a load blocked by the dependency check.
DEPENDENCIES_INCOMPLETE_MESSAGE = "Silver Table dependencies are not completed"

# Placeholder shown in reports when the error message is missing.
NO_MESSAGE = "(none)"


def has_status(*statuses: str) -> Column:
    """Return whether ``load_status`` is in ``statuses``; a null status yields false, not null."""
    return F.col("load_status").isNotNull() & F.col("load_status").isin(*statuses)


def status_rank() -> Column:
    """Rank the status by sort order relative to 'Completed': 0 before or null, 1 equal, 2 after.

    Used to check whether a group's maximum status is 'Completed'. Spark can use hash aggregation
    for a numeric max, but falls back to sort aggregation for a string max.
    """
    return F.when(F.col("load_status") > COMPLETED, 2).otherwise(
        has_status(COMPLETED).cast("int")
    )
