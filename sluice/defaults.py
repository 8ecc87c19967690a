"""Default parameters shared by several jobs. Each can be overridden per job."""

from datetime import datetime, timezone

AS_OF = datetime(2025, 5, 1, tzinfo=timezone.utc)
"""Cutoff timestamp up to which the logs are assumed to be complete."""

LOADER_TIMEOUT_SECONDS = 1000
"""Maximum run time of a named loader."""

CONCURRENCY = 2
"""Maximum number of concurrent transformations in a workflow."""
