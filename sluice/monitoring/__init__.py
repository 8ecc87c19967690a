"""Reports on load history: volumes, run times, failures and timelines."""
