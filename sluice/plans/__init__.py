"""Load planning: worklists, load gate variants (readiness checks) and the load plan."""
