"""Validate and repair the control tables, where bad data silently changes readiness results."""
