"""Base queries over the control tables, used as inputs by most jobs."""
