"""Models trained on the status logs: load forecasting, and clustering of sources and errors."""
