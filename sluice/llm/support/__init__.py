"""Shared utilities for the corpus operators: batches, files, tiles, prefix sums and clustering."""
