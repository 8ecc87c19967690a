"""Lineage analysis: target dependency chains, shared sources and column lineage."""
