"""Reading the feed and stored tables, and writing datasets, reports and snapshots."""

from salesflow.sources.tables import read_feed, read_table, read_tables, spread

__all__ = ["read_feed", "read_table", "read_tables", "spread"]
