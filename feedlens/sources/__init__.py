"""Input tables, delivery resolution and raw record lines."""

from feedlens.sources.deliveries import current_batches, current_deliveries, latest_per_key
from feedlens.sources.tables import FeedTables, read_table

__all__ = ["FeedTables", "current_batches", "current_deliveries", "latest_per_key", "read_table"]
