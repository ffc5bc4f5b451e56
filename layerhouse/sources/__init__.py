"""Readers: parquet tables and landed feed lines, split and typed."""

from layerhouse.sources.conform import REJECT_REASONS, classify, typed_columns
from layerhouse.sources.landed import data_lines, feed_name, for_feed, split_fields
from layerhouse.sources.tables import read_table

__all__ = ["REJECT_REASONS", "classify", "typed_columns", "data_lines", "feed_name", "for_feed",
           "split_fields", "read_table"]
