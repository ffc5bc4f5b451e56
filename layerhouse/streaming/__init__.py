"""Continuous loading of landed files with Structured Streaming."""

from layerhouse.streaming.feeds import LINES_SCHEMA, landed_line_stream, start_customer_upsert, start_feed_ingest

__all__ = ["LINES_SCHEMA", "landed_line_stream", "start_customer_upsert", "start_feed_ingest"]
