"""Readers for the raw feeds: landed feed tables, delivered text files and sale topics."""

from tillroll.sources.feeds import (
    customer_feed,
    feed_manifest,
    read_feed_table,
    sale_feed,
    sale_topic,
)
from tillroll.sources.text import number_lines_in_files, scan_text_lines
from tillroll.sources.topic import TOPIC_SCHEMA, from_kafka_records, read_topic_stream

__all__ = [
    "TOPIC_SCHEMA",
    "customer_feed",
    "feed_manifest",
    "from_kafka_records",
    "number_lines_in_files",
    "read_feed_table",
    "read_topic_stream",
    "sale_feed",
    "sale_topic",
    "scan_text_lines",
]
