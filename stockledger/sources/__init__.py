"""Readers and writers: declared-schema inputs, CSV, JDBC and published tables."""

from stockledger.sources.tables import read_input, read_inputs
from stockledger.sources.csv import csv_scan, csv_sink
from stockledger.sources.store import publish_tables, read_published, table_scan

__all__ = [
    "read_input",
    "read_inputs",
    "csv_scan",
    "csv_sink",
    "publish_tables",
    "read_published",
    "table_scan",
]
