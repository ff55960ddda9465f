"""Readers and writers for listing state, warehouse tables and reports."""

from autolot.sources.files import (
    append_partitions, publish_table, read_published, read_raw, read_report, read_state, read_table,
    records_to_table, stream_source_path, table_path, write_raw_csv, write_report, write_table,
)

__all__ = [
    "append_partitions", "publish_table", "read_published", "read_raw", "read_report", "read_state",
    "read_table", "records_to_table", "stream_source_path", "table_path", "write_raw_csv", "write_report",
    "write_table",
]
