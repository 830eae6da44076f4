"""Schemas, readers and writers."""

from tallyline.sources.tables import read_source, read_table, scan_csv, scan_sources, table_path
from tallyline.sources.text import (
    drop_final_cr,
    path_part,
    project_fields,
    scan_delimited,
    scan_lines,
    split_fields,
    split_plain,
    split_quoted,
)
from tallyline.sources.writers import report_lines, write_report, write_table

__all__ = [
    "drop_final_cr",
    "path_part",
    "project_fields",
    "read_source",
    "read_table",
    "report_lines",
    "scan_csv",
    "scan_delimited",
    "scan_sources",
    "scan_lines",
    "split_fields",
    "split_plain",
    "split_quoted",
    "table_path",
    "write_report",
    "write_table",
]
