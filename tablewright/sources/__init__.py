"""Readers and writers: Parquet tables, declared-schema CSV, raw text lines, SQL over named views."""
from tablewright.sources.files import read_csv, read_lines, read_table, table_source
from tablewright.sources.sinks import output_location, source_tag, work_root, write_table
from tablewright.sources.sql import run_sql

__all__ = [
    "output_location",
    "read_csv",
    "read_lines",
    "read_table",
    "run_sql",
    "source_tag",
    "table_source",
    "work_root",
    "write_table",
]
