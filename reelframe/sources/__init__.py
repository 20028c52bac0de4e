"""Typed sources and sinks."""

from reelframe.sources.readers import (
    read_credit_batches,
    read_dumps,
    read_feed,
    read_json_arrays,
    read_json_lines,
    read_table,
    read_tsv,
    read_tsv_raw,
)
from reelframe.sources.sinks import save_table, write_for_lookup, write_json_arrays, write_json_lines

__all__ = [
    "read_credit_batches",
    "read_dumps",
    "read_feed",
    "read_json_arrays",
    "read_json_lines",
    "read_table",
    "read_tsv",
    "read_tsv_raw",
    "save_table",
    "write_for_lookup",
    "write_json_arrays",
    "write_json_lines",
]
