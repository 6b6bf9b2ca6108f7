"""Sources: landed tables, JSON envelopes, delimited files and raw lines."""

from ledgerline.sources.tables import TABLE_SCHEMAS, read_table, table_path
from ledgerline.sources.json_envelope import parse_envelope
from ledgerline.sources.delimited import scan_delimited
from ledgerline.sources.lines import scan_lines, scan_numbered_lines

__all__ = ["TABLE_SCHEMAS", "read_table", "table_path", "parse_envelope",
           "scan_delimited", "scan_lines", "scan_numbered_lines"]
