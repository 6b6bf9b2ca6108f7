"""Column functions: built-in Spark expressions, no Python UDFs."""

from ledgerline.functions.text import contains_any, fill_null, fold_case, full_name, pipe_payload, plain_double
from ledgerline.functions.numeric import is_plain_decimal, percent
from ledgerline.functions.calendar import archive_name, is_weekday, route_of, weekday_index, weekday_name
from ledgerline.functions.rows import null_safe_row_hash, row_json
from ledgerline.functions.csv import csv_field_count, csv_fields, field_struct, parse_csv_fields, strip_one_cr
from ledgerline.functions.findings import finding_message

__all__ = [
    "contains_any", "fill_null", "fold_case", "full_name", "pipe_payload", "plain_double",
    "is_plain_decimal", "percent",
    "archive_name", "is_weekday", "route_of", "weekday_index", "weekday_name",
    "null_safe_row_hash", "row_json",
    "csv_field_count", "csv_fields", "field_struct", "parse_csv_fields", "strip_one_cr",
    "finding_message",
]
