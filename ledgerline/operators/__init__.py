"""Reusable DataFrame operators the jobs are built from."""

from ledgerline.operators.compute import evaluate_once
from ledgerline.operators.constraints import key_violations, orphans
from ledgerline.operators.dedupe import latest_per_key, one_copy_per_key
from ledgerline.operators.metrics import count_by_type, mean_rounded, share, stack_metrics
from ledgerline.operators.reconcile import (classify, columns_differ, columns_differ_null_safe, compact,
                                            expand, key_range, paired, rows_differ, shape_findings)
from ledgerline.operators.sequence import preceding_weight

__all__ = [
    "evaluate_once", "key_violations", "orphans", "latest_per_key", "one_copy_per_key",
    "count_by_type", "mean_rounded", "share", "stack_metrics",
    "classify", "columns_differ", "columns_differ_null_safe", "compact", "expand", "key_range",
    "paired", "rows_differ", "shape_findings", "preceding_weight",
]
