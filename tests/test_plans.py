"""Physical-plan checks: range filters reach the scans, no Python UDFs run."""

from __future__ import annotations

import os

import pytest

from ledgerline.operators import reconcile
from ledgerline.plans import applications, payments, users


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_range_is_pushed_to_every_scan(spark, data_root):
    in_range = [reconcile.key_range(df, "id", 5008804, 9000000)
                for df in applications.load_copies(spark, os.path.join(data_root, "sf0.01"))]
    text = plan(reconcile.per_key(*in_range, "id", applications.COLUMNS))
    assert text.count("FileScan parquet") == text.count("GreaterThanOrEqual(id,5008804)") == 2
    assert "Join" not in text
    # A full outer join could not split an id with many different rows.
    assert "FullOuter" not in plan(reconcile.paired(*in_range, "id", applications.COLUMNS))


@pytest.mark.parametrize("fn", [
    applications.reconcile_columns_null_safe, applications.findings_preview, applications.pair_fanout,
    payments.customer_daily_payments, payments.duplicate_payments, payments.payment_load_audit,
    users.parse_user_responses, users.changed_users, users.department_counts,
])
def test_no_python_udf(spark, data_root, fn):
    text = plan(fn(spark, os.path.join(data_root, "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in text


def test_repeated_payments_are_sought_in_as_many_tasks_as_the_lines_need(spark, data_root, monkeypatch):
    root = os.path.join(data_root, "sf0.001")
    monkeypatch.setattr(payments, "LINES_PER_TASK", 100)
    text = plan(payments.duplicate_payments(spark, root))
    tasks = payments.load_inputs(spark, root)[1].count() // 100 + 1
    assert tasks > 8 and f", {tasks}), REPARTITION_BY_NUM" in text
    # Distinct counts by Spark's own expansion would fill memory with three rows a line first.
    assert "Expand" not in text


def _partial_before_exchange(text: str, function: str) -> bool:
    """True when the plan has a partial aggregate of ``function`` (the
    map-side combine) as well as the final one."""
    return f"partial_{function}" in text and "Exchange" in text


def test_hot_keys_are_combined_map_side(spark, data_root):
    from ledgerline.plans import users as U
    root = os.path.join(data_root, "sf0.001")
    daily = payments.customer_daily_payments(spark, root)
    assert _partial_before_exchange(plan(daily), "sum")
    latest = U.latest_users(U.user_rows(U.elements(U.checked_responses(U.load_responses(spark, root)))))
    assert _partial_before_exchange(plan(latest), "max_by")
    key_issues = applications.application_key_issues(spark, root)
    assert _partial_before_exchange(plan(key_issues), "count")
