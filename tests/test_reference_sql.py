"""Every job that has a DuckDB statement in ``plans/sql`` returns the same
rows as that statement, on the sf0.01 tables and on the odd-rows copy
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import applications, payments, reference_sql, reference_sql_names, users

from duck_tables import as_bag, duck_views

MODULES = (applications, payments, users)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    got = job(name)(spark, root).collect()
    expected = duck_views(root).sql(reference_sql(name)).fetchall()
    assert as_bag(got) == as_bag(expected)
