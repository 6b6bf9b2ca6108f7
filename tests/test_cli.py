"""The command-line runner lists every job and writes a job's result."""

from __future__ import annotations

import os

from ledgerline.__main__ import JOB_MODULES, job_names, main


def test_every_listed_job_exists():
    for module in JOB_MODULES:
        for name in module.JOBS:
            assert callable(getattr(module, name))
    assert len(job_names()) == sum(len(m.JOBS) for m in JOB_MODULES)


def test_runs_a_job_and_writes_its_result(spark, data_root, tmp_path):
    out = str(tmp_path / "summary")
    assert main(["application_source_counts", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    rows = {r.side: r.rows for r in spark.read.parquet(out).collect()}
    assert set(rows) == {"local", "remote"} and all(v > 0 for v in rows.values())
