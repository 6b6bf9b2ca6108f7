"""Jobs write under the shared folder the session names."""

from __future__ import annotations

from ledgerline.session import local_path, new_run_dir, work_dir


def test_run_folders_live_under_the_checkpoint_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    shared = local_path(work_dir(spark)).rstrip("/")
    assert shared == local_path(configured).rstrip("/")
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert local_path(first).startswith(shared + "/job/") and first != second
