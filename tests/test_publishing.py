"""A table survives a stop at any step of publishing, and re-runs replace their own rows only."""

from __future__ import annotations

import pytest

from ledgerline import session
from ledgerline.sinks import store as store_module
from ledgerline.sinks.store import TableStore


def rows(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "v int")


def values(store):
    return sorted(r.v for r in store.read("t").collect())


def test_stopped_publish_keeps_the_table(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    store.append("t", rows(spark, 1, 2), "first")

    def stop(*_):
        raise RuntimeError("stopped")

    for module, name in ((store_module, "write_text"), (TableStore, "stage")):
        with monkeypatch.context() as m:
            m.setattr(module, name, stop)
            with pytest.raises(RuntimeError):
                store.append("t", rows(spark, 3), "second")
        store.ensure("t", rows(spark).schema)
        assert values(store) == [1, 2]


def test_rerun_of_a_load_writes_new_folders(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append("t", rows(spark, 1), "first")
    store.append("t", rows(spark, 2), "second")
    before = store.read("t")  # a reader that has listed its files
    published = store.manifest("t")["parts"]
    store.append("t", rows(spark, 5), "first")
    assert sorted(r.v for r in before.collect()) == [1, 2]
    assert values(store) == [2, 5]
    assert not set(published[:1]) & set(store.manifest("t")["parts"])


def test_write_text_never_overwrites(spark, tmp_path):
    session.write_text(spark, str(tmp_path / "a"), "one")
    with pytest.raises(FileExistsError):
        session.write_text(spark, str(tmp_path / "a"), "two")
    assert session.read_text(spark, str(tmp_path / "a")) == "one"


def test_only_replaced_folders_of_this_run_are_removed(spark, tmp_path):
    earlier = TableStore(spark, str(tmp_path))
    earlier.replace("t", rows(spark, 1))
    store = TableStore(spark, str(tmp_path))
    store.replace("t", rows(spark, 2))
    store.replace("t", rows(spark, 3))
    store.remove_replaced()
    left = {p.name for p in (tmp_path / "t").iterdir()} - {"_manifests"}
    assert values(store) == [3] and left == earlier.written["t"] | set(store.manifest("t")["parts"])
