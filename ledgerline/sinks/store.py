"""Tables kept as Parquet part folders listed in a small manifest.

Plain Parquet has no MERGE, no atomic replace, and overwriting a folder
while reading from it destroys the data. So a table here is a list of part
folders named in a manifest, ``<root>/<table>/_manifests/<number>.json``.
Every change writes new part folders and then a manifest with the next
number; the highest number counts. Nothing that is published is ever
written to, so a stop at any point leaves the table as it was.
An append belongs to a load id, and a re-run of that load takes the place
of its earlier part. Publishing several tables writes their manifests one
after the other: the store assumes a single writer per table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.session import delete_folder, join_path, list_names, read_text, write_text

def new_part(load_id: str) -> str:
    """A part folder of a load that no earlier run of it has used."""
    return f"load-{load_id}/{uuid.uuid4().hex}"


def of_load(part: str, load_id: str) -> bool:
    return part.startswith(f"load-{load_id}/")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Part folders that this object has written, by table.
        self.written: dict[str, set[str]] = {}

    # -- reading ---------------------------------------------------------------
    def _versions(self, name: str) -> list[int]:
        """Numbers of the manifests written so far, in order."""
        names = list_names(self.spark, join_path(self.root, name, "_manifests"))
        return sorted(int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit())

    def manifest(self, name: str) -> dict | None:
        versions = self._versions(name)
        if not versions:
            return None
        return json.loads(read_text(self.spark, join_path(self.root, name, "_manifests", f"{versions[-1]}.json")))

    def _write_manifest(self, name: str, doc: dict) -> None:
        version = max(self._versions(name), default=0) + 1
        write_text(self.spark, join_path(self.root, name, "_manifests", f"{version}.json"), json.dumps(doc))

    def exists(self, name: str) -> bool:
        return self.manifest(name) is not None

    def read(self, name: str) -> DataFrame:
        m = self.manifest(name)
        if m is None:
            raise FileNotFoundError(f"table {name} does not exist under {self.root}")
        schema = StructType.fromJson(json.loads(m["schema"]))
        paths = [join_path(self.root, name, p) for p in m["parts"]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # -- staging and publishing ------------------------------------------------
    def stage(self, name: str, df: DataFrame, part: str | None = None) -> str:
        """Write ``df`` as a part folder of ``name`` without publishing it."""
        part = part or f"part-{uuid.uuid4().hex}"
        self.written.setdefault(name, set()).add(part)
        df.write.mode("overwrite").parquet(join_path(self.root, name, part))
        return part

    def publish(self, name: str, parts: list[str], schema: StructType,
                meta: dict | None = None) -> None:
        """Make ``parts`` the table's content; ``meta`` is kept beside them
        (small facts about the parts, such as their largest id)."""
        doc = {"schema": schema.json(), "parts": parts}
        if meta:
            doc["meta"] = meta
        self._write_manifest(name, doc)

    def remove_replaced(self) -> None:
        """Delete the part folders that this object wrote and no table lists any
        more. Call it when nothing reads earlier versions; folders that other
        runs wrote are left alone."""
        for name, parts in self.written.items():
            replaced = parts - set((self.manifest(name) or {"parts": []})["parts"])
            for part in replaced:
                delete_folder(self.spark, join_path(self.root, name, part))
            parts -= replaced

    # -- table operations ------------------------------------------------------
    def ensure(self, name: str, schema: StructType) -> None:
        """Create ``name`` empty with ``schema`` if it does not exist; keep rows."""
        if not self.exists(name):
            self.publish(name, [], schema)

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace schema and rows of ``name`` with ``df``."""
        part = self.stage(name, df)
        self.publish(name, [part], df.schema)

    def append(self, name: str, df: DataFrame, load_id: str) -> None:
        """Add ``df`` as the part of load ``load_id``; re-running a load
        replaces its part instead of adding rows twice."""
        m = self.manifest(name)
        part = self.stage(name, df, new_part(load_id))
        parts = [p for p in m["parts"] if not of_load(p, load_id)] if m else []
        self.publish(name, [*parts, part], df.schema if m is None else StructType.fromJson(json.loads(m["schema"])))
