"""Changelogs of keyed targets: every accepted change, typed, kept beside the target.

``<table>/changelog`` holds one part folder per write. Compaction rewrites the parts
that reach below a point in send order and keeps of the changes below it only each
key's last one, so every state from that point on can still be rebuilt. A compacted
part counts once its ``_replaces`` file is there, which names the parts that it
stands for; readers never see a change twice or miss one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators.changes import latest_per_key
from changeflow.plans.spec import TableSpec
from changeflow.sources.targets import TargetStore, new_part, state_schema

FOLDER = "changelog"
REPLACES = "_replaces"
COMPACTED = "compacted"


class Changelog:
    """The stored changes of one keyed target."""

    def __init__(self, store: TargetStore, spec: TableSpec):
        self.store, self.spec, self.schema = store, spec, state_schema(spec)
        self.path = f"{store.table_dir(spec)}/{FOLDER}"
        self._own: set[str] = set()  # part folders that this object has written

    def _compacted(self) -> list[str]:
        fs = self.store.fs
        return [p for p in fs.complete_parts(f"{self.path}/{COMPACTED}") if fs.exists(f"{p}/{REPLACES}")]

    def _replaced(self) -> set[str]:
        """Names of all parts that compacted ones stand for, directly or not."""
        return {name for part in self._compacted() for name in self.store.fs.read_text(f"{part}/{REPLACES}").split()}

    def parts(self) -> list[str]:
        """The part folders that make up the changelog now."""
        replaced = self._replaced()
        return [part for part in self.store.fs.complete_parts(self.path) + self._compacted() if part.rsplit("/", 1)[1] not in replaced]

    def append(self, changes: DataFrame) -> None:
        """Store ``changes``; copies of one collapse to the one that landed first."""
        rows = latest_per_key(changes.select(*self.schema.fieldNames()), ["_batch", "_pos"])
        self._write(rows, new_part(self.path))

    def read(self) -> DataFrame:
        return self._read(self.parts())

    def compact(self, cut: int) -> None:
        """Drop every change below batch ``cut`` that a later one of its key, also below it, has superseded.

        Last changes stay even if they are deletes, since older changes may still
        land. Parts that hold no change below ``cut`` are left as they are. Replaced
        parts are removed from storage if this object wrote them; older ones are left to
        the storage's retention rules and no longer read.
        """
        parts = self.parts()
        if not parts:
            return
        reaching = self._read(parts).where(F.col("_batch") < cut).select(F.element_at(F.split(F.input_file_name(), "/"), -2).alias("part"))
        names = {row.part for row in reaching.distinct().collect()}
        old = [part for part in parts if part.rsplit("/", 1)[1] in names]
        if not old:
            return
        rows = self._read(old)
        last = latest_per_key(rows.where(F.col("_batch") < cut), self.spec.keys)
        part = new_part(f"{self.path}/{COMPACTED}")
        self._write(last.unionByName(rows.where(F.col("_batch") >= cut)), part)
        self.store.fs.write_text(f"{part}/{REPLACES}", "\n".join(sorted(names | self._replaced())))
        for folder in self._own.intersection(old):
            self.store.fs.remove_folder(folder)
            self._own.remove(folder)

    def _read(self, parts: list[str]) -> DataFrame:
        spark = self.store.spark
        return spark.read.schema(self.schema).parquet(*parts) if parts else spark.createDataFrame([], self.schema)

    def _write(self, rows: DataFrame, part: str) -> None:
        """Sorted by batch, so that reading from a point on skips what lies before it."""
        rows.select(*self.schema.fieldNames()).sortWithinPartitions("_batch", "_pos").write.parquet(part)
        self._own.add(part)
