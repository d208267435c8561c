"""Target tables, quarantine and changelogs on shared storage.

A target table is a folder ``<root>/<dataset>/<table>`` holding:

* ``_table``: its definition (typed columns, primary key, clustering columns),
  written when the table is created, and again when it is extended;
* ``v=<n>-<id>``: one complete version of a keyed table: every key's last change
  with its order columns and delete marker, hidden on read, so that later merges
  stay correct for late and replayed changes. A version becomes current once it is
  complete (``_SUCCESS``), so a reader never sees a half-written table;
* ``changes``: changes that no version holds yet, one part folder per write, with
  the last change of each key. Readers merge them with the current version. The
  next version takes them in and lists them in its ``_merged`` file;
* ``rows``: for keyless tables, the appended rows, one part folder per append,
  never holding a change twice.

Writers that only append changes may run side by side. A table has one merging
writer at a time. No table data is deleted here: how long superseded versions and merged
parts are kept is for the storage's own retention rules.

Version bookkeeping uses the Hadoop FileSystem of the session, so the same
code works on a local disk and on cluster storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.changes import latest_per_key
from changeflow.plans.bounded import bounded_broadcast
from changeflow.plans.spec import TableSpec

DEFINITION = "_table"
VERSION_PREFIX = "v="
CHANGES_FOLDER = "changes"
MERGED_LIST = "_merged"
APPEND_FOLDER = "rows"


class Storage:
    """Small driver-side file-system operations through Hadoop's FileSystem."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        jpath = self._jvm.org.apache.hadoop.fs.Path(path)
        return jpath, jpath.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        jpath, fs = self._path(path)
        return bool(fs.exists(jpath))

    def write_text(self, path: str, text: str) -> None:
        """Create a small file; fails if it exists (never overwrites)."""
        jpath, fs = self._path(path)
        stream = fs.create(jpath, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        jpath, fs = self._path(path)
        stream = fs.open(jpath)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def remove_folder(self, path: str) -> None:
        """Remove a folder; only for folders that the caller has written itself."""
        jpath, fs = self._path(path)
        fs.delete(jpath, True)

    def list_names(self, path: str) -> list[str]:
        jpath, fs = self._path(path)
        if not fs.exists(jpath):
            return []
        return [s.getPath().getName() for s in fs.listStatus(jpath)]

    def complete_parts(self, path: str) -> list[str]:
        """The folders below ``path`` that Spark has written to their end."""
        return [f"{path}/{name}" for name in sorted(self.list_names(path)) if self.exists(f"{path}/{name}/_SUCCESS")]


def new_part(path: str) -> str:
    """A part folder that no other writer uses."""
    return f"{path}/part-{uuid.uuid4().hex}"


def _schema_json(schema: T.StructType) -> str:
    return schema.json()


class TargetStore:
    """Target tables of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = Storage(spark)

    def table_dir(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.target_dataset}/{spec.target_table}"

    def definition(self, spec: TableSpec) -> dict:
        spec.check_names()
        return {
            "table_name": spec.table_name,
            "schema": _schema_json(spec.target_schema()),
            "primary_key": list(spec.keys),
            "cluster_columns": list(spec.cluster_columns),
            "keyless": not spec.keys,
        }

    def ensure_table(self, spec: TableSpec, extend: bool = False) -> bool:
        """Create the table if absent; returns True when it was created.

        If an existing table has another schema the call raises, or with
        ``extend`` stores a further definition, which holds from now on. Rows
        written before have NULL in columns that are new since.
        """
        folder = self.table_dir(spec)
        wanted = self.definition(spec)
        known = self._definitions(spec)
        if known:
            if self.read_definition(spec)["schema"] == wanted["schema"]:
                return False
            if not extend:
                raise ValueError(f"{spec.target_table}: existing table has another schema")
        self.fs.write_text(f"{folder}/{DEFINITION}{f'-{len(known):06d}' if known else ''}", json.dumps(wanted))
        return not known

    def _definitions(self, spec: TableSpec) -> list[str]:
        return sorted(name for name in self.fs.list_names(self.table_dir(spec)) if name.startswith(DEFINITION))

    def read_definition(self, spec: TableSpec) -> dict:
        return json.loads(self.fs.read_text(f"{self.table_dir(spec)}/{self._definitions(spec)[-1]}"))

    def versions(self, spec: TableSpec) -> list[str]:
        """Names of the table's complete versions, the current one last."""
        folder = self.table_dir(spec)
        return sorted(name for name in self.fs.list_names(folder)
                      if name.startswith(VERSION_PREFIX) and self.fs.exists(f"{folder}/{name}/_SUCCESS"))

    def current_path(self, spec: TableSpec) -> str | None:
        versions = self.versions(spec)
        return f"{self.table_dir(spec)}/{versions[-1]}" if versions else None

    def _merged_parts(self, version: str | None) -> list[str]:
        """Names of the change parts a version holds. Merging a part again would change nothing."""
        listed = f"{version}/{MERGED_LIST}"
        return self.fs.read_text(listed).split() if version and self.fs.exists(listed) else []

    def pending_parts(self, spec: TableSpec) -> list[str]:
        """Change parts that the current version does not hold yet."""
        merged = set(self._merged_parts(self.current_path(spec)))
        return [part for part in self.fs.complete_parts(f"{self.table_dir(spec)}/{CHANGES_FOLDER}")
                if part.rsplit("/", 1)[1] not in merged]

    def write_version(self, rows: DataFrame, spec: TableSpec, clustered: bool = True, merged: Sequence[str] = ()) -> str:
        """Write ``rows`` as the next version; clustered by the first four keys.

        Range partitioning on the clustering columns and sorting within files
        keep each key range in few files with tight Parquet min/max
        statistics, so key lookups skip unrelated files and row groups.
        ``merged`` names the change parts that the rows hold.
        """
        existing = self.versions(spec)
        number = int(existing[-1][len(VERSION_PREFIX):].split("-")[0]) + 1 if existing else 1
        path = f"{self.table_dir(spec)}/{VERSION_PREFIX}{number:08d}-{uuid.uuid4().hex[:8]}"
        cluster = list(spec.cluster_columns)
        if clustered and cluster:
            rows = rows.repartitionByRange(*cluster).sortWithinPartitions(*cluster)
        rows.write.parquet(path)
        if merged:
            self.fs.write_text(f"{path}/{MERGED_LIST}", "\n".join(merged))
        return path

    def append_changes(self, changes: DataFrame, spec: TableSpec) -> str:
        """Store changes without touching the current version: what is written grows with them, not with the table."""
        if not spec.keys:
            return self.append_rows(changes, spec)
        part = new_part(f"{self.table_dir(spec)}/{CHANGES_FOLDER}")
        latest_per_key(changes, spec.keys).select(*state_schema(spec).fieldNames()).write.parquet(part)
        return part

    def merge(self, spec: TableSpec, changes: DataFrame | None = None) -> str | None:
        """Write the next version from the current one, all pending parts and ``changes``; None if there is nothing new."""
        if not spec.keys:
            return self.append_rows(changes, spec) if changes is not None else None
        parts = self.pending_parts(spec)
        if changes is None and not parts:
            return None
        before = self._merged_parts(self.current_path(spec))
        state, columns = self._merged_state(spec, parts, changes), state_schema(spec).fieldNames()
        return self.write_version(state.select(*columns), spec, merged=[*before, *(p.rsplit("/", 1)[1] for p in parts)])

    def _merged_state(self, spec: TableSpec, parts: Sequence[str], changes: DataFrame | None) -> DataFrame | None:
        schema, current = state_schema(spec), self.current_path(spec)
        paths = [*parts, *([current] if current else [])]
        stored = self.spark.read.schema(schema).parquet(*paths) if paths else None
        if changes is None:
            return latest_per_key(stored, spec.keys) if parts else stored
        new = changes.select(*schema.fieldNames())
        return latest_per_key(new if stored is None else stored.unionByName(new), spec.keys)

    def read_state(self, spec: TableSpec) -> DataFrame | None:
        """The stored state of a keyed table: every key's last change, deletes
        included, with the order columns that later merges compare against.

        The result keeps reading what is stored now, whatever is written later.
        """
        return self._merged_state(spec, self.pending_parts(spec), None)

    def read_current(self, spec: TableSpec, hidden: Sequence[str] = ()) -> DataFrame:
        """The table as users see it: live rows, order columns hidden unless named in ``hidden``.

        Keyless tables are append-only and keep ``_batch`` and ``_pos``.
        """
        if not spec.keys:
            schema = append_schema(spec)
            parts = self.append_parts(spec)
            if not parts:
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(*parts).select(*schema.fieldNames())
        state = self.read_state(spec)
        if state is None:
            state = self.spark.createDataFrame([], state_schema(spec))
        return state.where(F.col("change_type") == "UPSERT").select(*spec.target_names, *hidden)

    def append_parts(self, spec: TableSpec) -> list[str]:
        return self.fs.complete_parts(f"{self.table_dir(spec)}/{APPEND_FOLDER}")

    def append_rows(self, changes: DataFrame, spec: TableSpec) -> str:
        """Append accepted rows to a keyless table; a replayed change is not
        appended twice.

        Of copies the one that landed first is kept. Rows are anti-joined with
        the stored ones of their range of batches and written as one new part
        folder, sorted by (_batch, _pos) so that Parquet statistics skip what
        lies outside that range.
        """
        columns = append_schema(spec).fieldNames()
        new = latest_per_key(changes, ["_batch", "_pos"]).select(*columns)
        parts = self.append_parts(spec)
        if parts:
            first, last = changes.agg(F.min("_batch"), F.max("_batch")).first()
            stored = self.spark.read.schema(append_schema(spec)).parquet(*parts).select("_batch", "_pos")
            new = new.join(stored.where(F.col("_batch").between(first, last)), ["_batch", "_pos"], "left_anti").select(*columns)
        folder = new_part(f"{self.table_dir(spec)}/{APPEND_FOLDER}")
        new.sortWithinPartitions("_batch", "_pos").write.parquet(folder)
        return folder


def state_schema(spec: TableSpec) -> T.StructType:
    """Target columns plus the hidden order and delete-marker columns."""
    return T.StructType(spec.target_schema().fields + [
        T.StructField("_batch", T.LongType()), T.StructField("_pos", T.IntegerType()),
        T.StructField("_received", T.TimestampType()), T.StructField("change_type", T.StringType())])


def append_schema(spec: TableSpec) -> T.StructType:
    return T.StructType(spec.target_schema().fields + [
        T.StructField("_batch", T.LongType()), T.StructField("_pos", T.IntegerType())])


QUARANTINE_KEYS = ("table_name", "batch_index", "record_pos", "column_name", "reason")
RELEASED = "_released"


def same_values(left: str, right: str, keys: Sequence[str]) -> F.Column:
    """Null-safe equality of the named columns of two aliased tables."""
    matches = [F.col(f"{left}.{key}").eqNullSafe(F.col(f"{right}.{key}")) for key in keys]
    return reduce(and_, matches)


def write_quarantine(rejects: DataFrame, path: str) -> str:
    """Store rejected records: one row per failing check with its column, reason and
    raw value, the whole record as it was sent and when it landed.

    Each write adds one part folder holding only rejections not stored yet
    (NULL-safe on the key, since a field-count rejection has no column), so
    replaying a batch adds nothing. Rejections are rare, so checking the
    stored keys reads little.
    """
    spark = rejects.sparkSession
    new = rejects.dropDuplicates(list(QUARANTINE_KEYS))
    parts = Storage(spark).complete_parts(path)
    if parts:
        stored = spark.read.parquet(*parts).select(*QUARANTINE_KEYS)
        new = new.alias("new").join(stored.alias("stored"), same_values("new", "stored", QUARANTINE_KEYS), "left_anti")
    folder = new_part(path)
    new.sortWithinPartitions("table_name", "batch_index", "record_pos").write.parquet(folder)
    return folder


def read_quarantine(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """What is in quarantine, without released records; with the records themselves if ``whole``."""
    fs = Storage(spark)
    stored = spark.read.parquet(*fs.complete_parts(path))
    if fs.exists(f"{path}/{RELEASED}"):
        stored = stored.join(bounded_broadcast(released_records(spark, path)), list(QUARANTINE_KEYS[:3]), "left_anti")
    return stored.select(*QUARANTINE_KEYS, "raw_value", *(["record", "received_at"] if whole else []))


def released_records(spark: SparkSession, path: str) -> DataFrame:
    """``(table_name, batch_index, record_pos)`` of what has left the quarantine."""
    parts = Storage(spark).complete_parts(f"{path}/{RELEASED}")
    schema = "table_name string, batch_index long, record_pos int"
    return spark.read.schema(schema).parquet(*parts).distinct() if parts else spark.createDataFrame([], schema)


def release(records: DataFrame, path: str) -> None:
    """Take ``records(table_name, batch_index, record_pos)`` out of the quarantine."""
    records.select("table_name", "batch_index", "record_pos").write.parquet(new_part(f"{path}/{RELEASED}"))


def append_changelog(changes: DataFrame, path: str, batch_column: str = "_batch", tasks: int | None = None) -> None:
    """Append change rows, one partition per source batch.

    Rows are clustered by batch before the write so that each batch's
    partition is written by one task; copies of a message then meet in that
    task and are dropped there (no second shuffle). Replaying a batch
    overwrites its partition (dynamic partition overwrite), so the changelog
    is idempotent. Empty batches write nothing.

    Creating files takes longest here and changes are small, so batches are dealt out
    over ``tasks`` if given, instead of over as many as the bytes call for.
    """
    by_batch = changes.repartition(tasks, batch_column) if tasks else changes.repartition(batch_column)
    once = by_batch.dropDuplicates([batch_column, "_pos"])
    (once.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(batch_column).parquet(path))


def read_changelog(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def cluster_layout(path: str, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Per written file: min and max of the clustering columns (layout check)."""
    df = spark.read.parquet(path).select(*columns, F.input_file_name().alias("file"))
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy("file").agg(F.count("*").alias("rows"), *aggs)
