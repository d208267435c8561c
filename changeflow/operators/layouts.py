"""Replication of a table whose field list changes while its target exists.

Every message names the field list it was written with. Its records are decoded,
cleansed, typed and checked by that list and reach the target's columns by name.
A list with new or wider fields extends the target; older rows have NULL in new
columns. A record that does not have exactly its own list's fields is rejected,
even where another list would fit.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators import project as PR
from changeflow.operators.decode import decode_records
from changeflow.operators.replicate import HIDDEN, quarantined_rows
from changeflow.plans.spec import ColumnSpec, TableSpec, collect_specs
from changeflow.sources.applied import record_applied, unapplied
from changeflow.sources.targets import TargetStore, read_quarantine, write_quarantine


def layout_specs(layouts: DataFrame, settings: DataFrame) -> dict[int, TableSpec]:
    """One spec per field list of the table that ``settings`` (one row) configures, by its number.

    ``layouts`` holds fields and dictionary entries in one; each list goes through
    the column catalogue as if it were a table of its own.
    """
    head = settings.first()
    named = F.concat_ws("#", "table_name", "layout_no")
    mine = layouts.where(F.col("table_name") == head.table_name).dropDuplicates(["table_name", "layout_no", "position"])
    listed = mine.withColumn("table_name", named).withColumn("decimals", F.col("decimals").cast("double"))
    fields = listed.select("table_name", "position", "field_name", F.lit("").alias("data_element"), "kind",
                           F.col("abaplen").cast("double").alias("length"), "decimals")
    dictionary = listed.select("table_name", F.col("position").alias("entry_no"), F.col("field_name").alias("columnname"), "keyflag",
                               "abaptype", "md_domname", F.col("abaplen").cast("string").alias("abaplen"),
                               F.col("outputlen").cast("string").alias("outputlen"))
    per_list = mine.select(named.alias("table_name")).distinct().join(settings.drop("table_name"))
    specs = collect_specs(fields, dictionary, per_list)
    return {int(name.rsplit("#", 1)[1]): replace(spec, table_name=head.table_name) for name, spec in sorted(specs.items())}


def _wider(known: ColumnSpec, new: ColumnSpec) -> ColumnSpec:
    """The column that holds the values of both; whole digits and decimals of a number never get fewer."""
    if known.target_type == new.target_type:
        return known
    if not (known.target_type.startswith("decimal") and new.target_type.startswith("decimal")):
        raise ValueError(f"{new.column_name}: {new.target_type} does not go with the target's {known.target_type}")
    scale = max(known.scale or 0, new.scale or 0)
    digits = scale + max(c.precision - (c.scale or 0) for c in (known, new))
    return replace(known, target_type=f"decimal({digits},{scale})", precision=digits, scale=scale)


def extended(target: TableSpec | None, layout: TableSpec) -> TableSpec:
    """``target`` with room for the records of ``layout``; a new column follows the one before it in its list."""
    if target is None:
        return layout
    columns = {c.column_name: c for c in target.columns}
    order = list(columns)
    for place, column in enumerate(layout.columns):
        name = column.column_name
        if name in columns:
            columns[name] = _wider(columns[name], column)
        else:
            columns[name] = column
            order.insert(order.index(layout.columns[place - 1].column_name) + 1 if place else 0, name)
    if extended_keys := [c.column_name for c in columns.values() if c.is_key and c.column_name not in target.keys]:
        raise ValueError(f"{target.table_name}: the key changes by {extended_keys}")
    return replace(target, columns=tuple(replace(columns[name], position=i) for i, name in enumerate(order, 1)))


def onto_target(typed: DataFrame, target: TableSpec) -> DataFrame:
    """Accepted changes of one field list in the target's columns: by name, NULL where the list lacks one."""
    have = set(typed.columns)
    columns = [(F.col(f"`{f.name}`") if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in target.target_schema()]
    return PR.accepted_changes(typed).select(*columns, *HIDDEN)


def replicate_layouts(messages: DataFrame, layouts: Mapping[int, TableSpec], store: TargetStore,
                      quarantine: str, target: TableSpec | None = None) -> TableSpec:
    """Apply ``messages``, each written with the field list its ``layout_no`` names; return the target's spec.

    ``target`` is what an earlier call returned. Messages with an unknown list are
    rejected whole. Copies of a message count once, and so does a replay.
    """
    name = next(iter(layouts.values())).table_name
    fresh = unapplied(messages.where(F.col("table_name") == name), store)
    for number, layout in layouts.items():
        typed = PR.table_changes(fresh.where(F.col("layout_no") == number), layout)
        write_quarantine(quarantined_rows(typed, layout), quarantine)
        target = extended(target, layout)
        store.ensure_table(target, extend=True)
        store.append_changes(onto_target(typed, target), target)
    unknown = decode_records(fresh.where(~F.coalesce(F.col("layout_no").isin(list(layouts)), F.lit(False))))
    write_quarantine(unknown.select("table_name", "batch_index", F.col("record_pos").cast("int").alias("record_pos"),
                                    F.lit(None).cast("string").alias("column_name"), F.lit("field_count").alias("reason"),
                                    F.lit(None).cast("string").alias("raw_value"), "record", "received_at"), quarantine)
    store.merge(target)
    record_applied(fresh, read_quarantine(messages.sparkSession, quarantine), store, [name])
    return target
