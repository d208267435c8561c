"""Replication of a source table from landed messages into its target.

The initial load and every later delta take the same path:

1. keep the table's messages that no earlier run has applied,
2. decode, read by mode, cleanse by rule and type by kind in one projection,
3. quarantine records that do not fit, with column and reason,
4. create the target if absent,
5. merge accepted changes by key in send order (or append, for keyless
   tables) and write the new table version,
6. note which messages have been applied.

Only step 5 shuffles, on the table key; copies and skewed keys are handled
inside that aggregation (see ``operators.changes``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators import changes as CH
from changeflow.operators import project as PR
from changeflow.plans.spec import TableSpec
from changeflow.sources.applied import record_applied, unapplied
from changeflow.sources.targets import TargetStore, read_quarantine, write_quarantine

HIDDEN = ["_batch", "_pos", "_received", "change_type"]


@dataclass
class ReplicationRun:
    spec: TableSpec
    created: bool
    target_path: str | None


def change_rows(typed: DataFrame, spec: TableSpec) -> DataFrame:
    """Accepted change rows: target columns plus order and change type."""
    return PR.accepted_changes(typed).select(*spec.target_names, *HIDDEN)


def quarantined_rows(typed: DataFrame, spec: TableSpec) -> DataFrame:
    """Rejected records with their failing checks, copies once, and the records themselves."""
    return PR.rejected_rows(typed, spec.table_name).dropDuplicates(
        ["batch_index", "record_pos", "column_name", "reason"])


def unique_rejects(typed: DataFrame, spec: TableSpec) -> DataFrame:
    """Rejected records with their failing checks, copies once."""
    return quarantined_rows(typed, spec).drop("record", "received_at")


def merge_into_state(state: DataFrame | None, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """New keyed state: every key's last change, deletes kept as markers."""
    return CH.apply_changes(state, changes, spec.keys)


def replicate(messages: DataFrame, spec: TableSpec, store: TargetStore,
              quarantine: str | None = None, merge: bool = True) -> ReplicationRun:
    """Apply one table's changes in ``messages`` to what ``store`` holds of it.

    Messages applied before, by whatever run, are left out before decoding. With
    ``merge`` the table gets a new version; without, the changes are only
    appended, which costs no more than they are large, and readers merge them
    until the next :meth:`TargetStore.merge`. ``quarantine`` is a folder in the
    store's own root unless given.
    """
    quarantine = quarantine or f"{store.root}/_quarantine"
    fresh = unapplied(messages.where(F.col("table_name") == spec.table_name), store)
    typed = PR.table_changes(fresh, spec)
    write_quarantine(quarantined_rows(typed, spec), quarantine)
    created = store.ensure_table(spec)
    changes = change_rows(typed, spec)
    path = store.merge(spec, changes) if merge else store.append_changes(changes, spec)
    record_applied(fresh, read_quarantine(messages.sparkSession, quarantine), store, [spec.table_name])
    return ReplicationRun(spec, created, path)


def current_table(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """The live rows a full replay of ``messages`` gives, without writing."""
    typed = PR.table_changes(messages, spec)
    changes = change_rows(typed, spec)
    if not spec.keys:
        return changes.dropDuplicates(["_batch", "_pos"]).select(*spec.target_names, "_batch", "_pos")
    latest = CH.latest_per_key(changes, spec.keys)
    return CH.live_rows(latest, spec.target_names)
