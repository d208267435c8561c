"""One table's replication spec, collected from the column catalogue.

A spec is metadata only (one entry per column, a few dozen at most), so it is
collected to the driver and turned into literal expressions: the per-table
projection then has no join and Catalyst folds every rule choice away.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions import cleansing as R
from changeflow.plans import catalog as CAT


def spark_type(name: str) -> T.DataType:
    """Spark type of a target type name (``bigint``, ``decimal(p,s)``, ...)."""
    simple = {"bigint": T.LongType(), "date": T.DateType(), "timestamp": T.TimestampType(),
              "string": T.StringType()}
    if name in simple:
        return simple[name]
    match = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if not match:
        raise ValueError(f"unknown target type {name}")
    return T.DecimalType(int(match.group(1)), int(match.group(2)))


@dataclass(frozen=True)
class ColumnSpec:
    position: int
    field_name: str
    column_name: str
    kind: str
    rule: str | None
    kind_out: str
    target_type: str
    max_length: int | None
    outputlen: int | None
    precision: int | None
    scale: int | None
    is_key: bool
    cluster_rank: int | None
    technical: bool
    matched: bool


@dataclass(frozen=True)
class TableSpec:
    table_name: str
    mode: str
    alpha_conversion: bool
    alpha_columns: tuple[str, ...]
    insert_timestamp: bool
    target_dataset: str
    target_table: str
    columns: tuple[ColumnSpec, ...] = field(default_factory=tuple)

    @property
    def converting(self) -> bool:
        return self.mode in (R.OPTIMIZE, R.OPTIMIZE_NULLS)

    @property
    def reads_nulls(self) -> bool:
        return self.mode == R.OPTIMIZE_NULLS

    @property
    def complete(self) -> bool:
        return all(c.matched for c in self.columns)

    @property
    def source_columns(self) -> tuple[ColumnSpec, ...]:
        """Columns carried in the CSV records (all but ``INSERT_TS``)."""
        return tuple(c for c in self.columns if c.rule != R.INSERT_TIMESTAMP)

    @property
    def field_count(self) -> int:
        return len(self.source_columns)

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(c.column_name for c in self.columns if c.is_key)

    @property
    def cluster_columns(self) -> tuple[str, ...]:
        return self.keys[:4]

    @property
    def target_names(self) -> tuple[str, ...]:
        return tuple(c.column_name for c in self.columns)

    def target_schema(self) -> T.StructType:
        """All target columns nullable; keys are kept as table properties."""
        return T.StructType([T.StructField(c.column_name, spark_type(c.target_type), True)
                             for c in self.columns])

    def check_names(self) -> None:
        """Raise when two columns have the same target name after sanitising."""
        names = [c.column_name for c in self.columns]
        dupes = sorted({n for n in names if names.count(n) > 1})
        if dupes:
            raise ValueError(f"{self.table_name}: column names collide after sanitising: {dupes}")


def _column(row) -> ColumnSpec:
    return ColumnSpec(
        position=row.position, field_name=row.field_name, column_name=row.column_name,
        kind=row.kind, rule=row.rule, kind_out=row.kind_out, target_type=row.target_type,
        max_length=row.max_length, outputlen=row.outputlen, precision=row.abaplen,
        scale=row.decimals, is_key=bool(row.is_key), cluster_rank=row.cluster_rank,
        technical=bool(row.technical), matched=bool(row.matched))


def collect_specs(fields: DataFrame, dictionary: DataFrame, settings: DataFrame,
                  tables: list[str] | None = None) -> dict[str, TableSpec]:
    """Specs of configured tables (all, or ``tables``), keyed by table name."""
    plan = CAT.column_plan(fields, dictionary, settings)
    if tables is not None:
        plan = plan.where(F.col("table_name").isin(*tables))
    rows = plan.orderBy("table_name", "position").collect()
    grouped: dict[str, list] = {}
    for row in rows:
        grouped.setdefault(row.table_name, []).append(row)
    specs = {}
    for name, cols in grouped.items():
        head = cols[0]
        specs[name] = TableSpec(
            table_name=name, mode=head.mode, alpha_conversion=bool(head.alpha_conversion),
            alpha_columns=tuple(head.alpha_columns or ()), insert_timestamp=bool(head.insert_timestamp),
            target_dataset=head.target_dataset, target_table=head.target_table,
            columns=tuple(_column(c) for c in cols))
    return specs


def collect_spec(fields: DataFrame, dictionary: DataFrame, settings: DataFrame, table: str) -> TableSpec:
    specs = collect_specs(fields, dictionary, settings, [table])
    if table not in specs:
        raise KeyError(f"{table} has no replication settings or no fields")
    return specs[table]
