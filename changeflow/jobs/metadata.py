"""Metadata jobs: what the column catalogue says about every source table.

All of these read only the small metadata tables of a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.plans import catalog as CAT
from changeflow.plans.spec import collect_specs
from changeflow.session import prepare, run_folder
from changeflow.sources.tables import Landing
from changeflow.sources.targets import TargetStore


def column_catalog(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every source field matched to its winning dictionary entry."""
    land = Landing(prepare(spark), landing_dir)
    return CAT.column_catalog(land.fields, land.dictionary)


def metadata_gaps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fields without a dictionary entry and entries without a field."""
    land = Landing(prepare(spark), landing_dir)
    return CAT.metadata_gaps(land.fields, land.dictionary)


def duplicate_dictionary_entries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Columns with several dictionary entries: count, winner, conflicts."""
    land = Landing(prepare(spark), landing_dir)
    return CAT.duplicate_entries(land.dictionary)


def rule_assignment(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cleansing rule and writer kind of every column of configured tables."""
    land = Landing(prepare(spark), landing_dir)
    return CAT.rule_assignment(land.fields, land.dictionary, land.settings)


def key_columns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Primary key and clustering columns of every replicable table."""
    land = Landing(prepare(spark), landing_dir)
    return CAT.key_columns(land.fields, land.dictionary, land.settings)


def sanitize_names(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Target name of every field and whether it collides in its table."""
    land = Landing(prepare(spark), landing_dir)
    return CAT.sanitized_names(land.fields)


def alpha_field_list(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each table's ALPHA column list and listed names matching no field."""
    land = Landing(prepare(spark), landing_dir)
    return CAT.alpha_fields(land.settings, land.fields)


def create_target_tables(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Derive every target schema and create the tables that do not exist.

    Raises if two columns of a table have the same name after sanitising.
    """
    land = Landing(prepare(spark), landing_dir)
    columns = CAT.target_columns(land.fields, land.dictionary, land.settings)
    store = TargetStore(spark, f"{run_folder(spark, 'create_target_tables')}/warehouse")
    for spec in collect_specs(land.fields, land.dictionary, land.settings).values():
        if spec.complete:
            store.ensure_table(spec)
    return columns.select("table_name", "target_table", F.col("position").cast("int").alias("position"),
                          "column_name", "target_type", F.col("max_length").cast("int").alias("max_length"),
                          "is_key", F.col("cluster_rank").cast("int").alias("cluster_rank"))
