"""Readers for the landed change feed and its metadata, with declared schemas.

A landing folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``change_messages``: one row per landed message (the change feed),
* ``source_fields``: the ordered field list of every source table,
* ``source_dictionary``: dictionary entries (key flag, type, domain, lengths),
* ``replication_settings``: cleansing options and target names per table,
* ``meter_commands``: throughput requests,
* ``layout_messages``: a feed whose field list changes; each message names its list,
* ``layout_fields``: those field lists.

Schemas are declared, never inferred, so that a stream and a batch read of the
same files agree and a malformed file fails instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("batch_index", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

FIELD_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("field_name", T.StringType()),
    T.StructField("data_element", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("decimals", T.DoubleType()),
])

DICTIONARY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("entry_no", T.IntegerType()),
    T.StructField("columnname", T.StringType()),
    T.StructField("keyflag", T.StringType()),
    T.StructField("abaptype", T.StringType()),
    T.StructField("md_domname", T.StringType()),
    T.StructField("abaplen", T.StringType()),
    T.StructField("outputlen", T.StringType()),
])

SETTINGS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("alpha_conversion", T.BooleanType()),
    T.StructField("alpha_conversion_fields", T.StringType()),
    T.StructField("insert_timestamp", T.BooleanType()),
    T.StructField("target_dataset", T.StringType()),
    T.StructField("target_table", T.StringType()),
])

METER_SCHEMA = T.StructType([
    T.StructField("command_id", T.LongType()),
    T.StructField("issued_at", T.TimestampType()),
    T.StructField("command", T.StringType()),
])

LAYOUT_MESSAGE_SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("layout_no", T.IntegerType())])

LAYOUT_FIELD_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("layout_no", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("field_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("decimals", T.IntegerType()),
    T.StructField("keyflag", T.StringType()),
    T.StructField("abaptype", T.StringType()),
    T.StructField("md_domname", T.StringType()),
    T.StructField("abaplen", T.IntegerType()),
    T.StructField("outputlen", T.IntegerType()),
])

SCHEMAS = {
    "change_messages": MESSAGE_SCHEMA,
    "source_fields": FIELD_SCHEMA,
    "source_dictionary": DICTIONARY_SCHEMA,
    "replication_settings": SETTINGS_SCHEMA,
    "meter_commands": METER_SCHEMA,
    "layout_messages": LAYOUT_MESSAGE_SCHEMA,
    "layout_fields": LAYOUT_FIELD_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_messages(spark: SparkSession, path: str, streaming: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read change messages from Parquet at ``path``, as a batch or a stream.

    The stream reads the same files with the same declared schema, so that a
    stream run to completion yields the same rows as the batch read.
    """
    if not streaming:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not _is_directory(spark, path):
        # A stream source watches a folder; a single landed file is read as
        # the one file of its folder that matches its name.
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


class Landing:
    """The landed tables of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def messages(self) -> DataFrame:
        return read_table(self.spark, self.folder, "change_messages")

    @property
    def fields(self) -> DataFrame:
        return read_table(self.spark, self.folder, "source_fields")

    @property
    def dictionary(self) -> DataFrame:
        return read_table(self.spark, self.folder, "source_dictionary")

    @property
    def settings(self) -> DataFrame:
        return read_table(self.spark, self.folder, "replication_settings")

    @property
    def meter_commands(self) -> DataFrame:
        return read_table(self.spark, self.folder, "meter_commands")

    @property
    def messages_path(self) -> str:
        return table_path(self.folder, "change_messages")
