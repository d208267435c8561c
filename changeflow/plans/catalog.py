"""Column catalogue: source fields matched to their dictionary entries.

Everything that decides how a column is read, cleansed, typed and keyed comes
from three small metadata tables. The functions here are DataFrame operations
over all source tables at once; one table's plan is only collected (a few
dozen rows) when a job needs literal expressions for it (see ``plans.spec``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions import cleansing as R
from changeflow.functions import typing as TY
from changeflow.functions.sql import expr


def sanitize_name(name):
    """Target column name: every ``/`` replaced by ``_`` (Column or str)."""
    if isinstance(name, str):
        return name.replace("/", "_")
    return F.replace(name, F.lit("/"), F.lit("_"))


def parse_length(text) -> F.Column:
    """Dictionary lengths are digit strings, zero-padded, maybe space-led."""
    return (F.trim(text)).try_cast("int")


def dictionary_entries(dictionary: DataFrame) -> DataFrame:
    """Dictionary entries that are columns (no ``.INCLUDE`` / ``.APPEND``)."""
    return dictionary.where(~F.col("columnname").isin(*R.NON_COLUMN_ENTRIES))


def first_entries(dictionary: DataFrame) -> DataFrame:
    """The winning entry per (table, column): the lowest ``entry_no``."""
    entries = dictionary_entries(dictionary)
    best = F.min_by(F.struct(*[c for c in entries.columns if c not in ("table_name", "columnname")]),
                    F.col("entry_no"))
    return (entries.groupBy("table_name", "columnname").agg(best.alias("e"))
            .select("table_name", "columnname", "e.*"))


def column_catalog(fields: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per source field with its dictionary metadata."""
    entries = first_entries(dictionary).withColumnRenamed("columnname", "field_name")
    f = fields.alias("f")
    joined = f.join(entries.alias("d"), ["table_name", "field_name"], "left")
    technical = F.col("field_name").isin(*R.TECHNICAL_FIELDS)
    matched = technical | F.col("d.entry_no").isNotNull()

    def dict_col(expr, tech_value):
        return F.when(technical, tech_value).otherwise(expr)

    return joined.select(
        "table_name",
        F.col("f.position").alias("position"),
        "field_name",
        F.col("f.kind").alias("kind"),
        F.col("f.length").alias("length"),
        F.col("f.decimals").cast("int").alias("decimals"),
        dict_col(F.col("d.keyflag") == "X", F.lit(False)).alias("is_key"),
        dict_col(F.col("d.abaptype"), F.lit(R.TECHNICAL_TYPE)).alias("abaptype"),
        dict_col(F.col("d.md_domname"), F.lit(R.TECHNICAL_DOMAIN)).alias("md_domname"),
        dict_col(parse_length(F.col("d.abaplen")), F.lit(None).cast("int")).alias("abaplen"),
        dict_col(parse_length(F.col("d.outputlen")), F.lit(None).cast("int")).alias("outputlen"),
        technical.alias("technical"),
        matched.alias("matched"),
    )


def alpha_list(settings: DataFrame) -> F.Column:
    """The ALPHA column list: split on commas, trimmed, empties dropped."""
    items = F.transform(F.split(F.coalesce(F.col("alpha_conversion_fields"), F.lit("")), ","),
                        lambda x: F.trim(x))
    listed = F.filter(items, lambda x: x != "")
    return F.when(F.col("alpha_conversion"), listed).otherwise(F.array().cast("array<string>"))


def table_options(settings: DataFrame) -> DataFrame:
    """Settings with the parsed ALPHA list and the packed-timestamp switch."""
    return settings.select(
        "table_name", "mode", "alpha_conversion", "insert_timestamp",
        "target_dataset", "target_table",
        alpha_list(settings).alias("alpha_columns"),
        expr(R.is_converting("mode"), "converting"),
    )


def complete_tables(catalog: DataFrame) -> DataFrame:
    """Tables whose every field has metadata (technical fields need none)."""
    return (catalog.groupBy("table_name")
            .agg(F.bool_and("matched").alias("complete"))
            .where("complete").select("table_name"))


def column_plan(fields: DataFrame, dictionary: DataFrame, settings: DataFrame) -> DataFrame:
    """Per column of every configured table: rule, writer kind and target type.

    Adds the ``INSERT_TS`` column after the last field where configured.
    ``complete`` marks tables that can be replicated.
    """
    catalog = column_catalog(fields, dictionary)
    options = table_options(settings)
    cols = catalog.join(options, "table_name")
    listed = "array_contains(alpha_columns, field_name)"
    rule = F.when(F.col("matched"), expr(R.rule_of("md_domname", "abaptype", "alpha_conversion", listed)))
    cols = cols.withColumn("rule", rule)

    per_table = Window.partitionBy("table_name")
    insert_ts = (cols.where("insert_timestamp")
                 .groupBy("table_name", "mode", "alpha_conversion", "insert_timestamp",
                          "target_dataset", "target_table", "alpha_columns", "converting")
                 .agg((F.max("position") + 1).alias("position"))
                 .select("*",
                         F.lit(R.INSERT_TS_FIELD).alias("field_name"),
                         F.lit("Z").alias("kind"),
                         F.lit(None).cast("double").alias("length"),
                         F.lit(None).cast("int").alias("decimals"),
                         F.lit(False).alias("is_key"),
                         F.lit(None).cast("string").alias("abaptype"),
                         F.lit(None).cast("string").alias("md_domname"),
                         F.lit(None).cast("int").alias("abaplen"),
                         F.lit(None).cast("int").alias("outputlen"),
                         F.lit(True).alias("technical"),
                         F.lit(True).alias("matched"),
                         F.lit(R.INSERT_TIMESTAMP).alias("rule")))
    cols = cols.unionByName(insert_ts)

    timestamp_rule = (F.col("rule").isin(R.ISO_TIMESTAMP, R.INSERT_TIMESTAMP)
                      | ((F.col("rule") == R.PACKED_TIMESTAMP) & F.col("converting")))
    kind_out = F.when(timestamp_rule, F.lit("Z")).otherwise(F.col("kind"))
    target_type = expr(TY.target_type_of("kind", "md_domname", "rule", "converting", "abaplen", "decimals"))
    max_length = F.when(F.col("kind").isin(*TY.TEXT_KINDS) & (F.col("outputlen") > 0), F.col("outputlen"))
    key_order = Window.partitionBy("table_name").orderBy("position")
    cols = (cols.withColumn("kind_out", kind_out)
            .withColumn("target_type", target_type)
            .withColumn("max_length", max_length)
            .withColumn("column_name", sanitize_name(F.col("field_name")))
            .withColumn("complete", F.bool_and("matched").over(per_table))
            .withColumn("key_rank", F.when(F.col("is_key"),
                                           F.sum(F.col("is_key").cast("int")).over(key_order))))
    return cols.withColumn("cluster_rank", F.when(F.col("key_rank") <= 4, F.col("key_rank")))


def rule_assignment(fields: DataFrame, dictionary: DataFrame, settings: DataFrame) -> DataFrame:
    """Rule, ALPHA status and writer kind per column of configured tables."""
    plan = column_plan(fields, dictionary, settings)
    return plan.select("table_name", "position", "field_name", "rule", "kind_out")


def target_columns(fields: DataFrame, dictionary: DataFrame, settings: DataFrame) -> DataFrame:
    """Typed, keyed, clustered target schema of every complete table."""
    plan = column_plan(fields, dictionary, settings).where("complete")
    return plan.select("table_name", "target_table", "position", "column_name", "target_type",
                       "max_length", F.coalesce("is_key", F.lit(False)).alias("is_key"),
                       "cluster_rank")


def key_columns(fields: DataFrame, dictionary: DataFrame, settings: DataFrame) -> DataFrame:
    """Primary key and clustering columns per complete configured table."""
    plan = column_plan(fields, dictionary, settings).where("complete")
    keys = F.filter(F.transform(F.sort_array(F.collect_list(
        F.when(F.col("is_key"), F.struct("position", "column_name")))), lambda s: s["column_name"]),
        lambda x: x.isNotNull())
    return (plan.groupBy("table_name").agg(keys.alias("key_columns"))
            .select("table_name", "key_columns",
                    F.slice("key_columns", 1, 4).alias("cluster_columns"),
                    (F.size("key_columns") == 0).alias("keyless")))


def metadata_gaps(fields: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Fields without a dictionary entry, and entries without a field."""
    entries = dictionary_entries(dictionary).select("table_name", F.col("columnname").alias("name")).distinct()
    names = fields.select("table_name", F.col("field_name").alias("name"))
    missing_entry = (names.where(~F.col("name").isin(*R.TECHNICAL_FIELDS))
                     .join(entries, ["table_name", "name"], "left_anti")
                     .withColumn("issue", F.lit("field_without_entry")))
    missing_field = (entries.join(names, ["table_name", "name"], "left_anti")
                     .withColumn("issue", F.lit("entry_without_field")))
    return missing_entry.unionByName(missing_field).distinct()


def duplicate_entries(dictionary: DataFrame) -> DataFrame:
    """Columns with more than one dictionary entry, the winner, and conflicts."""
    entries = dictionary_entries(dictionary).select(
        "table_name", "columnname", "entry_no", "keyflag", "abaptype", "md_domname",
        parse_length(F.col("abaplen")).alias("abaplen"),
        parse_length(F.col("outputlen")).alias("outputlen"))
    signature = F.struct("keyflag", "abaptype", "md_domname", "abaplen", "outputlen")
    return (entries.groupBy("table_name", "columnname")
            .agg(F.count("*").cast("int").alias("entries"),
                 F.min("entry_no").alias("winning_entry_no"),
                 (F.count_distinct(F.to_json(signature)) > 1).alias("conflicting"))
            .where("entries >= 2"))


def sanitized_names(fields: DataFrame) -> DataFrame:
    """Target name of every field and whether it collides within its table."""
    named = fields.select("table_name", "position", "field_name",
                          sanitize_name(F.col("field_name")).alias("column_name"))
    same = Window.partitionBy("table_name", "column_name")
    return named.withColumn("collides", F.count("*").over(same) > 1)


def alpha_fields(settings: DataFrame, fields: DataFrame) -> DataFrame:
    """Each table's ALPHA list and the listed names that match no field."""
    names = fields.groupBy("table_name").agg(F.collect_set("field_name").alias("names"))
    listed = settings.select("table_name", alpha_list(settings).alias("listed"))
    joined = listed.join(names, "table_name", "left")
    unknown = F.filter("listed", lambda x: ~F.coalesce(F.array_contains(F.col("names"), x), F.lit(False)))
    return joined.select("table_name", "listed", unknown.alias("unknown"))
