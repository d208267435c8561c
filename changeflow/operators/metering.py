"""Throughput metering: records and kilobytes of landed traffic, and rates.

Records are CSV records in message bodies (quoted line breaks do not split a
record); kilobytes are UTF-8 body bytes / 1024. Every row counts, copies and
markers included, as a meter on the wire would see them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions import csv as CSV
from changeflow.operators import messages as M
from changeflow.operators.blocks import order_block

KIB = 1024.0
METRICS = ("lines", "bytes")
UNITS = ("second", "hour", "total")
COMMAND = (("command_id", "long"), ("valid", "boolean"), ("metric", "string"), ("unit", "string"))


def measured(messages: DataFrame) -> DataFrame:
    """Per message row: records and bytes, without exploding the body."""
    return messages.select("*", CSV.count_records(F.col("body")).alias("_records"),
                           F.coalesce(F.octet_length("body"), F.lit(0)).cast("long").alias("_bytes"))


def traffic_totals(messages: DataFrame) -> DataFrame:
    """Per table: message rows, CSV records and KiB."""
    return measured(messages).groupBy("table_name").agg(
        F.count("*").alias("messages"), F.sum("_records").alias("records"),
        (F.sum("_bytes") / KIB).alias("kib"))


def meter(messages: DataFrame, observation: Observation | str) -> DataFrame:
    """Forward ``messages`` unchanged while counting messages, records, bytes.

    The counts are taken during the same pass that forwards the rows, with no
    second scan. In batch ``observation`` collects them. A stream takes a name,
    under which each micro-batch's progress reports its counts.
    """
    counted = measured(messages).observe(
        observation, F.count(F.lit(1)).alias("messages"),
        F.sum("_records").alias("records"), F.sum("_bytes").alias("bytes"))
    return counted.drop("_records", "_bytes")


def observation_row(spark: SparkSession, observation: Observation) -> DataFrame:
    values = observation.get
    messages = values.get("messages") or 0
    records = values.get("records") or 0
    kib = (values.get("bytes") or 0) / KIB
    return spark.createDataFrame([(int(messages), int(records), float(kib))],
                                 "messages bigint, records bigint, kib double")


def parse_command(command) -> dict:
    """Meter command columns: first token the metric, second the unit."""
    tokens = F.split(command, " ")
    metric = F.lower(F.get(tokens, 0))
    unit = F.lower(F.get(tokens, 1))
    valid = F.coalesce(metric.isin(*METRICS) & unit.isin(*UNITS), F.lit(False))
    return {"valid": valid, "metric": F.when(valid, metric), "unit": F.when(valid, unit)}


def throughput_report(messages: DataFrame, commands: DataFrame) -> DataFrame:
    """Answer each meter command with totals or rates up to its issue time.

    Traffic and commands are put in one order of time with running sums, traffic
    first where times are equal. The order is cut into blocks of about equal
    traffic; what earlier blocks hold is added from one row per block. So no
    command is ever paired with messages and no task sorts all of them.
    """
    traffic = measured(messages).select(
        F.unix_micros("received_at").alias("t"), F.lit(0).alias("asks"), F.col("_records").alias("r"), F.col("_bytes").alias("b"),
        *(F.lit(None).cast(kind).alias(name) for name, kind in COMMAND))
    parsed = parse_command(F.col("command"))
    asked = commands.select(F.unix_micros("issued_at").alias("t"), F.lit(1).alias("asks"), F.lit(0).cast("long").alias("r"),
                            F.lit(0).cast("long").alias("b"), "command_id", *[v.alias(k) for k, v in parsed.items()])
    landed = messages.select(F.unix_micros("received_at").alias("t"))
    rows = traffic.unionByName(asked).withColumn("block", order_block(landed, "t"))
    so_far = Window.partitionBy("block").orderBy("t", "asks").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select("*", F.sum("r").over(so_far).alias("r_here"), F.sum("b").over(so_far).alias("b_here")).where("asks = 1")
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = (rows.groupBy("block").agg(F.sum("r").alias("r"), F.sum("b").alias("b"), F.min(F.when(F.col("asks") == 0, F.col("t"))).alias("t"))
              .select("block", F.coalesce(F.sum("r").over(earlier), F.lit(0)).alias("r_before"),
                      F.coalesce(F.sum("b").over(earlier), F.lit(0)).alias("b_before"), F.min("t").over(everywhere).alias("start")))
    totals = local.join(blocks, "block").select(
        "command_id", "valid", "metric", "unit", ((F.col("t") - F.col("start")) / 1_000_000.0).alias("elapsed_seconds"),
        (F.col("r_here") + F.col("r_before")).alias("lines"), ((F.col("b_here") + F.col("b_before")) / KIB).alias("kib"))
    total = F.when(F.col("metric") == "lines", F.col("lines").cast("double")).otherwise(F.col("kib"))
    elapsed = F.col("elapsed_seconds")
    value = (F.when(~F.col("valid"), F.lit(None))
             .when(F.col("unit") == "total", total)
             .when(elapsed <= 0, F.lit(None))
             .when(F.col("unit") == "second", total / elapsed)
             .otherwise(total / (elapsed / 3600.0)))
    return totals.select("command_id", "valid", "metric", "unit", "elapsed_seconds",
                         value.cast("double").alias("value"))


def size_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per table: data messages (copies once), largest body, body-size percentiles."""
    stats = M.unique_message_stats(messages).where(~M.is_marker(F.col("kind")))
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    return (stats.groupBy("table_name")
            .agg(F.count("*").alias("messages"), F.max("bytes").alias("max_bytes"), q.alias("q"))
            .select("table_name", "messages", "max_bytes", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def running_totals(traffic: DataFrame) -> DataFrame:
    """Cumulative records, KiB, elapsed time and rates from metered rows."""
    agg = traffic.agg(F.sum("_records").alias("records"), (F.sum("_bytes") / KIB).alias("kib"),
                      F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
    elapsed = (F.unix_micros("last_at") - F.unix_micros("first_at")) / 1_000_000.0
    return agg.select(
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("kib", F.lit(0.0)).alias("kib"),
        elapsed.alias("elapsed_seconds"),
        F.when(elapsed > 0, F.col("records") / elapsed).alias("records_per_second"),
        F.when(elapsed > 0, F.col("kib") / elapsed).alias("kib_per_second"))


def windowed_traffic(traffic: DataFrame, width: str = "1 minute") -> DataFrame:
    """Messages, records and KiB per tumbling window of landing time (UTC)."""
    return (traffic.groupBy(F.window("received_at", width).alias("w"))
            .agg(F.count("*").alias("messages"), F.sum("_records").alias("records"),
                 (F.sum("_bytes") / KIB).alias("kib"))
            .select(F.col("w.start").alias("window_start"), "messages", "records", "kib"))
