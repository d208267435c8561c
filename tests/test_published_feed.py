"""What separate writers and reviewers of rejected records read: the cleansed feed and the quarantine."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from changeflow.jobs import replication
from changeflow.operators import replicate_all as RA
from changeflow.operators.decode import decode_records
from changeflow.sources.tables import Landing


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_every_field_is_described(spark, folder):
    feed = replication.cleansed_feed(spark, folder)
    assert feed.where("(kind = 'Element') <> (field_names IS NULL)").count() == 0
    lists = feed.where("kind <> 'Element'").select("table_name", "field_names", "field_kinds").distinct()
    assert lists.where("size(field_names) <> size(field_kinds)").count() == 0
    assert lists.where("array_contains(field_kinds, 'Z')").count() > 0
    records = decode_records(feed.withColumn("received_at", F.lit(None).cast("timestamp"))).select("table_name", "fields")
    assert records.count() > 0
    assert records.join(lists, "table_name").where("size(fields) <> size(field_names)").count() == 0


def test_colliding_names_raise(spark, folder):
    land = Landing(spark, folder)
    first, second = (r[0] for r in land.fields.where("table_name = 'ZHR_SHIFT'").orderBy("position").select("field_name").take(2))

    def colliding(df, column):
        name = F.when(F.col(column) == first, "X/Y").when(F.col(column) == second, "X_Y").otherwise(F.col(column))
        return df.withColumn(column, F.when(F.col("table_name") == "ZHR_SHIFT", name).otherwise(F.col(column)))

    with pytest.raises(ValueError, match="collide"):
        RA.replicable_specs(colliding(land.fields, "field_name"), colliding(land.dictionary, "columnname"), land.settings)
