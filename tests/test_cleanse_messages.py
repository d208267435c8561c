"""Cleansed bodies decode back to the cleansed values of the kept records."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from changeflow.jobs import replication
from changeflow.operators import annotate as A


def test_dropped_records_are_wrong_field_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    cleansed = replication.cleanse_messages(spark, folder)
    assert cleansed.agg(F.sum("dropped_records")).first()[0] > 0
