"""Decoding headerless CSV bodies: awkward records and fields."""

from __future__ import annotations

from pyspark.sql import functions as F

from changeflow.functions import csv as CSV
from changeflow.operators.decode import decode_records
from changeflow.sources.tables import MESSAGE_SCHEMA


def decode(spark, bodies):
    rows = [(i + 1, "T", "Table", body, None) for i, body in enumerate(bodies)]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    out = decode_records(messages).orderBy("batch_index", "record_pos").collect()
    return [(r.batch_index, r.record_pos, list(r.fields)) for r in out]


def test_awkward_records(spark):
    body = ('a,b,"c,d"\r\n"x""y",,\n\n"multi\nline",z\r\n'
            '  spaced  ,"",æøå\n'
            'last,no,break')
    assert decode(spark, [body]) == [
        (1, 1, ["a", "b", "c,d"]),
        (1, 2, ['x"y', "", ""]),
        (1, 3, ["multi\nline", "z"]),
        (1, 4, ["  spaced  ", "", "æøå"]),
        (1, 5, ["last", "no", "break"]),
    ]


def test_quoted_crlf_is_kept(spark):
    assert decode(spark, ['"a\r\nb",c\r\n']) == [(1, 1, ["a\r\nb", "c"])]


def test_empty_and_null_bodies_give_no_records(spark):
    assert decode(spark, ["", None, "\n\n"]) == []


def test_trailing_empty_field(spark):
    assert decode(spark, ["a,\n,"]) == [(1, 1, ["a", ""]), (1, 2, ["", ""])]


def test_count_records_matches_decoding(spark):
    df = spark.createDataFrame([('1\n"2\n3"\r\n4',), ("",), (None,)], "body string")
    counts = [r[0] for r in df.select(CSV.count_records(F.col("body"))).collect()]
    assert counts == [3, 0, 0]


def test_encode_round_trip(spark):
    # Values made up for the test, covering every character that needs quotes.
    values = ['plain', 'with,comma', 'with "quote"', 'multi\nline', 'cr\rhere', '', None, ' spaced ']
    df = spark.createDataFrame([tuple(values)], ",".join(f"c{i} string" for i in range(len(values))))
    line = df.select(CSV.encode_record([F.col(f"c{i}") for i in range(len(values))]).alias("l")).first()["l"]
    back = decode(spark, [line + "\n"])
    assert back == [(1, 1, [v if v is not None else "" for v in values])]


def test_records_with_and_without_quotes_split_alike(spark):
    assert decode(spark, [',a,, b ,\n,"a",, b ,\n,\n"",\n']) == [
        (1, 1, ["", "a", "", " b ", ""]), (1, 2, ["", "a", "", " b ", ""]), (1, 3, ["", ""]), (1, 4, ["", ""])]


def test_bodies_with_and_without_quotes_split_alike(spark):
    records = [(1, 1, ["a", "b"]), (1, 2, [" "]), (1, 3, ["c", ""])]
    plain = "\n\na,b\n \n\nc,"
    assert decode(spark, [plain]) == records
    assert decode(spark, [plain.replace("a", '"a"')]) == records
    assert decode(spark, [plain.replace("\n", "\r\n")]) == records
