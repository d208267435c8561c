"""Headerless CSV as Spark column expressions.

A message body holds zero or more records: records end at LF or CRLF outside
double quotes, fields are separated by commas outside quotes, a quoted field
may hold commas, quotes (doubled) and line breaks. Everything here is a
built-in expression, so decoding runs inside whole-stage code generation with
no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One record: a run of quoted sections and characters other than quote and
# line break; a lone CR that is not part of a line ending is text. Blank lines
# match nothing, so they add no record. Possessive quantifiers keep the match
# linear on long bodies.
RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n|$))++'

# One field, preceded by its separator: either a quoted field (inner quotes
# doubled) or anything up to the next comma. The record is prefixed with a
# comma so that every field, the first and empty ones included, has one.
FIELD_PATTERN = r',("(?:[^"]|"")*+"|[^,]*+)'


def split_records(body: Column) -> Column:
    """array<string> of the records of a body; NULL body gives NULL.

    Most bodies hold no quote and no CR; every line of those that isn't blank is a record.
    """
    awkward = F.contains(body, F.lit('"')) | F.contains(body, F.lit("\r"))
    lines = F.array_remove(F.split(body, "\n", -1), "")
    return F.when(awkward, F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 0)).otherwise(lines)


def raw_fields(record: Column) -> Column:
    """array<string> of the fields of one record, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Drop enclosing quotes and undouble inner quotes of a quoted field."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(record: Column) -> Column:
    """array<string> of the decoded field values of one record ('' for empty).

    Most records hold no quote; every comma of those separates two fields.
    """
    return F.when(F.contains(record, F.lit('"')), F.transform(raw_fields(record), unquote)).otherwise(F.split(record, ",", -1))


def count_records(body: Column) -> Column:
    """Number of records in a body; 0 for NULL or empty bodies."""
    return F.coalesce(F.size(split_records(body)), F.lit(0)).cast("long")


def encode_field(value: Column) -> Column:
    """Quote a value only if it holds a comma, quote, CR or LF; NULL writes ''."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(text)


def encode_record(values: list[Column]) -> Column:
    """One CSV line (without line break) from a list of values."""
    return F.concat_ws(",", *[encode_field(v) for v in values])
