"""Target types and the checks that decide whether a value fits its column.

Target types follow the source kind (see :func:`target_type_of`):

* ``I``, ``s``: ``bigint``
* ``P``: ``decimal(p, s)`` with p = ABAPLEN, s = decimals, when p <= 38;
  ``string`` above (exact text kept)
* ``D``: ``date``
* timestamp rules (ISO timestamps, packed timestamps in the Optimize modes)
  and ``INSERT_TS``: ``timestamp``
* everything else, ``C``, ``N``, ``X``, ``F`` and ``T`` included: ``string``

A value that does not fit gets a reject reason instead of a silent NULL, so
that a record is written whole or not at all. Like the cleansing rules, all
functions build Spark SQL expression text.
"""

from __future__ import annotations

from changeflow.functions import cleansing as R
from changeflow.functions.sql import case, isin, lit

MAX_DECIMAL_PRECISION = 38
TEXT_KINDS = ("C", "N", "X")
INTEGER_KINDS = ("I", "s")

# Reject reasons.
FIELD_COUNT = "field_count"
TOO_LONG = "too_long"
BAD_NUMBER = "bad_number"
BAD_DATE = "bad_date"
BAD_TIMESTAMP = "bad_timestamp"
REASONS = (FIELD_COUNT, TOO_LONG, BAD_NUMBER, BAD_DATE, BAD_TIMESTAMP)

DATE_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INTEGER_SHAPE = "^-?[0-9]+$"
DECIMAL_SHAPE = "^-?[0-9]+([.][0-9]+)?$"


def target_type_literal(kind: str, domain: str | None, rule: str | None, converting: bool,
                        precision: int | None, scale: int | None) -> str:
    """Target type name of a column whose metadata is known at plan time."""
    if domain == R.ISO_TIMESTAMP_DOMAIN or rule == R.INSERT_TIMESTAMP:
        return "timestamp"
    if rule == R.PACKED_TIMESTAMP and converting:
        return "timestamp"
    if kind in INTEGER_KINDS:
        return "bigint"
    if kind == "P" and precision is not None and precision <= MAX_DECIMAL_PRECISION:
        return f"decimal({precision},{scale or 0})"
    if kind == "D":
        return "date"
    return "string"


def target_type_of(kind: str, domain: str, rule: str, converting: str, abaplen: str, decimals: str) -> str:
    """Target type name from metadata columns (data-driven)."""
    return case([
        (f"{domain} = {lit(R.ISO_TIMESTAMP_DOMAIN)}", "'timestamp'"),
        (f"{rule} = {lit(R.PACKED_TIMESTAMP)} AND {converting}", "'timestamp'"),
        (f"{rule} = {lit(R.INSERT_TIMESTAMP)}", "'timestamp'"),
        (isin(kind, INTEGER_KINDS), "'bigint'"),
        (f"{kind} = 'P' AND {abaplen} <= {MAX_DECIMAL_PRECISION}",
         f"format_string('decimal(%d,%d)', {abaplen}, coalesce({decimals}, 0))"),
        (f"{kind} = 'D'", "'date'"),
    ], "'string'")


def blank(clean: str) -> str:
    """NULL or empty: becomes NULL in the target."""
    return f"({clean} IS NULL OR {clean} = '')"


def integer_fits(text: str) -> str:
    return f"({text} RLIKE {lit(INTEGER_SHAPE)} AND try_cast({text} AS BIGINT) IS NOT NULL)"


def decimal_fits(text: str, precision: str, scale: str) -> str:
    """``-digits[.digits]`` whose value fits decimal(precision, scale) exactly.

    Leading zeros of the whole part and trailing zeros of the fraction do not
    count; digits are measured with plain string functions.
    """
    unsigned = f"CASE WHEN startswith({text}, '-') THEN substring({text}, 2) ELSE {text} END"
    dot = f"instr({unsigned}, '.')"
    whole = f"CASE WHEN {dot} > 0 THEN substring({unsigned}, 1, {dot} - 1) ELSE {unsigned} END"
    fraction = f"CASE WHEN {dot} > 0 THEN substring({unsigned}, {dot} + 1) ELSE '' END"
    whole_digits = f"length(trim(LEADING '0' FROM {whole}))"
    fraction_digits = f"length(trim(TRAILING '0' FROM {fraction}))"
    return (f"({text} RLIKE {lit(DECIMAL_SHAPE)} AND {whole_digits} <= {precision} - {scale} "
            f"AND {fraction_digits} <= {scale})")


def short_decimal(text: str, precision: str, scale: str) -> str:
    """Whether a number is so short that it fits decimal(precision, scale) whatever its digits are.

    Cheap to tell and true of most numbers; of the others :func:`decimal_fits` counts the digits that matter.
    """
    whole = f"octet_length(substring_index({text}, '.', 1))"
    return f"({whole} <= {precision} - {scale} AND octet_length({text}) <= {whole} + 1 + {scale})"


def to_date(clean: str) -> str:
    """Exact ``YYYY-MM-DD`` real dates; anything else NULL."""
    return f"CASE WHEN {clean} RLIKE {lit(DATE_SHAPE)} THEN try_to_date({clean}, 'yyyy-MM-dd') END"


def date_valid(clean: str) -> str:
    return f"({blank(clean)} OR {clean} = {lit(R.DATE_PLACEHOLDER)} OR {to_date(clean)} IS NOT NULL)"


def typed(clean: str, target_type: str) -> str:
    """Cast cleansed text to ``target_type``; blank values give NULL."""
    value = f"nullif({clean}, '')"
    if target_type == "bigint":
        return f"CASE WHEN {value} RLIKE {lit(INTEGER_SHAPE)} THEN try_cast({value} AS BIGINT) END"
    if target_type.startswith("decimal"):
        return f"CASE WHEN {value} RLIKE {lit(DECIMAL_SHAPE)} THEN try_cast({value} AS {target_type}) END"
    if target_type == "date":
        return to_date(value)
    if target_type == "timestamp":
        return f"timestamp_micros(try_cast({value} AS BIGINT))"
    return value


def literal_checks(raw: str, clean: str, kind: str, rule: str | None, converting: bool,
                   target_type: str, outputlen: int | None, precision: int | None,
                   scale: int | None) -> list[tuple[str, str]]:
    """(reason, failing condition) pairs that apply to a column known at plan time."""
    checks = []
    filled = f"NOT {blank(clean)}"
    if kind in TEXT_KINDS and outputlen and outputlen > 0:
        checks.append((TOO_LONG, f"char_length(coalesce({clean}, '')) > {outputlen}"))
    if kind in INTEGER_KINDS:
        checks.append((BAD_NUMBER, f"{filled} AND NOT {integer_fits(clean)}"))
    if kind == "P" and target_type.startswith("decimal"):
        checks.append((BAD_NUMBER, f"{filled} AND NOT {decimal_fits(clean, str(precision), str(scale or 0))}"))
    if kind == "D":
        checks.append((BAD_DATE, f"NOT {date_valid(clean)}"))
    valid_ts = R.timestamp_valid_literal(raw, rule, converting)
    if valid_ts is not None:
        checks.append((BAD_TIMESTAMP, f"NOT {valid_ts}"))
    return [(reason, f"coalesce({cond}, FALSE)") for reason, cond in checks]


def checks_of(raw: str, clean: str, kind: str, rule: str, converting: str, target_type: str,
              outputlen: str, precision: str, scale: str) -> list[tuple[str, str]]:
    """(reason, failing condition) pairs from metadata expressions (data-driven)."""
    filled = f"NOT {blank(clean)}"
    too_long = (f"{isin(kind, TEXT_KINDS)} AND coalesce({outputlen}, 0) > 0 "
                f"AND char_length(coalesce({clean}, '')) > {outputlen}")
    bad_integer = f"{isin(kind, INTEGER_KINDS)} AND {filled} AND NOT {integer_fits(clean)}"
    bad_decimal = (f"{kind} = 'P' AND startswith({target_type}, 'decimal') AND {filled} "
                   f"AND NOT {decimal_fits(clean, precision, f'coalesce({scale}, 0)')}")
    bad_date = f"{kind} = 'D' AND NOT {date_valid(clean)}"
    bad_ts = f"NOT {R.timestamp_valid(raw, rule, converting)}"
    return [(TOO_LONG, f"coalesce({too_long}, FALSE)"),
            (BAD_NUMBER, f"coalesce(({bad_integer}) OR ({bad_decimal}), FALSE)"),
            (BAD_DATE, f"coalesce({bad_date}, FALSE)"),
            (BAD_TIMESTAMP, f"coalesce({bad_ts}, FALSE)")]


def column_checks(raw: str, clean: str, col: str) -> list[tuple[str, str, str]]:
    """(reason, which columns are checked, failing condition) from a column's precomputed
    check flags (``text_limit``, ``int_check``, ``dec_p``/``dec_s``, ``date_check``,
    ``ts_check``: 1 ISO, 2 packed and converting); same outcome as :func:`checks_of`.

    At most one number check and one timestamp check applies to a column. A timestamp
    that was converted is valid, unless its digits were changed before (``read`` 2).
    """
    filled = f"{clean} <> ''"
    unconverted = f"({clean} IS NULL OR {col}.read = 2)"
    decimal = f"{col}.dec_p", f"{col}.dec_s"
    short = short_decimal(clean, *decimal)
    return [
        (TOO_LONG, f"{col}.text_limit IS NOT NULL", f"char_length({clean}) > {col}.text_limit"),
        (BAD_NUMBER, f"{col}.int_check", f"{filled} AND NOT {integer_fits(clean)}"),
        (BAD_NUMBER, f"{col}.dec_p IS NOT NULL",
         f"{filled} AND NOT ({short} AND {clean} RLIKE {lit(DECIMAL_SHAPE)}) AND NOT {decimal_fits(clean, *decimal)}"),
        (BAD_DATE, f"{col}.date_check", f"NOT {date_valid(clean)}"),
        (BAD_TIMESTAMP, f"{col}.ts_check = 1", f"{unconverted} AND NOT {R.iso_timestamp_valid(raw)}"),
        (BAD_TIMESTAMP, f"{col}.ts_check = 2", f"{unconverted} AND NOT {R.packed_timestamp_valid(raw)}"),
    ]


def typed_is_null(clean: str, target_type: str) -> str:
    """Whether an accepted value is NULL once typed (data-driven type)."""
    return f"({blank(clean)} OR ({target_type} = 'date' AND {clean} = {lit(R.DATE_PLACEHOLDER)}))"
