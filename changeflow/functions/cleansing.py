"""Cleansing rules for ERP values, as Spark SQL expressions.

Each source column gets exactly one rule, chosen from its dictionary domain
and type (see :func:`rule_of`). The rules turn ERP conventions into ordinary
values: placeholder dates and timestamps, packed 14-digit timestamps, the
unconfigured unit token and zero-padded identifiers.

Every function takes SQL expression text and returns SQL expression text, so
the same rule serves a literal per-table projection and a data-driven
projection over all tables (rule and mode read from joined metadata). Wrap the
result in ``F.expr`` to get a Column.

Values stay text. Rules that produce timestamps give epoch microseconds (UTC)
as digits, which is also how a cleansed message body carries them; the typed
projection turns them into timestamps.
"""

from __future__ import annotations

from changeflow.functions.sql import case, isin, lit

# Rule names, in the order in which they are tried.
ISO_TIMESTAMP = "iso_timestamp"
UNIT_CLEANUP = "unit_cleanup"
PACKED_TIMESTAMP = "packed_timestamp"
DATE_SENTINEL = "date_sentinel"
TIME_TRUNCATE = "time_truncate"
ALPHA_CONVERSION = "alpha_conversion"
INSERT_TIMESTAMP = "insert_timestamp"
NO_RULE = "none"

# Dictionary domains and types that select a rule.
ISO_TIMESTAMP_DOMAIN = "TZNTSTMPS"
UNIT_DOMAIN = "MEINS"
PACKED_TIMESTAMP_DOMAINS = ("/SCMB/TMDL_TZNTSTMPS", "/SCWM/DO_TIMESTAMP_WH")
DATE_DOMAIN = "DATUM"
TIME_TYPE = "TIMS"
ALPHA_DOMAIN = "/SCWM/DO_TU_NUM"

# ERP placeholders and tokens.
ISO_PLACEHOLDER_MARK = "9999-99-99T"
DATE_PLACEHOLDER = "9999-99-99"
UNDEFINED_UNIT = "undefined"

# Replication modes as written in the settings.
PASSTHROUGH = "Passthrough"
OPTIMIZE = "Optimize"
OPTIMIZE_NULLS = "Optimize with NULLS"
CONVERTING_MODES = (OPTIMIZE, OPTIMIZE_NULLS)

# Technical fields appended to every record by the source; never keys and
# without dictionary entries.
TECHNICAL_FIELDS = ("TABLE_NAME", "IUUC_OPERATION")
TECHNICAL_DOMAIN = "SAP_DI"
TECHNICAL_TYPE = "CHAR"
OPERATION_FIELD = "IUUC_OPERATION"
INSERT_TS_FIELD = "INSERT_TS"

# Dictionary pseudo entries that are not columns.
NON_COLUMN_ENTRIES = (".INCLUDE", ".APPEND")

ISO_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"
PACKED_SHAPE = "^[0-9]{14}$"
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"
PACKED_PATTERN = "yyyyMMddHHmmssX"


def is_converting(mode: str) -> str:
    """True for the two Optimize modes, in which packed timestamps convert."""
    return isin(mode, CONVERTING_MODES)


def rule_of(domain: str, abaptype: str, alpha_on: str, alpha_listed: str) -> str:
    """The first matching rule for a column with a dictionary entry."""
    return case([
        (f"{domain} = {lit(ISO_TIMESTAMP_DOMAIN)}", lit(ISO_TIMESTAMP)),
        (f"{domain} = {lit(UNIT_DOMAIN)}", lit(UNIT_CLEANUP)),
        (isin(domain, PACKED_TIMESTAMP_DOMAINS), lit(PACKED_TIMESTAMP)),
        (f"{domain} = {lit(DATE_DOMAIN)}", lit(DATE_SENTINEL)),
        (f"{abaptype} = {lit(TIME_TYPE)}", lit(TIME_TRUNCATE)),
        (f"coalesce({alpha_on}, FALSE) AND ({domain} = {lit(ALPHA_DOMAIN)} OR coalesce({alpha_listed}, FALSE))",
         lit(ALPHA_CONVERSION)),
    ], lit(NO_RULE))


def utc_micros(text: str, pattern: str) -> str:
    """Epoch microseconds of ``text`` read with ``pattern`` as UTC, else NULL.

    A literal ``Z`` offset is appended so that the session time zone never
    applies; the parser is strict, so impossible dates and hours give NULL.
    """
    return f"unix_micros(try_to_timestamp(concat({text}, 'Z'), {lit(pattern)}))"


def iso_timestamp_is_placeholder(raw: str) -> str:
    return f"({raw} = '' OR contains({raw}, {lit(ISO_PLACEHOLDER_MARK)}))"


def iso_timestamp_micros(raw: str) -> str:
    """ISO timestamp text to UTC epoch microseconds; the fraction is ignored.

    Empty values and the ``9999-99-99T...`` placeholder give NULL, as do values
    whose first 19 characters are not a real ``YYYY-MM-DD?HH:MM:SS`` instant
    (``?`` being ``T`` or a space); :func:`iso_timestamp_valid` tells them apart.
    """
    head = f"substring({raw}, 1, 19)"
    parsed = utc_micros(f"translate({head}, ' ', 'T')", ISO_PATTERN)
    return case([(iso_timestamp_is_placeholder(raw), "CAST(NULL AS BIGINT)"),
                 (f"{head} RLIKE {lit(ISO_SHAPE)}", parsed)])


def iso_timestamp_valid(raw: str) -> str:
    return f"coalesce({iso_timestamp_is_placeholder(raw)} OR {iso_timestamp_micros(raw)} IS NOT NULL, TRUE)"


def unit_cleanup(raw: str) -> str:
    """Remove every occurrence of ``undefined`` (case-sensitive)."""
    return f"replace({raw}, {lit(UNDEFINED_UNIT)}, '')"


def packed_timestamp_text(raw: str) -> str:
    """Passthrough form of a packed timestamp: exactly ``0`` becomes empty."""
    return f"CASE WHEN {raw} = '0' THEN '' ELSE {raw} END"


def packed_timestamp_is_placeholder(raw: str) -> str:
    return f"({raw} = '' OR {raw} RLIKE '^0+$')"


def packed_timestamp_micros(raw: str) -> str:
    """14-digit ``YYYYMMDDHHMMSS`` as UTC epoch microseconds, else NULL."""
    return case([(packed_timestamp_is_placeholder(raw), "CAST(NULL AS BIGINT)"),
                 (f"{raw} RLIKE {lit(PACKED_SHAPE)}", utc_micros(raw, PACKED_PATTERN))])


def packed_timestamp_valid(raw: str) -> str:
    return (f"coalesce({packed_timestamp_is_placeholder(raw)} OR "
            f"{packed_timestamp_micros(raw)} IS NOT NULL, TRUE)")


def date_sentinel(raw: str) -> str:
    """Remove the unfilled-date placeholder ``9999-99-99``; other dates stay."""
    return f"replace({raw}, {lit(DATE_PLACEHOLDER)}, '')"


def time_truncate(raw: str) -> str:
    """First eight characters (``HH:MM:SS``), unvalidated."""
    return f"substring({raw}, 1, 8)"


def strip_leading_zeros(raw: str) -> str:
    """ALPHA conversion: drop leading ASCII zeros, also from non-numeric text."""
    return f"trim(LEADING '0' FROM {raw})"


def numc_read(raw: str) -> str:
    """How the NULLS mode reads a digit string: leading zeros dropped, one kept."""
    return f"regexp_replace({raw}, '^0+(?=[0-9])', '')"


def cleanse_literal(raw: str, rule: str | None, converting: bool) -> str:
    """Apply a rule known when the plan is built; timestamps as µs digits."""
    if rule == ISO_TIMESTAMP:
        return f"CAST({iso_timestamp_micros(raw)} AS STRING)"
    if rule == UNIT_CLEANUP:
        return unit_cleanup(raw)
    if rule == PACKED_TIMESTAMP:
        return f"CAST({packed_timestamp_micros(raw)} AS STRING)" if converting else packed_timestamp_text(raw)
    if rule == DATE_SENTINEL:
        return date_sentinel(raw)
    if rule == TIME_TRUNCATE:
        return time_truncate(raw)
    if rule == ALPHA_CONVERSION:
        return strip_leading_zeros(raw)
    return raw


def cleanse(raw: str, rule: str, converting: str) -> str:
    """Apply the rule named by the SQL expression ``rule`` (data-driven)."""
    return case([
        (f"{rule} = {lit(ISO_TIMESTAMP)}", cleanse_literal(raw, ISO_TIMESTAMP, True)),
        (f"{rule} = {lit(UNIT_CLEANUP)}", cleanse_literal(raw, UNIT_CLEANUP, True)),
        (f"{rule} = {lit(PACKED_TIMESTAMP)} AND {converting}", cleanse_literal(raw, PACKED_TIMESTAMP, True)),
        (f"{rule} = {lit(PACKED_TIMESTAMP)}", cleanse_literal(raw, PACKED_TIMESTAMP, False)),
        (f"{rule} = {lit(DATE_SENTINEL)}", cleanse_literal(raw, DATE_SENTINEL, True)),
        (f"{rule} = {lit(TIME_TRUNCATE)}", cleanse_literal(raw, TIME_TRUNCATE, True)),
        (f"{rule} = {lit(ALPHA_CONVERSION)}", cleanse_literal(raw, ALPHA_CONVERSION, True)),
    ], raw)


# What a rule does in a table's mode, numbered: comparing a number costs less per value than a name.
STEPS = ((ISO_TIMESTAMP, True), (UNIT_CLEANUP, True), (PACKED_TIMESTAMP, True), (PACKED_TIMESTAMP, False),
         (DATE_SENTINEL, True), (TIME_TRUNCATE, True), (ALPHA_CONVERSION, True))


def step_of(rule: str, converting: str) -> str:
    """The number of the step for a rule, from 1; 0 leaves values as they are."""
    return case([(f"{rule} = {lit(name)}" + (f" AND {converting}" if name == PACKED_TIMESTAMP and converts else ""), str(number))
                 for number, (name, converts) in enumerate(STEPS, 1)], "0")


def cleanse_step(raw: str, step: str) -> str:
    """Apply the rule whose number is the SQL expression ``step``; same outcome as :func:`cleanse`."""
    return case([(f"{step} = 0", raw)] + [(f"{step} = {number}", cleanse_literal(raw, name, converts))
                                          for number, (name, converts) in enumerate(STEPS, 1)])


def timestamp_valid_literal(raw: str, rule: str | None, converting: bool) -> str | None:
    """Condition that a timestamp rule can convert ``raw``; None if no such rule."""
    if rule == ISO_TIMESTAMP:
        return iso_timestamp_valid(raw)
    if rule == PACKED_TIMESTAMP and converting:
        return packed_timestamp_valid(raw)
    return None


def timestamp_valid(raw: str, rule: str, converting: str) -> str:
    """Data-driven :func:`timestamp_valid_literal` (TRUE when no rule applies)."""
    return case([(f"{rule} = {lit(ISO_TIMESTAMP)}", iso_timestamp_valid(raw)),
                 (f"{rule} = {lit(PACKED_TIMESTAMP)} AND {converting}", packed_timestamp_valid(raw))],
                "TRUE")


def change_type(operation: str) -> str:
    """``D`` (exactly) deletes; any other code, empty or NULL included, upserts."""
    return f"CASE WHEN coalesce({operation}, '') = 'D' THEN 'DELETE' ELSE 'UPSERT' END"
