"""Which reference SQL files state each query's result, in order."""

from __future__ import annotations

from changeflow.jobs import reference_sql

TU_HEAD = ("decoded_records", "tu_head_changes")
RULES = ("decoded_records", "column_rules")
FACTS = ("message_facts",)

REFERENCE_PARTS = {
    "replicate_tu_head": TU_HEAD + ("replicate_tu_head",),
    "latest_per_key": TU_HEAD + ("latest_per_key",),
    "key_change_stats": TU_HEAD + ("key_change_stats",),
    "column_catalog": RULES + ("column_catalog",),
    "rule_assignment": RULES + ("rule_assignment",),
    "traffic_totals": FACTS + ("traffic_totals",),
    "message_size_quantiles": FACTS + ("message_size_quantiles",),
    "metadata_gaps": ("metadata_gaps",),
    "duplicate_dictionary_entries": ("duplicate_dictionary_entries",),
    "sanitize_names": ("sanitize_names",),
    "alpha_field_list": RULES + ("alpha_field_list",),
    "key_columns": RULES + ("key_columns",),
    "create_target_tables": RULES + ("create_target_tables",),
    "throughput_report": FACTS + ("throughput_report",),
}


def reference(name: str) -> str:
    return reference_sql(*REFERENCE_PARTS[name])
