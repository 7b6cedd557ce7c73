"""Strict parsing and casting of JSON payloads whose values arrive as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    md5,
    size,
    transform,
    when,
)

# Accepted string formats for each column type; a plain cast would be far more lenient.
INTEGER_PATTERN = r"-?[0-9]+(\.0+)?"
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
VALUE_PATTERNS = {
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i:true|false)",
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "float": DECIMAL_PATTERN,
    "double": DECIMAL_PATTERN,
}

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_SENTINEL = "end of payload"


def parse_payload_fields(payload: Column | str) -> Column:
    """Parse a JSON object's top-level fields into a string map; return null for any other input.

    Spark's parser stops after the first value and ignores trailing text, so the payload is wrapped
    in an array that must parse to exactly two elements: the payload and a sentinel. The sentinel
    holds the payload's own digest, so a payload cannot forge it.
    """
    digest = md5(payload)
    wrapped = concat(
        lit("["), payload, lit(f',{{"{END_SENTINEL}":"'), digest, lit('"}]')
    )
    parsed = from_json(wrapped, "array<map<string,string>>", STRICT_JSON_OPTIONS)

    def extract_payload(items: Column) -> Column:
        is_valid = (size(items) == 2) & (get(items, 1)[END_SENTINEL] == digest)
        return when(is_valid, get(items, 0))

    return transform(array(parsed), extract_payload)[0]


def safe_cast_sql(value_sql: str, sql_type: str) -> str:
    """Build SQL that casts a string expression to ``sql_type``; invalid values become null."""
    if sql_type == "string":
        return value_sql
    if sql_type not in VALUE_PATTERNS:
        return f"try_cast({value_sql} AS {sql_type})"
    pattern = VALUE_PATTERNS[sql_type]
    is_valid_sql = rf"{value_sql} RLIKE r'\A{pattern}\z'"
    if pattern == INTEGER_PATTERN:
        value_sql = f"substring_index({value_sql}, '.', 1)"
    cast_sql = f"try_cast({value_sql} AS {sql_type})"
    if pattern == DECIMAL_PATTERN:
        is_valid_sql += f" AND abs({cast_sql}) < double('Infinity')"
    return f"CASE WHEN {is_valid_sql} THEN {cast_sql} END"
