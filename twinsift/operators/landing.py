"""Validate raw submissions against their entity's schema and cast valid rows to typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from twinsift.functions.payloads import parse_payload_fields, safe_cast_sql
from twinsift.operators.relational import with_column_no_inline
from twinsift.registry import Entity


def get_submission_columns(entity: Entity) -> dict[str, str]:
    """Return the names and types of the columns a source may submit: all but the generated key."""
    return {
        name: data_type
        for name, data_type in entity.column_types.items()
        if name != entity.key
    }


def parse_payload(landing: DataFrame) -> DataFrame:
    """Add ``fields``, the payload parsed as a string map (null unless it is a JSON object)."""
    return with_column_no_inline(landing, "fields", parse_payload_fields("payload"))


def validate_submissions(landing: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Add ``fields``, the rejection ``reason`` (null for valid rows) and ``bad_columns``."""

    def build_invalid_columns_sql(entity: Entity) -> str:
        cast_checks = [
            f"if(fields['{name}'] IS NOT NULL AND {_cast_field_sql(name, data_type)} IS NULL, '{name}', NULL)"
            for name, data_type in get_submission_columns(entity).items()
            if data_type != "string"
        ]
        return f"WHEN '{entity.name}' THEN concat_ws(',', {', '.join(cast_checks) or 'NULL'})"

    invalid_columns = expr(
        f"CASE entity_name {' '.join(map(build_invalid_columns_sql, entities))} END"
    )
    validated = with_column_no_inline(
        parse_payload(landing), "misfits", invalid_columns
    )
    reason_sql = """CASE WHEN misfits IS NULL THEN 'unknown_entity'
                     WHEN fields IS NULL THEN 'bad_payload'
                     WHEN misfits != '' THEN 'bad_value' END"""
    return validated.selectExpr(
        *landing.columns,
        "fields",
        f"{reason_sql} AS reason",
        "nullif(misfits, '') AS bad_columns",
    )


def to_typed_rows(
    valid_rows: DataFrame, entity: Entity, *leading_exprs: str
) -> DataFrame:
    """Filter ``valid_rows`` to the entity and select ``leading_exprs``, then its typed columns."""
    cast_exprs = [
        f"{_cast_field_sql(name, data_type)} AS {name}"
        for name, data_type in get_submission_columns(entity).items()
    ]
    return valid_rows.filter(f"entity_name = '{entity.name}'").selectExpr(
        *leading_exprs, *cast_exprs
    )


def get_entity_submissions(
    landing: DataFrame, entity: Entity, *leading_exprs: str
) -> DataFrame:
    """Return the typed submissions for one entity, dropping rows that fail validation."""
    validated = validate_submissions(
        landing.filter(f"entity_name = '{entity.name}'"), [entity]
    )
    return to_typed_rows(validated.filter("reason IS NULL"), entity, *leading_exprs)


def _cast_field_sql(name: str, data_type: str) -> str:
    return safe_cast_sql(f"fields['{name}']", data_type)
