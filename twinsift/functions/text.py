"""Column expressions for building record text, tokenizing it and scoring token set similarity."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    transform,
    trim,
    xxhash64,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
TOKEN_SEPARATORS = r"[,.\s]+"
# Scores are rounded to six decimal places before they are ranked or compared with a threshold.
SCORE_SCALE = 1_000_000

# Significant digits needed to round-trip any value of each floating-point type.
FLOAT_DIGITS = {"float": 9, "double": 17}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def format_value_sql(name: str, sql_type: str) -> str:
    """Build SQL that formats a column as a string, e.g. ``2020-01-02``, ``true``, ``7`` or ``85.0``.

    A plain cast uses scientific notation for very large and very small floats. These are expanded
    to decimal notation, using the fewest digits that round-trip the value.
    """
    value = quoted(name)
    text = f"cast({value} AS string)"
    if sql_type not in FLOAT_DIGITS:
        return text
    scientific_forms = f"""filter(
        transform(sequence(0, {FLOAT_DIGITS[sql_type] - 1}),
                  places -> format_string(concat('%.', places, 'e'), double(abs({value})))),
        form -> cast(form AS {sql_type}) = abs({value}))"""
    digits = "replace(substring_index(form, 'e', 1), '.')"
    point_pos = "(int(substring_index(form, 'e', -1)) + 1)"
    decimal_form = f"""concat(if({value} < 0, '-', ''), if({point_pos} <= 0,
        concat('0.', repeat('0', -{point_pos}), {digits}),
        concat(rpad({digits}, {point_pos}, '0'), '.',
               if(length({digits}) > {point_pos}, substr({digits}, {point_pos} + 1), '0'))))"""
    shortest_form = f"get(transform({scientific_forms}, form -> {decimal_form}), 0)"
    return f"if(contains({text}, 'E'), {shortest_form}, {text})"


def build_combined_text(
    df: DataFrame, columns: Iterable[str], null_placeholder: str | None = None
) -> Column:
    """Concatenate the values of ``columns`` into a comma-separated string.

    Nulls are skipped along with their separator, unless ``null_placeholder`` is given.
    """
    dtypes = dict(df.dtypes)
    values = [format_value_sql(name, dtypes[name]) for name in columns]
    if null_placeholder is None:
        return expr(f"concat_ws(',', {', '.join(values) or 'NULL'})")
    return concat_ws(
        ",", *[coalesce(expr(value), lit(null_placeholder)) for value in values]
    )


def strip_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace from ``text``."""
    return btrim(text, lit(ASCII_WHITESPACE))


def normalize_tokens(text: Column | str) -> Column:
    """Lowercase ``text`` and separate its tokens with single spaces, preserving their order."""
    return lower(trim(regexp_replace(text, TOKEN_SEPARATORS, " ")))


def tokens(text: Column | str) -> Column:
    """Split ``text`` on commas, periods and ASCII whitespace into non-empty lowercase tokens."""
    return array_remove(split(normalize_tokens(text), " "), "")


def character_grams(text: Column | str, length: int = 3) -> Column:
    """Extract n-grams of ``length`` code points from normalized text; a typo affects only a few."""
    return regexp_extract_all(
        normalize_tokens(text), lit(f"(?s)(?=(.{{{length}}}))."), 1
    )


def to_hashed_set(token_array: Column) -> Column:
    """Convert tokens to a sorted array of distinct 64-bit hashes, the format used by set search."""
    return sort_array(
        array_distinct(transform(token_array, lambda token: xxhash64(token)))
    )


def round_score_sql(score_sql: str) -> str:
    """Build SQL that rounds a score to six decimals with the same arithmetic as the tile kernels."""
    return f"(floor(({score_sql}) * {SCORE_SCALE}D + 0.5D) / {SCORE_SCALE}D)"


def set_cosine(left: str, right: str) -> Column:
    """Compute the rounded cosine similarity of two set columns; null if either is empty."""
    left, right = quoted(left), quoted(right)
    denominator = f"sqrt(double(size({left})) * size({right}))"
    return expr(
        round_score_sql(
            f"try_divide(size(array_intersect({left}, {right})), {denominator})"
        )
    )


def fingerprint(*values_sql: str) -> Column:
    """Hash SQL expressions into a compact, collision-resistant 128-bit grouping or join key."""
    values = ", ".join(values_sql)
    hex_hashes = (f"lpad(hex(xxhash64({seed}, {values})), 16, '0')" for seed in (1, 2))
    return expr(f"unhex(concat({', '.join(hex_hashes)}))")
