"""Operations on unordered record pairs, keyed by ``low_id`` and ``high_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, expr, lit, lower, transform

from twinsift.functions.text import (
    to_hashed_set,
    set_cosine,
    strip_whitespace,
    tokens,
    format_value_sql,
)
from twinsift.operators.records import record_text, select_with_record_key
from twinsift.operators.relational import top_n_per_group, never_broadcast
from twinsift.registry import Entity
from twinsift.runtime import materialize, spread

PAIR_KEY = ("low_id", "high_id")

# SQL predicate templates that compare two elements of ``values``, with one placeholder for each.
BOTH_PRESENT_AND_EQUAL = "{0} = {1} AND {0} != ''"
BOTH_PRESENT_AND_DIFFERENT = "{0} != {1} AND '' NOT IN ({0}, {1})"
ONE_MISSING = "{0} != {1} AND '' IN ({0}, {1})"


def build_value_index(entity: Entity, table: DataFrame) -> DataFrame:
    """Build a token index with an extra ``values`` array holding the compared columns in order.

    Values are lower-cased, trimmed strings; missing values become empty strings.
    """
    column_types = dict(table.dtypes)
    value_exprs = [
        format_value_sql(name, column_types[name])
        for name in entity.compared(table.columns)
    ]
    values = transform(
        expr(f"array({', '.join(value_exprs)})"),
        lambda text: coalesce(lower(strip_whitespace(text)), lit("")),
    )
    features = to_hashed_set(tokens(record_text(entity, table))).alias("features")
    return materialize(
        select_with_record_key(entity, spread(table), features, values.alias("values"))
    )


def join_pair_records(pairs: DataFrame, records: DataFrame, *columns: str) -> DataFrame:
    """Join the given ``records`` columns to both sides of each pair as ``low_NAME`` and ``high_NAME``.

    Pairs that reference a ``record_id`` missing from ``records`` are dropped.
    """
    for side in ("low", "high"):
        aliased_columns = [f"{name} AS {side}_{name}" for name in columns]
        side_records = records.selectExpr(f"record_id AS {side}_id", *aliased_columns)
        pairs = pairs.join(never_broadcast(side_records), f"{side}_id")
    return pairs


def with_token_score(pairs: DataFrame, index: DataFrame, *columns: str) -> DataFrame:
    """Add both sides' ``columns`` and their ``token_score``, null if either side has no tokens."""
    joined = join_pair_records(pairs, index, "features", *columns)
    return joined.withColumn("token_score", set_cosine("low_features", "high_features"))


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_match`` verdict for each reviewed pair, excluding self-pairs."""
    decided_reviews = reviews.filter(
        "is_match IS NOT NULL AND original_id != potential_duplicate_id"
    )
    pairs = decided_reviews.selectExpr(
        "least(original_id, potential_duplicate_id) AS low_id",
        "greatest(original_id, potential_duplicate_id) AS high_id",
        "is_match",
        "reviewed_at",
        "review_id",
    )
    latest_first = [desc("reviewed_at"), desc("review_id")]
    return top_n_per_group(pairs, PAIR_KEY, latest_first).select(*PAIR_KEY, "is_match")
