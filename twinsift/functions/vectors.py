"""Column expressions on dense vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, conv, expr, md5, substring, transform

from twinsift.functions.arrays import to_unit_vector_array, flatten_lists
from twinsift.functions.text import quoted, round_score_sql, tokens

DIMENSIONS = 64


def is_finite(name: str, dimensions: int = DIMENSIONS) -> Column:
    """Check that the vector has exactly ``dimensions`` finite, non-null values. Never returns null."""
    vector = quoted(name)
    # NaN sorts above all other values, and array_contains returns null if it finds nulls but no match.
    is_bounded = (
        f"greatest(array_max({vector}), -array_min({vector})) < double('Infinity')"
    )
    has_no_nulls = f"NOT array_contains({vector}, float('Infinity'))"
    return expr(
        f"coalesce(size({vector}) = {dimensions} AND {is_bounded} AND {has_no_nulls}, false)"
    )


def is_non_zero(name: str) -> Column:
    """Check that the vector has at least one non-zero value."""
    return expr(f"array_max({quoted(name)}) != 0 OR array_min({quoted(name)}) != 0")


def has_direction(name: str, dimensions: int = DIMENSIONS) -> Column:
    """Check that the vector is finite and non-zero, so cosine similarity is defined for it."""
    return is_finite(name, dimensions) & is_non_zero(name)


def vector_cosine(left: str, right: str) -> Column:
    """Compute the rounded cosine similarity of two finite, non-zero vectors in double precision."""

    def dot_product_sql(col_a: str, col_b: str) -> str:
        products = (
            f"zip_with({quoted(col_a)}, {quoted(col_b)}, (x, y) -> double(x) * y)"
        )
        return f"aggregate({products}, 0D, (total, product) -> total + product)"

    cosine = f"{dot_product_sql(left, right)} / sqrt({dot_product_sql(left, left)} * {dot_product_sql(right, right)})"
    return expr(round_score_sql(cosine))


def count_positions(positions: pa.Array, width: int) -> np.ndarray:
    """Count the occurrences of each index from 0 to ``width - 1`` in each list."""
    values, row_indices, sizes = flatten_lists(positions)
    counts = np.bincount(row_indices * width + values, minlength=len(sizes) * width)
    return counts.reshape(len(sizes), width).astype(np.float64)


def hashed_counts(text: Column | str, dimensions: int = DIMENSIONS) -> Column:
    """Encode token counts as a unit vector using feature hashing; null if there are no tokens.

    A token's bucket is the first six hex digits of its MD5 hash, modulo ``dimensions``
    (Weinberger et al., 2009).
    """

    @arrow_udf("array<double>")
    def to_normalized_counts(buckets: pa.Array) -> pa.Array:
        return to_unit_vector_array(count_positions(buckets, dimensions))

    def hash_to_bucket(token: Column) -> Column:
        return conv(substring(md5(token), 1, 6), 16, 10).cast("int") % dimensions

    return to_normalized_counts(transform(tokens(text), hash_to_bucket))
