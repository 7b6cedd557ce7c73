"""Column expression helpers for operators that run entirely inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    lit,
    regexp_extract_all,
    split,
    transform,
    zip_with,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Referenced directly inside a higher-order
    function's lambda, it would be re-evaluated for every element."""
    return transform(array(value), lambda x: func(x))[0]


def matches(text: Column, pattern: str) -> Column:
    """Extract all matches of a regex pattern, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each regex match in ``text`` with the corresponding element of ``replacements``."""
    parts = zip_with(
        split(text, pattern),
        replacements,
        lambda prefix, replacement: concat_ws("", prefix, replacement),
    )
    return array_join(parts, "")
