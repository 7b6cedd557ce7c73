"""Scaled sketches of documents (FracMinHash), built with SQL functions alone.

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range. Unlike a sketch of
fixed size it grows with its text, so it can tell how much of a short text a long one contains, and
the sketch of a collection is just the union of its documents' sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from twinsift.llm.expressions import let, matches
from twinsift.llm.texts import corpus, unique_column_name

DEFAULT_SCALE = 8
SHINGLE_WORDS = 5
HASH_RANGE = 1 << 63
WORD_PATTERN = r"\S+"


def sketch(
    text: Column,
    scale: int = DEFAULT_SCALE,
    shingle_words: int | Column = SHINGLE_WORDS,
) -> Column:
    """The retained hashes of a text's lower-cased word shingles, distinct and ascending.

    A text with fewer words is one shingle. A null or blank text has an empty sketch, and so may
    any text that has not many more than ``scale`` words.
    """

    def shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: shiftrightunsigned(
                xxhash64(F.slice(words, start, shingle_words)), 1
            ),
        )
        return when(size(words) > 0, hashes).otherwise(array())

    words = transform(matches(lower(text), WORD_PATTERN), lambda word: xxhash64(word))
    return sort_array(array_distinct(downsample_sketch(let(words, shingles), scale)))


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """What a sketch would have been at a larger ``scale``, so that any two can be compared."""
    return F.filter(hashes, lambda value: value <= (HASH_RANGE - 1) // scale)


def merge_sketches(one: Column, other: Column) -> Column:
    """The sketch of two texts together."""
    return sort_array(array_union(one, other))


def estimate_containment(part: Column, whole: Column) -> Column:
    """The estimated share of one text's shingles that another has; null for an empty ``part``."""
    return try_divide(size(array_intersect(part, whole)), size(part))


def fingerprint(
    text: Column, scale: int = DEFAULT_SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """A struct of a text's ``sketch`` and a ``digest``, which is set only where the sketch is
    empty and keeps such short texts apart. A null text counts as empty."""
    whole = coalesce(text, lit(""))
    return let(
        sketch(whole, scale, shingle_words),
        lambda hashes: struct(
            hashes.alias("sketch"),
            when(size(hashes) == 0, xxhash64(whole)).alias("digest"),
        ),
    )


def exact_containment(
    part: Column, whole: Column, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """The share of all of one text's shingles that another text has; null for a blank ``part``.

    A ``part`` with fewer words than a shingle is sought as one run of words.
    """
    return let(
        least(regexp_count(part, lit(WORD_PATTERN)), lit(shingle_words)),
        lambda length: estimate_containment(
            sketch(part, 1, length), sketch(whole, 1, length)
        ),
    )


def fingerprint_containment(
    one: Column,
    other: Column,
    texts: tuple[Column, Column] | None = None,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """How much of one fingerprint another contains, from 0 to 1.

    Their ``texts`` are compared exactly where the first has no sketch or is shorter than a shingle.
    Without them, or if it is blank, such a text is like itself only.
    """
    if_short = one["digest"].eqNullSafe(other["digest"]).cast("double")
    estimate = coalesce(estimate_containment(one["sketch"], other["sketch"]), if_short)
    if texts is None:
        return estimate
    hashes = size(one["sketch"])
    words = regexp_count(texts[0], lit(WORD_PATTERN))
    is_short = (hashes == 0) | ((hashes == 1) & (words < shingle_words))
    return coalesce(when(is_short, exact_containment(*texts, shingle_words)), estimate)


def format_fingerprint(of: Column) -> Column:
    """A fingerprint as text: 16 hex digits per hash, or ``=`` and those of its digest."""

    def hexadecimal(value: Column) -> Column:
        return lpad(F.hex(value), 16, "0")

    hashes = array_join(transform(of["sketch"], hexadecimal), "")
    return lower(coalesce(concat(lit("="), hexadecimal(of["digest"])), hashes))


def compute_document_fingerprints(
    docs: DataFrame, scale: int = DEFAULT_SCALE
) -> DataFrame:
    """Per row ``doc_id`` and the ``fingerprint`` of its text. Nothing is shuffled."""
    return corpus(docs).select(
        "doc_id", fingerprint(col("text"), scale).alias("fingerprint")
    )


def compute_group_sketches(
    docs: DataFrame, by: Sequence[str], scale: int = DEFAULT_SCALE
) -> DataFrame:
    """The merged sketch of each group of documents, as one row per group and ``hash``, so that a
    group of any size is spread over all tasks. Null is a group like any other."""
    hashes = explode(sketch(col("text"), scale)).alias(
        unique_column_name(docs[list(by)], "hash")
    )
    return docs.select(*by, hashes).distinct()
