"""Rarest-first token ordering, used for prefix filtering in the set searches.

The order is estimated from a sample and tracks only the most frequent tokens. Any order produces
the same links; a good one just reduces the number of candidate pairs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, desc, explode, expr, lit, xxhash64

from twinsift.functions.arrays import to_list_array, flatten_lists, lookup_sorted
from twinsift.functions.text import SCORE_SCALE
from twinsift.runtime import materialize

# Tables up to this size are counted in full; beyond it, the sample grows with the square root of
# the row count.
CENSUS_RECORDS = 100_000
COUNT_SKETCH_MIN_COUNT = 3
MAX_BROADCAST_TOKENS = 1_000_000
SLOTS_PER_TOKEN = 16
MIN_SLOTS = 2**18

# A score this far below a threshold may still be rounded up to it.
ROUNDING_MARGIN = 1 / SCORE_SCALE


@dataclass(frozen=True)
class TokenOrder:
    """Token order backed by ``census``, a count-min sketch of the tokens XORed with ``scope``.

    The sketch stores log-scaled counts for frequent tokens and 0 for rare ones.
    """

    census: Broadcast
    scope: Column

    @classmethod
    def of(cls, index: DataFrame, within: Sequence[str] = ()) -> TokenOrder:
        """Build the order for an index, scoping tokens to their entity and ``within`` group."""
        scope = xxhash64("entity_name", *within)
        sample_interval = max(1, math.isqrt(index.count() // CENSUS_RECORDS))
        frequent_tokens = (
            index.filter(f"pmod(xxhash64(record_id), {sample_interval}) = 0")
            .select(scope.alias("scope"), explode("features").alias("token"))
            .groupBy(expr("token ^ scope AS token"))
            .count()
            .filter(f"count >= {COUNT_SKETCH_MIN_COUNT}")
            .orderBy(desc("count"), "token")
            .limit(MAX_BROADCAST_TOKENS)
            .toArrow()
        )
        num_slots = max(
            MIN_SLOTS, 2 ** (SLOTS_PER_TOKEN * frequent_tokens.num_rows).bit_length()
        )
        sketch = np.zeros(num_slots, np.uint8)
        log_counts = (6 * np.log2(frequent_tokens["count"].to_numpy())).astype(np.uint8)
        for slots in _sketch_slots(frequent_tokens["token"].to_numpy(), sketch):
            np.maximum.at(sketch, slots, log_counts)
        return cls(index.sparkSession.sparkContext.broadcast(sketch), scope)

    def applied(self, sets: DataFrame) -> DataFrame:
        """Replace the ``features`` column with ``tokens`` sorted in this order."""
        sketch = self.census

        @arrow_udf("array<bigint>")
        def sort_tokens(features: pa.Array, scopes: pa.Array) -> pa.Array:
            tokens, _, sizes = _sort_by_frequency(features, scopes, sketch)
            return to_list_array(tokens, sizes)

        return sets.withColumn("tokens", sort_tokens("features", self.scope)).drop(
            "features"
        )

    def within_reach(
        self, index: DataFrame, probes: DataFrame, floor: Column | float
    ) -> DataFrame:
        """Return a subset of ``index`` with every record that scores at least ``floor`` with a probe.

        Such a record shares a prefix token with the probe. If the probes' prefix tokens are few
        enough to broadcast, one scan finds these records and the rest are never shuffled.
        Otherwise the whole index is returned.
        """
        sketch = self.census
        udf_args = ("features", self.scope, lit(floor))

        def get_prefix_tokens(
            features: pa.Array, scopes: pa.Array, floors: pa.Array
        ) -> pa.Array:
            tokens, row_indices, sizes = _sort_by_frequency(features, scopes, sketch)
            slack = sizes * (1 - (floors.to_numpy() - ROUNDING_MARGIN) ** 2)
            prefix_lengths = np.minimum(sizes, slack.astype(int) + 1)
            prefix_ends = np.cumsum(sizes) - sizes + prefix_lengths
            return to_list_array(
                tokens[np.arange(len(tokens)) < prefix_ends[row_indices]],
                prefix_lengths,
            )

        probe_tokens = probes.select(
            explode(arrow_udf(get_prefix_tokens, "array<bigint>")(*udf_args))
        )
        probe_tokens = probe_tokens.distinct().limit(MAX_BROADCAST_TOKENS + 1).toArrow()
        if probe_tokens.num_rows > MAX_BROADCAST_TOKENS:
            return index
        broadcast_tokens = index.sparkSession.sparkContext.broadcast(
            np.sort(probe_tokens[0].to_numpy())
        )

        @arrow_udf("boolean")
        def shares_prefix_token(
            features: pa.Array, scopes: pa.Array, floors: pa.Array
        ) -> pa.Array:
            tokens, row_indices, sizes = flatten_lists(
                get_prefix_tokens(features, scopes, floors)
            )
            is_probe_token, _ = lookup_sorted(broadcast_tokens.value, tokens)
            return pa.array(
                np.bincount(row_indices[is_probe_token], minlength=len(sizes)) > 0
            )

        return materialize(index.filter(shares_prefix_token(*udf_args)))


def _sketch_slots(tokens: np.ndarray, sketch: np.ndarray) -> list[np.ndarray]:
    return [(tokens >> shift) & (len(sketch) - 1) for shift in (0, 20, 40)]


def _sort_by_frequency(
    features: pa.Array, scopes: pa.Array, sketch: Broadcast
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``flatten_lists``, but sort each row's scoped tokens by ascending count, then by hash."""
    tokens, row_indices, sizes = flatten_lists(features)
    tokens = tokens ^ scopes.to_numpy()[row_indices]
    log_counts = np.min(
        [sketch.value[slots] for slots in _sketch_slots(tokens, sketch.value)], axis=0
    )
    # Sorting (row, log count, position) packed into integers is much faster than a stable argsort.
    position_bits = len(tokens).bit_length()
    sorted_keys = np.sort(
        (row_indices << 8 | log_counts) << position_bits | np.arange(len(tokens))
    )
    return tokens[sorted_keys & (2**position_bits - 1)], row_indices, sizes
