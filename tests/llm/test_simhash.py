"""Tests for SimHash fingerprints, pigeonhole search and grouping, compared with brute force."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_corpus_df,
    make_skewed_rows,
    make_edge_case_rows,
    order_of,
    split_words,
)
from twinsift.llm import hamming
from twinsift.llm.arrays import sizes_to_offsets, xxh64
from twinsift.llm.components import find_component_roots
from twinsift.llm.simhash import drop_near_duplicates, near_duplicate_groups


def signed(value):
    return value - (value >> 63 << 64)


def fingerprint(text):
    words = split_words(text, lower_case=True)
    starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return signed(sum(1 << bit for bit in bits))


def group_by_hamming_distance(fingerprints, max_distance):
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def compute_expected_rows(rows):
    fingerprinted = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = group_by_hamming_distance([value for _, value in fingerprinted], 3)
    return [
        (
            doc_id,
            value,
            min(
                (i for i, other in fingerprinted if other in groups[value]),
                key=order_of,
            ),
        )
        for doc_id, value in fingerprinted
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=70)))
def test_vectorized_xxh64_matches_reference(spans):
    spans += [bytes(range(size)) for size in range(40)]
    sizes = np.array(list(map(len, spans)))
    actual = xxh64(
        np.frombuffer(b"".join(spans), np.uint8), sizes_to_offsets(sizes)[:-1], sizes
    )
    assert actual.tolist() == [xxhash.xxh64_intdigest(span, 42) for span in spans]


def test_distance_budget_allocation_minimizes_cost():
    costs = list(np.random.default_rng(0).random((3, 50, 5)).cumsum(axis=2))
    allocations = [alloc for alloc in product(range(5), repeat=3) if sum(alloc) == 4]
    for row, actual in enumerate(hamming.allocate_distance_budget(costs)):
        total_costs = {
            alloc: sum(cost[row, units] for cost, units in zip(costs, alloc))
            for alloc in allocations
        }
        assert tuple(actual) == min(total_costs, key=total_costs.get)


def test_correlated_bits_are_assigned_to_same_part():
    bit_groups = np.arange(64) % 4
    parts = hamming.partition_correlated_bits(
        np.equal.outer(bit_groups, bit_groups) * -0.5, 4
    )
    assert sorted(map(sorted, parts)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


def test_part_count_decreases_with_corpus_size():
    assert [
        hamming.part_count(total, 3) for total in (10**5, 3 * 10**7, 10**10)
    ] == [4, 3, 2]


@pytest.mark.parametrize(("parts", "distance"), [(2, 3), (3, 4)])
def test_components_match_brute_force_for_any_part_count(
    spark, monkeypatch, parts, distance
):
    monkeypatch.setattr(hamming, "part_count", lambda *_: parts)
    monkeypatch.setattr(hamming, "TILE_SIZE", 8)
    monkeypatch.setattr(hamming, "COMPARISONS_PER_PROBE", 0.01)
    rng = random.Random(parts)
    values = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(500):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
        )
        values.append(rng.choice([values[0], rng.choice(values)]) ^ flip_mask)
    values = set(map(signed, values))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    actual = find_component_roots(
        hamming.find_spanning_edges(fingerprints_df, distance)
    ).collect()
    groups = group_by_hamming_distance(values, distance)
    assert sorted(actual) == sorted(
        (v, min(groups[v])) for v in values if v > min(groups[v])
    )


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(2000, leaf) for leaf in range(1000, 1100)]
    actual = find_component_roots(
        spark.createDataFrame(edges, "node bigint, lower bigint")
    ).collect()
    assert Counter(row.root for row in actual) == {0: 299, 1000: 100}


def test_groups_match_brute_force_on_edge_case_and_skewed_rows(spark):
    rows = make_edge_case_rows() + make_skewed_rows()
    actual = near_duplicate_groups(create_corpus_df(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == Counter(compute_expected_rows(rows))


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    extra_columns = ("map(1, 2) AS identity", "0 AS `Rank`", "1 AS `odd.name`")
    docs = create_corpus_df(spark, make_edge_case_rows()).selectExpr(
        "*", *extra_columns
    )
    deduplicated_df = drop_near_duplicates(docs)
    groups = group_by_hamming_distance(
        [fingerprint(text) for _, text in make_edge_case_rows()], 3
    )
    min_id_by_group = {
        min(groups[value]): min_id
        for _, value, min_id in compute_expected_rows(make_edge_case_rows())
    }
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        min_id_by_group.values()
    )


def test_empty_corpus_has_no_groups(spark):
    assert near_duplicate_groups(create_corpus_df(spark, [])).count() == 0
