"""Tests for pipeline steps on stored tables: their outputs and behaviour on reruns."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support import expected
from tests.support.compare import assert_same_rows
from tests.support.directory import (
    ReferenceDataset,
    Ranking,
    find_connected_components,
    compute_hashed_vector,
    apply_original_rule,
    words,
)
from tests.support.frames import generate_overlapping_sets
from twinsift.embeddings import HASHED_COUNTS, WORD_TOKENS
from twinsift.operators.relational import create_literal_df
from twinsift.plans.changes import merge_changes
from twinsift.plans.clusters import sync_clusters
from twinsift.plans.consolidate import UNASSIGNED_RECORDS_TABLE, write_consolidated
from twinsift.registry import CONTACT, PROVIDER, Entity
from twinsift.sources.folder import TableFolder
from twinsift.sources.lakehouse import Table

NOTES = Entity("notes", "note id", threshold=0.9)


def generate_note_texts(seed):
    return {
        key: " ".join(f"w{token}" for token in sorted(tokens))
        for key, tokens in generate_overlapping_sets(seed, 150).items()
    }


def mutate_texts(texts, seed):
    """Return a copy of the texts with some deleted, some updated and some inserted."""
    new_texts = list(generate_note_texts(seed).values())
    retained = {key: text for key, text in texts.items() if (key + seed) % 9}
    updated = {key: new_texts.pop() for key in retained if (key + seed) % 10 == 0}
    return (
        retained
        | updated
        | {seed * 10_000 * (-1) ** n + n: new_texts.pop() for n in range(12)}
    )


def write_bronze_notes(house, texts):
    notes_df = create_literal_df(
        house.spark, texts.items(), "`note id` bigint, body string"
    )
    house.bronze(NOTES.name).overwrite(notes_df)


def build_ranking(texts, embedding=WORD_TOKENS):
    if embedding is HASHED_COUNTS:
        return Ranking.of_vectors(
            {key: compute_hashed_vector(text) for key, text in texts.items()}
        )
    return Ranking.of_sets({key: set(words(text)) for key, text in texts.items()})


def list_input_files(*tables):
    return [sorted(table.read().inputFiles()) for table in tables]


def inject_write_failure(monkeypatch, method_name, table_name):
    """Make the given write method fail for one table, simulating an interrupted job."""
    original_method = getattr(Table, method_name)

    def failing_write(table, *args):
        if table.name.endswith(f".{table_name}"):
            raise InterruptedError(table_name)
        return original_method(table, *args)

    monkeypatch.setattr(Table, method_name, failing_write)


def test_incremental_clusters_match_full_recompute(house):
    texts = generate_note_texts(1)
    for seed in (2, 3, 4):
        write_bronze_notes(house, texts := mutate_texts(texts, seed))
        best_matches = build_ranking(texts).best
        clusters_df = sync_clusters(house, NOTES).select("record_id", "cluster_id")
        assert dict(clusters_df.collect()) == find_connected_components(
            texts, lambda key: dict(best_matches(key, floor=0.9))
        )
    assert sorted(sync_clusters(house, NOTES).inputFiles()) == sorted(
        clusters_df.inputFiles()
    )


def test_repeated_merge_is_noop_unless_table_was_reloaded(spark, sample_dir):
    folder = TableFolder(spark, str(sample_dir))
    table = folder.as_bronze([PROVIDER]).bronze(PROVIDER.name)
    merge_changes(table, folder.read("provider_changes"), PROVIDER.key)
    files_after_merge = list_input_files(table)
    merge_changes(table, folder.read("provider_changes"), PROVIDER.key)
    assert list_input_files(table) == files_after_merge

    table.overwrite(folder.read(PROVIDER.name))
    merge_changes(table, folder.read("provider_changes"), PROVIDER.key)
    assert_same_rows(
        table.read().collect(),
        expected.merge_provider_changes(ReferenceDataset(sample_dir)),
    )


def test_consolidated_gold_has_no_orphaned_or_lost_records(spark, house, sample_dir):
    folder = TableFolder(spark, str(sample_dir))
    decisions_df = write_consolidated(
        house, folder.read(PROVIDER.name), folder.tables([CONTACT])
    )
    providers_df = house.gold(PROVIDER.name).read()
    contacts_df = house.gold(CONTACT.name).read()
    cluster_ids = set(ReferenceDataset(sample_dir).clusters(PROVIDER.name).values())
    assert sorted(row.provider_id for row in providers_df.collect()) == sorted(
        cluster_ids
    )
    assert contacts_df.columns == list(CONTACT.column_types)
    assert contacts_df.join(providers_df, "provider_id", "left_anti").isEmpty()
    excluded_count = (
        house.gold(UNASSIGNED_RECORDS_TABLE).read().count()
        + decisions_df.filter("NOT is_kept").count()
    )
    assert contacts_df.count() + excluded_count == folder.read(CONTACT.name).count()


def get_gold_keys(house, entity):
    return sorted(row[entity.key] for row in house.gold(entity.name).read().collect())


def compute_expected_gold_keys(texts, threshold, rule="original"):
    candidates = build_ranking(texts).lists()
    row_counts = apply_original_rule(texts, candidates, threshold)
    flagged_keys = {key for key, *_, score in candidates if score >= threshold}
    count_fn_by_rule = {
        "original": row_counts.get,
        "distinct": lambda key: row_counts[key] > 0,
        "strict": lambda key: key not in flagged_keys,
    }
    return sorted(key for key in texts for _ in range(count_fn_by_rule[rule](key)))
