"""Brute-force reference implementations that compute the expected rows for each exact job."""

import math
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import numpy as np

from tests.support.directory import (
    CHILD_ENTITIES,
    ENTITIES,
    FEEDS,
    SWEEP_THRESHOLDS,
    THRESHOLDS,
    WHITESPACE,
    Ranking,
    find_connected_components,
    cosine,
    grouped,
    compute_hashed_vector,
    normalize_identifier,
    apply_original_rule,
    parse_payload,
    format_value,
    round_score,
    build_record_text,
    words,
)

EXPECTED_RESULTS = {}


def expects(function):
    EXPECTED_RESULTS[function.__name__] = function
    return function


def share(numerator, denominator, scale=1):
    return scale * numerator / denominator if denominator else None


def get_column_values(row, columns):
    return tuple(row[name] for name in columns)


@expects
def setup_and_load_bronze(data):
    for name in ENTITIES:
        for key, row in enumerate(data.accepted(name), start=1):
            yield row["arrival_id"], name, key, row["values"].get(
                "provider_id", key
            ), row["text"]


@expects
def append_to_existing_bronze(data):
    for name in ENTITIES:
        yield from ((name, key, None, text) for key, text in data.texts(name).items())
        for key, row in enumerate(
            data.accepted(name), max(data.records(name), default=0) + 1
        ):
            yield name, key, row["arrival_id"], row["text"]


@expects
def load_typed_licenses(data):
    for row in data.accepted("license_and_credential"):
        yield row["arrival_id"], *row["values"].values()


@expects
def landing_quarantine(data):
    columns = ["arrival_id", "entity_name", "source_name", "reason", "bad_columns"]
    return [
        get_column_values(row, columns) for row in data.submissions if row["reason"]
    ]


@expects
def landing_schema_drift(data):
    payloads_by_entity = grouped(
        (row["entity_name"], (parse_payload(row["payload"]), row["received_at"].date()))
        for row in data.submissions
        if row["reason"] in (None, "bad_value")
    )
    for name, payloads in payloads_by_entity.items():
        declared = set(data.types(name)) - {data.key(name)}
        for field in declared.union(*(fields for fields, _ in payloads)):
            present = [
                (fields[field], day) for fields, day in payloads if field in fields
            ]
            nulls = sum(value is None for value, _ in present)
            first_seen = min((day for _, day in present), default=None)
            yield name, field, field in declared, len(present), nulls, len(
                payloads
            ) - len(present), first_seen


@expects
def primary_key_audit(data):
    for name in ENTITIES + FEEDS:
        by_key = grouped((row[data.key(name)], repr(row)) for row in data.rows(name))
        nulls = len(by_key.pop(None, []))
        duplicated = sum(len(rows) > 1 for rows in by_key.values())
        conflicting = sum(len(set(rows)) > 1 for rows in by_key.values())
        counts = (len(data.rows(name)), nulls, len(by_key), duplicated, conflicting)
        key_range = (min(by_key, default=None), max(by_key, default=None))
        yield name, *counts, *key_range, not nulls and not duplicated


@expects
def foreign_key_orphans(data):
    for name in CHILD_ENTITIES:
        for key, row in data.records(name).items():
            if (parent := row["provider_id"]) not in data.records("provider"):
                yield name, key, parent, (
                    "null_reference" if parent is None else "unknown_provider"
                )


@expects
def repeated_npi_numbers(data):
    rows_by_npi = grouped(
        (normalize_identifier(row["npi_number"]), row) for row in data.rows("provider")
    )
    for npi, rows in rows_by_npi.items():
        if npi and len(rows) > 1:
            birth_dates = {row["date_of_birth"] for row in rows} - {None}
            yield npi, len(rows), min(row["provider_id"] for row in rows), len(
                birth_dates
            )


@expects
def npi_identifier_consistency(data):
    npis_by_provider = grouped(
        (row["provider_id"], normalize_identifier(row["identifier_value"]))
        for row in data.rows("identifiers")
        if (row["identifier_type"] or "").strip(WHITESPACE).lower() == "npi"
        and normalize_identifier(row["identifier_value"])
    )
    for key, row in data.records("provider").items():
        provider_npi = normalize_identifier(row["npi_number"])
        total = len(npis_by_provider[key])
        matching = npis_by_provider[key].count(provider_npi)
        findings = {
            "no_npi": not provider_npi,
            "no_record": not total,
            "agrees": matching == total,
            "differs": not matching,
            "mixed": True,
        }
        yield key, total, matching, next(
            name for name, applies in findings.items() if applies
        )


@expects
def vector_index_audit(data):
    providers = data.records("provider")
    indexed = data.records("provider_vectors")
    for key in providers | indexed:
        if key not in providers:
            yield key, "left_over", None
        elif key not in data.vectors():
            yield key, "unusable" if key in indexed else "missing", None
        else:
            updated = providers[key]["last_updated_date"] or date.min
            lag_days = (updated - indexed[key]["embedded_at"].date()).days
            yield (key, "stale", lag_days) if lag_days > 0 else (key, "fresh", None)


@expects
def column_profile(data):
    for name in ENTITIES:
        for column in data.types(name):
            values = [row[column] for row in data.rows(name)]
            counts = Counter(value for value in values if value is not None)
            blanks = sum(
                isinstance(value, str) and not value.strip(WHITESPACE)
                for value in values
            )
            max_frequency = max(counts.values(), default=0)
            yield name, column, len(values), values.count(None), blanks, len(
                counts
            ), max_frequency


@expects
def column_exclusion_impact(data):
    def count_duplicates_and_distinct(name, columns):
        counts = Counter(get_column_values(row, columns) for row in data.rows(name))
        return sum(count for count in counts.values() if count > 1), len(counts)

    for name in ENTITIES:
        baseline_duplicates, _ = count_duplicates_and_distinct(
            name, data.compared(name)
        )
        for column in data.compared(name):
            other_columns = [c for c in data.compared(name) if c != column]
            yield name, column, baseline_duplicates, *count_duplicates_and_distinct(
                name, other_columns
            )


@expects
def silver_combined_text(data):
    return [(name, *item) for name in ENTITIES for item in data.texts(name).items()]


@expects
def combined_text_substring_exclusion(data):
    for name in ("address_and_location", "network_participation", "quality_metrics"):
        exclusion_string = str([data.key(name), "provider_id"])
        columns = [
            column for column in data.types(name) if column not in exclusion_string
        ]
        texts = {
            key: build_record_text(row, columns)
            for key, row in data.records(name).items()
        }
        counts = Counter(texts.values())
        yield from ((name, key, text, counts[text]) for key, text in texts.items())


def group_identical_texts(data):
    for name in ENTITIES:
        for text, keys in grouped(
            (text, key) for key, text in data.texts(name).items()
        ).items():
            yield name, text, keys, [data.records(name)[key] for key in keys]


@expects
def combined_text_null_collisions(data):
    for name, text, keys, rows in group_identical_texts(data):
        if (
            len(
                variants := {
                    get_column_values(row, data.compared(name)) for row in rows
                }
            )
            > 1
        ):
            yield name, min(keys), text, len(keys), len(variants)


@expects
def exact_duplicate_groups(data):
    for name, text, keys, rows in group_identical_texts(data):
        if text and len(keys) > 1:
            group_stats = (
                min(keys),
                len(keys),
                len({row["provider_id"] for row in rows} - {None}),
            )
            yield from ((name, key, *group_stats) for key in keys)


@expects
def embed_records_hashed(data):
    for name, key, text in silver_combined_text(data):
        yield name, key, len(words(text)), compute_hashed_vector(text)


def compute_idf(token_sets):
    doc_freq = Counter(token for tokens in token_sets.values() for token in tokens)
    doc_count = sum(map(bool, token_sets.values()))
    return doc_freq, {
        token: math.log(1 + doc_count / count) for token, count in doc_freq.items()
    }


@expects
def weighted_token_vectors(data):
    doc_freq, weights = compute_idf(data.sets("provider"))
    for key, tokens in data.sets("provider").items():
        norm = math.sqrt(sum(weights[token] ** 2 for token in tokens))
        yield from (
            (key, token, doc_freq[token], weights[token] / norm) for token in tokens
        )


@expects
def weighted_token_candidates(data):
    _, weights = compute_idf(data.sets("provider"))
    return Ranking.of_sets(data.sets("provider"), weights.get).lists(floor=0.75)


@expects
def deduplicate_by_threshold(data):
    for name in ENTITIES:
        for key, row_count in data.gold_rows(name).items():
            if row_count:
                yield name, key, data.records(name)[key]["provider_id"], row_count


def compute_gold_totals(data, name):
    row_counts = data.gold_rows(name).values()
    return sum(row_counts), sum(map(bool, row_counts))


@expects
def bronze_to_gold_run(data):
    for name, threshold in THRESHOLDS.items():
        row_count = len(data.rows(name))
        candidate_count = len(data.ranking(name).lists())
        flagged = sum(map(bool, data.duplicates(name).values()))
        yield name, threshold, row_count, row_count, candidate_count, flagged, *compute_gold_totals(
            data, name
        )


@expects
def resume_interrupted_run(data):
    yield "provider", "skipped", *compute_gold_totals(data, "provider")
    for name in ("license_and_credential", "identifiers"):
        yield name, "written", *compute_gold_totals(data, name)


@expects
def skip_unavailable_entities(data):
    for name in ("provider", "quality_metrics"):
        yield name, "detect", "done", len(data.ranking(name).lists())
        yield name, "analyze", "done", len(SWEEP_THRESHOLDS)
    yield "provider", "gold", "done", compute_gold_totals(data, "provider")[0]
    yield "quality_metrics", "gold", "no_threshold", None
    yield "affiliations", "detect", "no_table", None
    yield "affiliations", "analyze", "no_candidates", None
    yield "affiliations", "gold", "no_table", None


@expects
def detect_document_duplicates(data):
    token_sets = {
        key: set(words(build_record_text(row, ["text", "lang", "source"])))
        for key, row in data.records("documents").items()
    }
    return Ranking.of_sets(token_sets).lists(floor=0.95)


@expects
def typo_tolerant_candidates(data):
    normalized = {
        key: " ".join(words(text)) for key, text in data.texts("provider").items()
    }
    trigrams = {
        key: {text[i : i + 3] for i in range(len(text) - 2)}
        for key, text in normalized.items()
    }
    return Ranking.of_sets(trigrams).lists(floor=0.95)


def rank_candidates_by_block(data, name, blocking_key_fn, floor):
    blocks = grouped(
        (blocking_key_fn(row), key) for key, row in data.records(name).items()
    )
    for block, keys in blocks.items():
        if block not in (None, ""):
            ranking = Ranking.of_sets({key: data.sets(name)[key] for key in keys})
            yield from ((block, *candidate) for candidate in ranking.lists(floor=floor))


@expects
def candidates_within_provider(data):
    for name in CHILD_ENTITIES:
        candidates = rank_candidates_by_block(
            data, name, lambda row: row["provider_id"], THRESHOLDS[name]
        )
        yield from ((name, *candidate) for candidate in candidates)


@expects
def blocked_address_candidates(data):
    def get_postal_code(row):
        return (row["postal_code"] or "").strip(WHITESPACE)

    return rank_candidates_by_block(
        data, "address_and_location", get_postal_code, floor=0
    )


def score_submitted_providers(data):
    """Yield each accepted submission's matches among existing providers and earlier submissions."""
    accepted = data.accepted("provider")
    first_new_key = max(data.records("provider"), default=0) + 1
    token_sets = {
        key: set(words(row["text"])) for key, row in enumerate(accepted, first_new_key)
    }
    ranking = Ranking.of_sets(data.sets("provider") | token_sets)
    for key, row in enumerate(accepted, first_new_key):
        matches = ranking.best(key, floor=0.85)
        existing_matches = [match for match in matches if match[0] < first_new_key]
        yield row["arrival_id"], existing_matches, [
            match for match in matches if first_new_key <= match[0] < key
        ]


@expects
def match_incoming_providers(data):
    for arrival_id, existing_matches, _ in score_submitted_providers(data):
        key, score = existing_matches[0] if existing_matches else (None, None)
        yield arrival_id, key, score, (score or 0) >= 0.95


@expects
def stream_deduplicate_arrivals(data):
    for arrival_id, *match_groups in score_submitted_providers(data):
        is_existing, is_repeat = (
            any(score >= 0.95 for _, score in group) for group in match_groups
        )
        yield arrival_id, (
            "existing" if is_existing else "repeat" if is_repeat else "new"
        )


@expects
def vector_topk_exact(data):
    return Ranking.of_vectors(data.vectors()).lists()


@expects
def vector_topk_inverse_l2(data):
    vectors = data.vectors("embeddings", allow_zero=True)
    matrix = np.array(list(vectors.values()))
    return Ranking(
        vectors, lambda key: 1 / (1 + ((matrix - vectors[key]) ** 2).sum(1))
    ).lists(4)


@expects
def vector_pairs_above_threshold(data):
    return Ranking.of_vectors(data.vectors()).pairs(0.95)


@expects
def hashed_vector_candidates(data):
    texts = data.texts("provider")
    return Ranking.of_vectors(
        {key: compute_hashed_vector(text) for key, text in texts.items()}
    ).lists()


@expects
def gold_from_model_vectors(data):
    providers = data.records("provider")
    row_counts = apply_original_rule(
        providers, Ranking.of_vectors(data.existing_vectors).lists(), 0.95
    )
    return [
        tuple(row.values())
        for key, row in providers.items()
        for _ in range(row_counts[key])
    ]


@expects
def embedding_model_agreement(data):
    token_sets = {key: data.sets("provider")[key] for key in data.existing_vectors}
    vectors = {
        key: vector for key, vector in data.existing_vectors.items() if token_sets[key]
    }
    token_pairs = {pair[:2] for pair in Ranking.of_sets(token_sets).pairs(0.95)}
    vector_pairs = {pair[:2] for pair in Ranking.of_vectors(vectors).pairs(0.95)}
    for pair in token_pairs | vector_pairs:
        left, right = (
            np.array(vectors[key]) / np.linalg.norm(vectors[key]) for key in pair
        )
        flagged_by = (
            "vectors"
            if pair not in token_pairs
            else "both" if pair in vector_pairs else "tokens"
        )
        yield *pair, cosine(*map(token_sets.get, pair)), round_score(
            left @ right
        ), flagged_by


@expects
def similar_provider_pairs(data):
    candidate_pairs = {
        (key, other) for key, _, other, _ in data.ranking("provider").lists()
    }
    for low, high, score in data.ranking("provider").pairs(0.85):
        yield low, high, score, ((low, high) in candidate_pairs) + (
            (high, low) in candidate_pairs
        )


@expects
def similar_pairs_approximate(data):
    return data.ranking("provider").pairs(0.75)


@expects
def candidate_field_differences(data):
    def get_normalized_value(key, column):
        raw = data.records("provider")[key][column]
        return "" if raw is None else format_value(raw).lower().strip(WHITESPACE)

    for low, high, score in data.ranking("provider").pairs(0.85):
        if (low, high) not in data.verdicts:
            by_column = {
                c: {get_normalized_value(low, c), get_normalized_value(high, c)}
                for c in data.compared("provider")
            }
            differing = [
                name
                for name, values in by_column.items()
                if len(values) > 1 and "" not in values
            ]
            one_sided = [
                name
                for name, values in by_column.items()
                if len(values) > 1 and "" in values
            ]
            yield low, high, score, ",".join(differing), ",".join(one_sided)


def group_token_sets_by_owner(data, name, owner_key_fn=lambda provider_id: provider_id):
    """Return the distinct non-empty token sets in a child table, grouped by owner key."""
    sets_by_owner = grouped(
        (owner_key_fn(row["provider_id"]), data.sets(name)[key])
        for key, row in data.records(name).items()
    )
    return {
        owner: set(filter(None, token_sets))
        for owner, token_sets in sets_by_owner.items()
    }


@expects
def child_evidence_for_pairs(data):
    names = (
        "license_and_credential",
        "address_and_location",
        "contact_information",
        "identifiers",
    )
    tables = [group_token_sets_by_owner(data, name) for name in names]
    for low, high, score in data.ranking("provider").pairs(0.85):
        shared_counts = [
            len(table.get(low, set()) & table.get(high, set())) for table in tables
        ]
        yield low, high, score, *shared_counts


@expects
def provider_threshold_sweep(data):
    total = len(data.rows("provider"))
    for threshold in SWEEP_THRESHOLDS:
        pairs = [
            pair[:2]
            for pair in data.ranking("provider").pairs(0.75)
            if pair[2] >= threshold
        ]
        flagged = len({key for pair in pairs for key in pair})
        removable = len({high for _, high in pairs})
        yield threshold, len(pairs), flagged, removable, total, share(
            flagged, total, 100
        )


def score_labelled_pairs(data):
    token_sets = data.sets("provider")
    return [
        (pair, cosine(*map(token_sets.get, pair)), label)
        for pair, label in data.verdicts.items()
    ]


def compute_confusion_matrix(labelled_pairs, threshold):
    counts = Counter(
        (s is not None and bool(s >= threshold), label)
        for _, s, label in labelled_pairs
    )
    return (
        counts[True, True],
        counts[True, False],
        counts[False, True],
        counts[False, False],
    )


@expects
def threshold_precision_recall(data):
    for threshold in SWEEP_THRESHOLDS:
        tp, fp, fn, tn = compute_confusion_matrix(score_labelled_pairs(data), threshold)
        precision_recall = share(tp, tp + fp), share(tp, tp + fn)
        yield threshold, tp, fp, fn, tn, *precision_recall


@expects
def learned_match_threshold(data):
    def evaluate_threshold(labelled_pairs, threshold):
        tp, fp, fn, _ = compute_confusion_matrix(labelled_pairs, threshold)
        return tp, fp, fn, share(2 * tp, 2 * tp + fp + fn) or 0.0

    splits = grouped(
        ("train" if v[0][0] % 5 else "held_out", v) for v in score_labelled_pairs(data)
    )
    scores = {score for _, score, _ in splits["train"]} - {None}
    best_threshold = max(
        scores,
        key=lambda score: (evaluate_threshold(splits["train"], score)[-1], score),
        default=0.95,
    )
    for name in ("train", "held_out"):
        yield name, best_threshold, len(splits[name]), *evaluate_threshold(
            splits[name], best_threshold
        )


@expects
def num_results_saturation(data):
    for name in ENTITIES:
        counts = [len(matches) for matches in data.duplicates(name).values()]
        for k in (1, 3, 7, 15, 31):
            saturated = sum(n >= k for n in counts)
            truncated = sum(n > k for n in counts)
            yield name, k + 1, saturated, truncated, sum(min(n, k) for n in counts)


@expects
def cross_provider_matches(data):
    for name in CHILD_ENTITIES:
        parents = {key: row["provider_id"] for key, row in data.records(name).items()}
        flagged = {
            key: matches for key, matches in data.duplicates(name).items() if matches
        }
        same_provider = sum(
            parents[key] is not None and parents[key] in map(parents.get, matches)
            for key, matches in flagged.items()
        )
        yield name, len(parents), len(flagged), same_provider, len(
            flagged
        ) - same_provider


@expects
def duplicate_rate_by_month(data):
    created = {
        key: row["created_date"] for key, row in data.records("provider").items()
    }
    sort_keys = {
        key: (day is None, day or date.max, key) for key, day in created.items()
    }
    keys_by_month = grouped(
        (str(day)[:7] if day else "unknown", key) for key, day in created.items()
    )
    duplicates = data.duplicates("provider")
    for month, keys in keys_by_month.items():
        flagged = sum(bool(duplicates[key]) for key in keys)
        later_duplicates = sum(
            any(sort_keys[other] < sort_keys[key] for other in duplicates[key])
            for key in keys
        )
        yield month, len(keys), flagged, later_duplicates, 100 * flagged / len(keys)


def find_min_duplicate_keys(data, name):
    return {
        key: min(matches) if matches and min(matches) < key else None
        for key, matches in data.duplicates(name).items()
    }


@expects
def gold_policy_comparison(data):
    for name in ENTITIES:
        survivor_count = list(find_min_duplicate_keys(data, name).values()).count(None)
        strict_count = sum(not matches for matches in data.duplicates(name).values())
        yield name, len(data.rows(name)), *compute_gold_totals(
            data, name
        ), survivor_count, strict_count


@expects
def gold_orphan_audit(data):
    min_duplicate_keys = find_min_duplicate_keys(data, "provider")
    removed_by_rule = {
        "original": {
            key
            for key, row_count in data.gold_rows("provider").items()
            if not row_count
        },
        "survivor": {
            key for key, other in min_duplicate_keys.items() if other is not None
        },
    }
    for name in CHILD_ENTITIES:
        parents = [row["provider_id"] for row in data.rows(name)]
        already_orphaned = sum(parent not in min_duplicate_keys for parent in parents)
        for rule, removed_keys in removed_by_rule.items():
            removed_parents = [parent for parent in parents if parent in removed_keys]
            yield name, rule, len(parents), already_orphaned, len(removed_parents), len(
                set(removed_parents)
            )


@expects
def gold_one_row_per_record(data):
    name = "address_and_location"
    return [
        tuple(row.values())
        for k, row in data.records(name).items()
        if data.gold_rows(name)[k]
    ]


@expects
def gold_strict(data):
    name = "license_and_credential"
    duplicates = data.duplicates(name)
    return [
        tuple(row.values())
        for key, row in data.records(name).items()
        if not duplicates[key]
    ]


@expects
def gold_survivor(data):
    for name in ENTITIES:
        token_sets = data.sets(name)
        for key, other in find_min_duplicate_keys(data, name).items():
            yield name, key, other is None, other, cosine(
                token_sets[key], token_sets.get(other)
            )


@expects
def greedy_survivors(data):
    for name in ("provider", "address_and_location"):
        survivors = set()
        for key, matches in data.duplicates(name).items():
            if survivors.isdisjoint(matches):
                survivors.add(key)
            yield name, key, key in survivors, min(
                survivors.intersection(matches), default=key
            )


@expects
def gold_with_review_overrides(data):
    pairs = {
        pair[:2]: True for pair in data.ranking("provider").pairs(0.95)
    } | data.verdicts
    lower_keys = grouped(
        (high, low) for (low, high), is_duplicate in pairs.items() if is_duplicate
    )
    for key in data.records("provider"):
        if key in lower_keys:
            low = min(lower_keys[key])
            yield key, False, low, "review" if (low, key) in data.verdicts else "score"
        else:
            yield key, True, None, None


def add_cluster_sizes(clusters):
    sizes = Counter(clusters.values())
    return [(key, cluster, sizes[cluster]) for key, cluster in clusters.items()]


@expects
def duplicate_clusters(data):
    return [
        (name, *row)
        for name in ENTITIES
        for row in add_cluster_sizes(data.clusters(name))
    ]


@expects
def identifier_linked_providers(data):
    providers = data.records("provider")
    identifiers = [(key, "npi", row["npi_number"]) for key, row in providers.items()]
    for row in data.rows("identifiers"):
        id_type = (row["identifier_type"] or "").lower().strip(WHITESPACE)
        identifiers.append((row["provider_id"], id_type, row["identifier_value"]))
    identifiers = [
        (key, (id_type, normalize_identifier(value)))
        for key, id_type, value in identifiers
        if key in providers
    ]
    ids_by_provider = grouped(
        (key, identifier) for key, identifier in identifiers if all(identifier)
    )
    providers_by_id = grouped((identifier, key) for key, identifier in identifiers)
    return add_cluster_sizes(
        find_connected_components(
            providers,
            lambda k: [p for i in ids_by_provider[k] for p in providers_by_id[i]],
        )
    )


def get_provider_clusters(data):
    return grouped(
        (cluster, key) for key, cluster in sorted(data.clusters("provider").items())
    )


@expects
def cluster_cohesion_audit(data):
    duplicates = data.duplicates("provider")
    for cluster, keys in get_provider_clusters(data).items():
        if len(keys) > 1:
            token_sets = {data.sets("provider")[key] for key in keys}
            min_score = min(
                (cosine(*pair) for pair in combinations(token_sets, 2)), default=1.0
            )
            edge_count = sum(len(duplicates[key]) for key in keys) // 2
            central_key = max(keys, key=lambda key: (len(duplicates[key]), -key))
            yield cluster, len(keys), edge_count, min_score, bool(
                min_score < 0.95
            ), central_key


@expects
def golden_provider_records(data):
    for cluster, keys in get_provider_clusters(data).items():
        rows = [data.records("provider")[key] for key in keys]
        rows.sort(key=lambda row: str(row["last_updated_date"] or ""), reverse=True)
        non_null_values = [
            [row[c] for row in rows if row[c] is not None]
            for c in data.compared("provider")
        ]
        yield cluster, len(keys), *(
            values[0] if values else None for values in non_null_values
        )


@expects
def repoint_children_to_survivors(data):
    for name in CHILD_ENTITIES:
        seen = set()
        for key, row in data.records(name).items():
            parent = data.clusters("provider").get(row["provider_id"])
            tokens = data.sets(name)[key]
            is_kept = parent is None or not tokens or (parent, tokens) not in seen
            seen.add((parent, tokens))
            yield name, key, row["provider_id"], parent, is_kept


@expects
def merged_provider_profile(data):
    tables = [
        group_token_sets_by_owner(data, name, data.clusters("provider").get)
        for name in CHILD_ENTITIES
    ]
    for cluster, keys in get_provider_clusters(data).items():
        counts = [len(table.get(cluster, ())) for table in tables]
        yield cluster, data.records("provider")[cluster]["full_name"], len(
            keys
        ), *counts


@expects
def merge_provider_changes(data):
    return [
        get_column_values(row, data.types("provider"))
        for row in data.current_providers.values()
    ]


@expects
def silver_change_diff(data):
    for key in data.texts("provider") | data.current_texts:
        old = data.texts("provider").get(key)
        new = data.current_texts.get(key)
        change_type = "insert" if old is None else "delete" if new is None else "update"
        yield key, "same" if old == new else change_type, old, new


@expects
def incremental_embedding_sync(data):
    for key, text in data.current_texts.items():
        yield key, text != data.texts("provider").get(key), compute_hashed_vector(text)


@expects
def redetect_after_changes(data):
    return data.current_ranking.lists(floor=0.85)


@expects
def incremental_cluster_update(data):
    old = data.clusters("provider")
    new = find_connected_components(
        data.current_texts, lambda k: dict(data.current_ranking.best(k, floor=0.95))
    )
    return [(key, old.get(key), new.get(key)) for key in old | new]


@expects
def stream_silver_upsert(data):
    for key, text in data.current_texts.items():
        yield key, text, data.current_providers[key].get("change_id")


@expects
def stream_candidate_refresh(data):
    return data.current_ranking.lists(floor=0.95)


@expects
def stream_repeated_submissions(data):
    rows_by_submission = grouped(
        ((row["entity_name"], row["payload"]), row) for row in data.submissions
    )
    for submission, rows in rows_by_submission.items():
        if None not in submission and len(rows) > 1:
            source_count = len({row["source_name"] for row in rows} - {None})
            yield rows[0]["arrival_id"], submission[0], rows[-1]["arrival_id"], len(
                rows
            ), source_count


@expects
def stream_change_activity(data):
    changes = {row["change_id"]: row for row in data.rows("provider_changes")}.values()
    daily_changes = grouped(
        ((row["committed_at"].date(), row["change_type"]), row) for row in changes
    )
    for group_key, rows in daily_changes.items():
        late_count = sum(
            row["published_at"] - row["committed_at"] > timedelta(days=1)
            for row in rows
        )
        yield *group_key, len(rows), len(
            {row["provider_id"] for row in rows}
        ), late_count


@expects
def text_keyed_table_to_gold(data):
    name = "network_participation"
    key_column = "participation_id"
    first_rows = {row[key_column]: row for row in reversed(data.records(name).values())}
    keys = sorted(key for key in first_rows if key is not None)
    columns = [column for column in data.compared(name) if column != key_column]
    token_sets = {
        i: set(words(build_record_text(first_rows[key], columns)))
        for i, key in enumerate(keys)
    }
    candidates = Ranking.of_sets(token_sets).lists()
    best_matches = {
        i: (keys[j], score)
        for i, rank, j, score in candidates
        if rank == 1 and score >= 0.93
    }
    gold_rows = apply_original_rule(token_sets, candidates, 0.93)
    return [
        (key, gold_rows[i], *best_matches.get(i, (None, None)))
        for i, key in enumerate(keys)
    ]
