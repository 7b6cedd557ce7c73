"""Pure-Python reference model of the provider directory, using all-pairs comparison."""

import json
import math
import re
from collections import defaultdict
from datetime import date
from functools import cache, cached_property
from hashlib import md5

import numpy as np
import pyarrow.parquet as pq

THRESHOLDS = {
    "provider": 0.95,
    "speciality": 0.90,
    "license_and_credential": 0.85,
    "address_and_location": 0.88,
    "contact_information": 0.91,
    "network_participation": 0.93,
    "quality_metrics": 0.94,
    "identifiers": 0.96,
}
ENTITIES = list(THRESHOLDS)
CHILD_ENTITIES = ENTITIES[1:]
FEEDS = ["provider_vectors", "provider_changes", "landing_rows", "match_reviews"]
SWEEP_THRESHOLDS = [0.75, 0.80, 0.85, *(percent / 100 for percent in range(90, 100))]
WHITESPACE = " \t\n\r\x0b\x0c"


def format_value(value):
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, float):
        return np.format_float_positional(np.float32(value), trim="0")
    return str(value)


def build_record_text(row, columns):
    return ",".join(
        format_value(row[name]) for name in columns if row.get(name) is not None
    )


def words(text):
    return [token.lower() for token in re.split(f"[,.{WHITESPACE}]", text) if token]


def round_score(score):
    return np.floor(score * 1e6 + 0.5) / 1e6


def cosine(left, right):
    if not left or not right:
        return None
    return round_score(len(left & right) / math.sqrt(len(left) * len(right)))


def compute_hashed_vector(text):
    buckets = [
        int(md5(token.encode()).hexdigest()[:6], 16) % 64 for token in words(text)
    ]
    counts = np.bincount(np.array(buckets, int), minlength=64)
    return list(counts / np.linalg.norm(counts)) if buckets else None


def normalize_identifier(value):
    if value is None or not re.search("[1-9]", value):
        return None
    return re.sub("[^A-Za-z0-9]", "", value).upper()


def grouped(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def find_connected_components(keys, get_neighbours):
    """Map each key to the smallest key in its component by traversing from keys in sorted order."""
    component_ids = {}
    for start in sorted(keys):
        frontier = {start}
        while frontier:
            key = frontier.pop()
            if key not in component_ids:
                component_ids[key] = start
                frontier.update(get_neighbours(key))
    return component_ids


def parse_payload(payload):
    try:
        fields = json.loads(payload)
    except (TypeError, ValueError):
        return None
    return fields if isinstance(fields, dict) else None


def cast_value(text, arrow_type):
    """Cast a submitted string to ``arrow_type``, raising ValueError if it is invalid."""
    if arrow_type == "string":
        return text
    if arrow_type == "bool" and text.lower() in ("true", "false"):
        return text.lower() == "true"
    if arrow_type.startswith("date") and re.fullmatch(
        r"\d{4}-\d\d-\d\d", text, re.ASCII
    ):
        return date.fromisoformat(text)
    if arrow_type == "float" and re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII):
        return float(text)
    if arrow_type.startswith("int") and re.fullmatch(r"-?\d+(\.0+)?", text, re.ASCII):
        value = int(text.split(".")[0])
        limit = 2 ** (int(arrow_type[3:]) - 1)
        if -limit <= value < limit:
            return value
    raise ValueError(text)


class Ranking:
    """Brute-force similarity search, given a function that scores one key against all keys."""

    def __init__(self, keys, score_fn):
        self.keys = list(keys)
        self._key_array = np.array(self.keys, np.int64)
        self._position = {key: position for position, key in enumerate(self.keys)}
        self._scores_of = score_fn

    @classmethod
    def of_sets(cls, token_sets, weight_fn=lambda token: 1.0):
        token_sets = {
            key: tokens for key, tokens in sorted(token_sets.items()) if tokens
        }
        postings = grouped(
            (token, i)
            for i, tokens in enumerate(token_sets.values())
            for token in tokens
        )
        postings = {token: np.array(indices) for token, indices in postings.items()}
        squared_norms = np.array(
            [
                sum(weight_fn(token) ** 2 for token in tokens)
                for tokens in token_sets.values()
            ]
        )

        def compute_scores(key):
            dot_products = np.zeros(len(token_sets))
            for token in token_sets[key]:
                dot_products[postings[token]] += weight_fn(token) ** 2
            return dot_products / np.sqrt(squared_norms * dot_products.max())

        return cls(token_sets, compute_scores)

    @classmethod
    def of_vectors(cls, vectors):
        vectors = {
            key: np.array(vector) for key, vector in sorted(vectors.items()) if vector
        }
        unit_vectors = np.array(
            [vector / np.linalg.norm(vector) for vector in vectors.values()]
        )
        return cls(
            vectors,
            lambda key: unit_vectors @ vectors[key] / np.linalg.norm(vectors[key]),
        )

    def best(self, key, top_k=None, floor=-1.0):
        """Return nearest neighbours as (key, score), by descending score, then ascending key."""
        if key not in self._position:
            return []
        scores = round_score(self._scores_of(key))
        scores[self._position[key]] = -np.inf
        if top_k and top_k < len(scores):
            floor = max(floor, np.partition(scores, -top_k)[-top_k])
        indices = np.flatnonzero(scores >= floor)
        indices = indices[np.argsort(-scores[indices], kind="stable")][:top_k]
        return list(zip(self._key_array[indices].tolist(), scores[indices].tolist()))

    @cache
    def lists(self, top_k=3, floor=-1.0):
        return [
            (key, rank, neighbour, score)
            for key in self.keys
            for rank, (neighbour, score) in enumerate(
                self.best(key, top_k, floor), start=1
            )
        ]

    @cache
    def pairs(self, floor):
        return [
            (key, neighbour, score)
            for key in self.keys
            for neighbour, score in self.best(key, floor=floor)
            if key < neighbour
        ]


class ReferenceDataset:
    """The Parquet tables in one folder and the reference results derived from them."""

    def __init__(self, folder):
        self.folder = str(folder)

    @cache
    def types(self, name):
        schema = pq.read_schema(f"{self.folder}/{name}.parquet")
        return {field.name: str(field.type) for field in schema}

    @cache
    def rows(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def key(self, name):
        return next(iter(self.types(name)))

    def compared(self, name):
        return [
            column
            for column in self.types(name)
            if column not in (self.key(name), "provider_id")
        ]

    @cache
    def records(self, name):
        return dict(sorted((row[self.key(name)], row) for row in self.rows(name)))

    @cache
    def texts(self, name):
        columns = self.compared(name)
        return {
            key: build_record_text(row, columns)
            for key, row in self.records(name).items()
        }

    @cache
    def sets(self, name):
        return {key: frozenset(words(text)) for key, text in self.texts(name).items()}

    @cache
    def ranking(self, name):
        return Ranking.of_sets(self.sets(name))

    @cache
    def duplicates(self, name):
        get_neighbours = self.ranking(name).best
        threshold = THRESHOLDS[name]
        return {
            key: [neighbour for neighbour, _ in get_neighbours(key, floor=threshold)]
            for key in self.records(name)
        }

    @cache
    def clusters(self, name):
        return find_connected_components(self.records(name), self.duplicates(name).get)

    @cache
    def gold_rows(self, name):
        return apply_original_rule(
            self.records(name), self.ranking(name).lists(), THRESHOLDS[name]
        )

    @cache
    def vectors(self, name="provider_vectors", allow_zero=False):
        embeddings = {
            key: row["embedding"] or [] for key, row in self.records(name).items()
        }
        return {
            key: vector
            for key, vector in embeddings.items()
            if len(vector) == 64
            and all(value is not None and math.isfinite(value) for value in vector)
            and (allow_zero or any(vector))
        }

    @cached_property
    def existing_vectors(self):
        providers = self.records("provider")
        return {
            key: vector for key, vector in self.vectors().items() if key in providers
        }

    @cached_property
    def latest_changes(self):
        rows = self.rows("provider_changes")
        sorted_changes = sorted(
            rows, key=lambda row: (row["committed_at"], row["change_id"])
        )
        return {row["provider_id"]: row for row in sorted_changes}

    @cached_property
    def current_providers(self):
        merged = self.records("provider") | self.latest_changes
        return {
            key: row
            for key, row in merged.items()
            if row.get("change_type") != "delete"
        }

    @cached_property
    def current_texts(self):
        columns = self.compared("provider")
        return {
            key: build_record_text(row, columns)
            for key, row in self.current_providers.items()
        }

    @cached_property
    def current_ranking(self):
        return Ranking.of_sets(
            {key: set(words(text)) for key, text in self.current_texts.items()}
        )

    @cached_property
    def verdicts(self):
        rows = sorted(
            self.rows("match_reviews"), key=lambda r: (r["reviewed_at"], r["review_id"])
        )
        latest_labels = {
            tuple(sorted((row["original_id"], row["potential_duplicate_id"]))): row[
                "is_match"
            ]
            for row in rows
            if row["is_match"] is not None
        }
        providers = self.records("provider")
        return {
            (left_id, right_id): is_match
            for (left_id, right_id), is_match in latest_labels.items()
            if left_id != right_id and left_id in providers and right_id in providers
        }

    @cached_property
    def submissions(self):
        """Return landing rows in arrival order with ``reason``, ``bad_columns`` and ``values``."""
        rows = sorted(
            self.rows("landing_rows"), key=lambda r: (r["received_at"], r["arrival_id"])
        )
        return [
            row | self._judged(row["entity_name"], parse_payload(row["payload"]))
            for row in rows
        ]

    def accepted(self, name):
        """Return the entity's accepted submissions in arrival order, each with its ``text``."""
        return [
            row | {"text": build_record_text(row["values"], self.compared(name))}
            for row in self.submissions
            if row["entity_name"] == name and not row["reason"]
        ]

    def _judged(self, name, fields):
        if name not in ENTITIES or fields is None:
            reason = "bad_payload" if name in ENTITIES else "unknown_entity"
            return {"reason": reason, "bad_columns": None}
        values, bad_columns = {}, []
        for column, arrow_type in list(self.types(name).items())[1:]:
            try:
                values[column] = (
                    None
                    if fields.get(column) is None
                    else cast_value(fields[column], arrow_type)
                )
            except ValueError:
                bad_columns.append(column)
        reason = "bad_value" if bad_columns else None
        return {
            "reason": reason,
            "bad_columns": ",".join(bad_columns) or None,
            "values": values,
        }


def apply_original_rule(keys, candidates, threshold):
    """Count gold rows per key: one per candidate below the threshold, or one if no candidates."""
    scores = grouped((key, score) for key, _, _, score in candidates)
    return {
        key: sum(s < threshold for s in scores[key]) if key in scores else 1
        for key in keys
    }
