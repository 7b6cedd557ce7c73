"""Build edge-case datasets for the job tests. All added people, IDs and payloads are synthetic."""

import json
import math
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.directory import CHILD_ENTITIES, ENTITIES, FEEDS

TABLES = [*ENTITIES, *FEEDS, "provider_change_vectors", "documents", "embeddings"]
FIRST_KEY = 2**41
MIDNIGHT = datetime(2026, 1, 20, tzinfo=UTC)
CHAIN_KEYS = range(FIRST_KEY, FIRST_KEY + 9)
DUPLICATE_KEYS = range(FIRST_KEY + 10, FIRST_KEY + 17)


def write_truncated_tables(source_dir, target_dir, max_rows):
    """Copy only the first ``max_rows`` rows of every table."""
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(table.slice(0, max_rows), target_dir / f"{name}.parquet")


def write_edge_case_tables(source_dir, target_dir):
    """Copy every table and append schema-valid edge-case rows."""
    extra_rows = {name: _make_child_rows(name) for name in CHILD_ENTITIES} | {
        "provider": _make_provider_rows(),
        "provider_vectors": _vectors("provider_id", embedded_at=MIDNIGHT),
        "provider_change_vectors": _vectors("change_id", embedded_at=MIDNIGHT),
        "embeddings": _vectors("vec_id"),
        "provider_changes": _make_change_rows(),
        "landing_rows": _make_landing_rows(),
        "match_reviews": _make_review_rows(),
        "documents": _make_document_rows(),
    }
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        key_column = table.schema.names[0]
        rows = [
            {key_column: FIRST_KEY + 100 + i} | row
            for i, row in enumerate(extra_rows[name])
        ]
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, target_dir / f"{name}.parquet")


def make_chain_record(offset):
    """Return a 30-token record. Only adjacent records in the chain reach 0.95 similarity."""
    return {"full_name": " ".join(f"link{i}" for i in range(offset, offset + 30))}


def _make_provider_rows():
    dates = [date(2024, 5, 1), None, date(2023, 1, 31)]
    chain_rows = [
        {"provider_id": key, **make_chain_record(i)} for i, key in enumerate(CHAIN_KEYS)
    ]
    duplicate_rows = [
        {"provider_id": key, "first_name": "Copy", "last_name": "Cat"}
        for key in DUPLICATE_KEYS
    ]
    dated_rows = [
        make_chain_record(100)
        | {"created_date": day, "last_updated_date": day, "status": status}
        for day, status in zip(dates, [None, "", " "])
    ]
    return [
        *chain_rows,
        *duplicate_rows,
        *dated_rows,
        {"provider_id": -5, "first_name": " COPY\t", "last_name": "cat.\n"},
        {"provider_id": 0, "first_name": "Copy,Cat", "npi_number": "ab-12 3"},
        {},
        {"first_name": "", "last_name": " .,\x0b"},
        {"first_name": "ΟΔΟΣ.Ω", "last_name": "İ Ёж", "npi_number": "AB123"},
        {"first_name": "οδος ω", "last_name": "İ ёЖ", "npi_number": "AB123"},
        {"full_name": "Renée 𝒜𝒜𝒜 x", "npi_number": "0000000000"},
        {"full_name": "Renée 𝒜𝒜𝒜 x", "npi_number": "0000000000"},
        {"gender": "x"},
        {"suffix": "X", "date_of_birth": date(1500, 2, 28)},
    ]


def _make_child_rows(entity):
    column = {
        "speciality": "specialty_name",
        "license_and_credential": "license_type",
        "address_and_location": "facility_name",
        "contact_information": "availability_hours",
        "network_participation": "region_coverage",
        "quality_metrics": "metric_name",
        "identifiers": "identifier_value",
    }[entity]
    parent_ids = [
        *DUPLICATE_KEYS[:3],
        DUPLICATE_KEYS[0],
        None,
        None,
        -77,
        -77,
        *[CHAIN_KEYS[0]] * 6,
    ]
    long_text = "\n".join(f"note{i}" for i in range(300))
    metric_values = [1e7, 1.5e-5, 123456792.0, -2e-3, 3e38, 0.0]
    rows = [{"provider_id": parent_id, column: "Same 17"} for parent_id in parent_ids]
    rows += [
        {"provider_id": CHAIN_KEYS[1], column: long_text + suffix}
        for suffix in ("", " more", " other")
    ]
    rows += [
        {"provider_id": CHAIN_KEYS[1]},
        {"provider_id": CHAIN_KEYS[1]},
        {column: ""},
    ]
    rows += [{"metric_value": value, "postal_code": " 99\t"} for value in metric_values]
    rows += [{"postal_code": code, column: "far away"} for code in ("99", " ", "")]
    return [
        row | {"identifier_type": " npi\t"} if row.get(column) else row for row in rows
    ]


def _vectors(key, **extra_columns):
    base_vector = [float(i) for i in range(64)]
    vectors = [
        *[base_vector] * 6,
        [2 * value for value in base_vector],
        [-value for value in base_vector],
        [1e6 * value for value in base_vector],
        [1e6 * value for value in base_vector],
        [0.0] * 64,
        [0.0] * 64,
        [math.nan, *base_vector[1:]],
        [math.inf, *base_vector[1:]],
        [None, *base_vector[1:]],
        base_vector[:10],
        [],
        None,
    ]
    return [
        {key: FIRST_KEY + i, "embedding": vector, **extra_columns}
        for i, vector in enumerate(vectors)
    ]


def _make_change_rows():
    def make_change(
        id_offset, change_type, key, minutes=0, delay=timedelta(0), **values
    ):
        committed_at = MIDNIGHT + timedelta(minutes=minutes)
        timestamps = {
            "committed_at": committed_at,
            "published_at": committed_at + delay,
        }
        metadata = {
            "change_id": FIRST_KEY + id_offset,
            "change_type": change_type,
            "provider_id": key,
        }
        return metadata | timestamps | values

    return [
        make_change(1, "delete", CHAIN_KEYS[4], delay=timedelta(days=1)),
        make_change(
            2,
            "update",
            CHAIN_KEYS[4],
            -1,
            timedelta(days=1, microseconds=1),
            **make_chain_record(4),
        ),
        *[make_change(3, "delete", DUPLICATE_KEYS[0])] * 2,
        make_change(4, "delete", DUPLICATE_KEYS[1]),
        make_change(5, "DELETE", DUPLICATE_KEYS[1], first_name="Copy", last_name="CAT"),
        make_change(6, "update", -9, **make_chain_record(9)),
        make_change(7, "insert", -8, first_name="Brief"),
        make_change(8, "delete", -8, minutes=1),
        make_change(9, "update", DUPLICATE_KEYS[2]),
        make_change(10, "delete", -1234),
        make_change(11, "insert", -7, first_name="copy cat"),
    ]


def _make_landing_rows():
    license_entity = "license_and_credential"
    metric_entity = "quality_metrics"
    numbers = [
        "4711.00",
        "-0",
        "1204.5",
        "2147483648",
        "-2147483648",
        " 7",
        "7\n",
        "+7",
        "",
        "٣",
    ]
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-09T00:00",
        "0000-01-01",
        "1500-01-01",
    ]
    records = [
        *[(license_entity, {"license_number": number}) for number in numbers],
        *[
            (license_entity, {"effective_date": day, "expiration_date": day})
            for day in dates
        ],
        *[
            (metric_entity, {"metric_value": value})
            for value in ("85", "0.00001", "NaN", "1,5", "1f")
        ],
        *[
            ("provider", {"is_accepting_patients": flag})
            for flag in ("tRuE", "yes", "1", None)
        ],
        *[
            ("provider", make_chain_record(offset))
            for offset in (9, 10, 201, 200, 202, 200)
        ],
        (
            "provider",
            {"provider_id": "not a key", "First_Name": "x", "": "", "a.b": None},
        ),
        *[
            (entity, {})
            for entity in ("provider", "provider", "Provider", "affiliations", None)
        ],
    ]
    malformed = [
        '{"status":"x"} y',
        "{}{}",
        "{},{}",
        "[{}]",
        "null",
        "{'status':'x'}",
        "{",
        "",
        None,
    ]
    submissions = [(entity, json.dumps(fields)) for entity, fields in records]
    submissions += [
        ("provider", payload) for payload in [*malformed, *malformed[:2], " {}\n"]
    ]
    return [
        {
            "received_at": MIDNIGHT - timedelta(seconds=i // 2),
            "source_name": [None, "north", "south"][i % 3],
            "entity_name": entity,
            "payload": payload,
        }
        for i, (entity, payload) in enumerate(submissions)
    ]


def _make_review_rows():
    reviews = [
        (DUPLICATE_KEYS[3], -5, False),
        (0, DUPLICATE_KEYS[3], False),
        (DUPLICATE_KEYS[0], DUPLICATE_KEYS[3], False),
        (DUPLICATE_KEYS[4], -5, False),
        (-5, DUPLICATE_KEYS[4], True),
        (-5, DUPLICATE_KEYS[4], None),
        (CHAIN_KEYS[0], CHAIN_KEYS[1], False),
        (CHAIN_KEYS[8], CHAIN_KEYS[0], True),
        (CHAIN_KEYS[2], CHAIN_KEYS[2], True),
        (CHAIN_KEYS[2], -404, True),
    ]
    columns = ("original_id", "potential_duplicate_id", "is_match")
    return [dict(zip(columns, review), reviewed_at=MIDNIGHT) for review in reviews]


def _make_document_rows():
    opening = " ".join(f"opening{i}" for i in range(3000))
    ending = " ".join(f"ending{i}" for i in range(3000))
    texts = [opening, f"{opening} {ending}", f"{ending} {opening} postscript", None, ""]
    return [{"text": text} for text in texts]
