"""Reference implementations of selected jobs in DuckDB SQL, using the same table names.

These queries compare all pairs of records, so they are only suitable for small extracts. They
serve as concise specifications of the results and as a cross-check on a second engine.
"""

from __future__ import annotations

from collections.abc import Sequence

from twinsift.registry import (
    CHILD_ENTITIES,
    DIRECTORY_ENTITIES,
    PROVIDER,
    REPORT_THRESHOLDS,
    Entity,
)


def _build_records_cte(entities: Sequence[Entity]) -> str:
    """Build the ``records`` CTE: every record with its provider ID, threshold and text."""
    selects = [
        f"""SELECT '{entity.name}' AS entity_name, {entity.key} AS record_id, provider_id,
                   {entity.threshold}::DOUBLE AS threshold,
                   concat_ws(',', {", ".join(entity.compared(entity.column_types))}) AS text
            FROM {entity.name}"""
        for entity in entities
    ]
    return f"records AS ({' UNION ALL '.join(selects)})"


def _build_scores_cte(entities: Sequence[Entity]) -> str:
    """Build CTEs for ``records``, token ``sets`` and ordered-pair ``scores`` of at least 0.75."""
    return rf"""{_build_records_cte(entities)},
    sets AS (
        SELECT *, list_distinct(regexp_extract_all(lower(text), '[^,. \t\n\v\f\r]+')) AS tokens
        FROM records),
    held AS (SELECT entity_name, record_id, len(tokens) AS size, unnest(tokens) AS token FROM sets),
    scores AS (
        SELECT entity_name, a.record_id, b.record_id AS other_id,
               round(count(*) / sqrt(a.size * b.size), 6) AS search_score
        FROM held a JOIN held b USING (entity_name, token)
        WHERE a.record_id <> b.record_id
        GROUP BY entity_name, a.record_id, b.record_id, a.size, b.size
        HAVING search_score >= 0.75)"""


def _normalize_identifier_sql(column: str) -> str:
    normalized = f"upper(regexp_replace({column}, '[^A-Za-z0-9]', '', 'g'))"
    return f"CASE WHEN regexp_matches({column}, '[1-9]') THEN {normalized} END"


RECORD_TEXTS = f"""
WITH {_build_records_cte(DIRECTORY_ENTITIES)}
SELECT entity_name, record_id, text AS combined_data FROM records
"""

IDENTICAL_TEXT_GROUPS = f"""
WITH {_build_records_cte(DIRECTORY_ENTITIES)}
SELECT entity_name, record_id, min(record_id) OVER same AS group_id,
       count(*) OVER same AS group_size, count(DISTINCT provider_id) OVER same AS provider_count
FROM records
WHERE text <> ''
WINDOW same AS (PARTITION BY entity_name, text)
QUALIFY group_size > 1
"""

ORPHANED_CHILDREN = f"""
WITH {_build_records_cte(CHILD_ENTITIES)}
SELECT entity_name, record_id, provider_id,
       if(provider_id IS NULL, 'null_reference', 'unknown_provider') AS problem
FROM records ANTI JOIN provider USING (provider_id)
"""

SHARED_REGISTRY_NUMBERS = f"""
SELECT {_normalize_identifier_sql("npi_number")} AS npi, count(*) AS provider_count,
       min(provider_id) AS first_provider_id, count(DISTINCT date_of_birth) AS birth_dates
FROM provider
GROUP BY npi
HAVING npi IS NOT NULL AND provider_count > 1
"""

CURRENT_PROVIDERS = """
WITH latest AS (
    SELECT * FROM provider_changes
    QUALIFY row_number() OVER (
        PARTITION BY provider_id ORDER BY committed_at DESC, change_id DESC) = 1)
SELECT * FROM provider ANTI JOIN latest USING (provider_id)
UNION ALL
SELECT * EXCLUDE (change_id, committed_at, published_at, change_type)
FROM latest
WHERE change_type <> 'delete'
"""

DAILY_CHANGE_ACTIVITY = """
SELECT make_timestamp(epoch_us(committed_at))::DATE AS commit_date, change_type,
       count(*) AS change_count, count(DISTINCT provider_id) AS provider_count,
       count(*) FILTER (epoch_us(published_at) - epoch_us(committed_at) > 86400e6) AS late_changes
FROM (SELECT DISTINCT * FROM provider_changes)
GROUP BY commit_date, change_type
"""

REPEATED_PAYLOADS = """
SELECT first(arrival_id ORDER BY received_at, arrival_id) AS first_arrival_id, entity_name,
       last(arrival_id ORDER BY received_at, arrival_id) AS last_arrival_id,
       count(*) AS submissions, count(DISTINCT source_name) AS source_count
FROM landing_rows
WHERE entity_name IS NOT NULL AND payload IS NOT NULL
GROUP BY entity_name, payload
HAVING submissions > 1
"""

SIMILAR_PROVIDER_PAIRS = f"""
WITH {_build_scores_cte([PROVIDER])},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY search_score DESC, other_id) AS n
    FROM scores
    WHERE search_score >= 0.85)
SELECT least(record_id, other_id) AS low_id, greatest(record_id, other_id) AS high_id,
       search_score, (count(*) FILTER (n <= 3))::INTEGER AS listed_by
FROM ranked
GROUP BY low_id, high_id, search_score
"""

PROVIDER_COUNTS_BY_THRESHOLD = f"""
WITH {_build_scores_cte([PROVIDER])},
thresholds AS (SELECT unnest({list(REPORT_THRESHOLDS)})::DOUBLE AS threshold),
counts AS (
    SELECT threshold, count(*) FILTER (other_id < record_id) AS pair_count,
           count(DISTINCT record_id) AS duplicate_count,
           count(DISTINCT record_id) FILTER (other_id < record_id) AS removable_count,
           (SELECT count(*) FROM provider) AS total_record_count
    FROM thresholds LEFT JOIN scores ON search_score >= threshold
    GROUP BY threshold)
SELECT *, 100 * duplicate_count / nullif(total_record_count, 0) AS percent_duplicates FROM counts
"""

GOLD_ROWS_PER_RECORD = f"""
WITH {_build_scores_cte(DIRECTORY_ENTITIES)},
lists AS (
    SELECT *, count(*) FILTER (len(tokens) > 0) OVER (PARTITION BY entity_name) - 1 AS others
    FROM sets),
tallies AS (
    SELECT entity_name, record_id, provider_id, if(len(tokens) > 0, least(3, others), 0) AS places,
           count(*) FILTER (search_score >= threshold) AS duplicates
    FROM lists LEFT JOIN scores USING (entity_name, record_id)
    GROUP BY entity_name, record_id, provider_id, places)
SELECT entity_name, record_id, provider_id, if(places = 0, 1, places - duplicates) AS gold_rows
FROM tallies
WHERE gold_rows > 0
"""

LOWEST_DUPLICATES = f"""
WITH {_build_scores_cte(DIRECTORY_ENTITIES)},
removed AS (
    SELECT entity_name, record_id, min(other_id) AS duplicate_of,
           arg_min(search_score, other_id) AS search_score
    FROM scores JOIN records USING (entity_name, record_id)
    WHERE search_score >= threshold AND other_id < record_id
    GROUP BY entity_name, record_id)
SELECT entity_name, record_id, duplicate_of IS NULL AS is_kept, duplicate_of, search_score
FROM records LEFT JOIN removed USING (entity_name, record_id)
"""

DUPLICATES_UNDER_ONE_PROVIDER = f"""
WITH {_build_scores_cte(CHILD_ENTITIES)}
SELECT own.entity_name, own.provider_id, own.record_id AS original_id,
       row_number() OVER best::INTEGER AS candidate_rank,
       other_id AS potential_duplicate_id, search_score
FROM scores
JOIN records own USING (entity_name, record_id)
JOIN records other ON other.entity_name = own.entity_name AND other.record_id = other_id
WHERE own.provider_id = other.provider_id AND search_score >= own.threshold
WINDOW best AS (PARTITION BY own.entity_name, own.record_id ORDER BY search_score DESC, other_id)
QUALIFY candidate_rank <= 3
"""
