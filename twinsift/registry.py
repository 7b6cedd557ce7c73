"""Registry of the tables to deduplicate, with their comparison columns and thresholds."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from twinsift.sources.schemas import ENTITY_SCHEMAS, column_types

PARENT_KEY = "provider_id"

# Results per search. One result is the query record itself, which leaves three candidates.
NUM_RESULTS = 4
NUM_NEIGHBORS = NUM_RESULTS - 1

# Minimum similarity score for a provider pair to qualify for manual review.
SIMILARITY_THRESHOLD = 0.85

# Thresholds compared in reports, strictest first.
REPORT_THRESHOLDS = (
    0.99,
    0.98,
    0.97,
    0.96,
    0.95,
    0.94,
    0.93,
    0.92,
    0.91,
    0.90,
    0.85,
    0.80,
    0.75,
)


@dataclass(frozen=True)
class Entity:
    """Deduplication settings for one table.

    ``key`` names a unique, non-null column; non-integer keys are compared as strings. The key and
    the ``excluded`` columns are ignored when comparing records. Records scoring at least
    ``threshold`` are duplicates. ``schema`` (DDL) is only required to create and load the table.
    ``exclude_by_substring`` also excludes any column whose name is a substring of an excluded name,
    for compatibility with older deployments. If keys may be null or duplicated, ``first_by`` names
    the ordering column used to select one row per key.
    """

    name: str
    key: str
    excluded: Sequence[str] = ()
    threshold: float | None = None
    schema: str | None = None
    exclude_by_substring: bool = False
    first_by: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.name or "", re.ASCII):
            raise ValueError(
                f"A table name holds letters, digits and underscores: {self.name!r}"
            )
        if not self.key:
            raise ValueError(f"{self.name} needs a key column.")
        if isinstance(self.excluded, str):
            raise ValueError(
                f"The excluded columns of {self.name} must be a list of names."
            )
        object.__setattr__(self, "excluded", tuple(self.excluded))
        if self.threshold is not None:
            validate_threshold(self.name, self.threshold)

    @property
    def column_types(self) -> dict[str, str]:
        """Declared column names and SQL types, in table order."""
        if self.schema is None:
            raise ValueError(f"{self.name} has no declared schema.")
        return column_types(self.schema)

    def compared(self, columns: Iterable[str]) -> list[str]:
        """Return the subset of ``columns`` used to compare records."""
        ignored_columns = (self.key, *self.excluded)
        if self.exclude_by_substring:
            return [
                name
                for name in columns
                if not any(name in ignored for ignored in ignored_columns)
            ]
        return [name for name in columns if name not in ignored_columns]


def validate_threshold(name: str, threshold: float) -> None:
    """Reject thresholds outside (0, 1], which would match either every pair or none."""
    if not 0 < threshold <= 1:
        raise ValueError(f"The threshold of {name} must be above 0 and at most 1.")


def _build_entity(name: str, threshold: float) -> Entity:
    schema = ENTITY_SCHEMAS[name]
    return Entity(
        name, next(iter(column_types(schema))), (PARENT_KEY,), threshold, schema
    )


# Provider directory entities and their default duplicate thresholds.
PROVIDER = _build_entity("provider", 0.95)
SPECIALITY = _build_entity("speciality", 0.90)
LICENSE = _build_entity("license_and_credential", 0.85)
AFFILIATION = _build_entity("affiliations", 0.92)
ADDRESS = _build_entity("address_and_location", 0.88)
CONTACT = _build_entity("contact_information", 0.91)
NETWORK = _build_entity("network_participation", 0.93)
EMPLOYMENT = _build_entity("employment_and_contracts", 0.87)
EDUCATION = _build_entity("education_and_training", 0.89)
METRIC = _build_entity("quality_metrics", 0.94)
IDENTIFIER = _build_entity("identifiers", 0.96)
DIGITAL_PRESENCE = _build_entity("digital_presence", 0.97)

CHILD_ENTITIES = (SPECIALITY, LICENSE, ADDRESS, CONTACT, NETWORK, METRIC, IDENTIFIER)
DIRECTORY_ENTITIES = (PROVIDER, *CHILD_ENTITIES)
ALL_DIRECTORY_ENTITIES = (
    *DIRECTORY_ENTITIES,
    AFFILIATION,
    EMPLOYMENT,
    EDUCATION,
    DIGITAL_PRESENCE,
)


def validate_registry(entities: Sequence[Entity]) -> None:
    """Raise ``ValueError`` if the registry is empty or contains duplicate table names."""
    names = [entity.name.lower() for entity in entities]
    if not names or len(set(names)) < len(names):
        raise ValueError(
            "The registry must name at least one table, and each only once."
        )


def lookup_by_entity(values_by_entity: dict[str, float]) -> Column:
    """Build a CASE expression that maps each row's ``entity_name`` to its value."""
    cases = " ".join(
        f"WHEN '{name}' THEN {float(value)!r}D"
        for name, value in values_by_entity.items()
    )
    return expr(f"CASE entity_name {cases} END")


def lookup_entity_threshold(entities: Iterable[Entity]) -> Column:
    """Build an expression that maps each row's ``entity_name`` to its duplicate threshold."""
    return lookup_by_entity({entity.name: entity.threshold for entity in entities})
