"""Compare rows, ignoring row order and small floating-point differences."""

import math
from collections import Counter

from tests.support.expected import EXPECTED_RESULTS
from tests.support.tolerances import TOLERANCE_CHECKS

JOB_NAMES = sorted(EXPECTED_RESULTS | TOLERANCE_CHECKS)


def comparable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(comparable, value))
    if isinstance(value, float) and math.isfinite(value):
        return round(float(value) + math.pi * 1e-10, 8)
    return value


def assert_same_rows(actual, expected):
    actual = Counter(map(comparable, actual))
    expected = Counter(map(comparable, expected))
    missing = list(expected - actual)
    unexpected = list(actual - expected)
    assert (
        not missing and not unexpected
    ), f"{len(missing)} missing, such as {missing[:3]}; {len(unexpected)} surplus: {unexpected[:3]}"


def assert_job_result(job_name, dataset, rows):
    """Check a job's collected rows against the reference ``dataset`` for its input folder."""
    if job_name in EXPECTED_RESULTS:
        assert_same_rows(rows, EXPECTED_RESULTS[job_name](dataset))
    else:
        TOLERANCE_CHECKS[job_name](dataset, rows)
