"""Order-independent table assertions, with a tolerance for floating-point values only."""

import math
from collections import Counter


def collect_tuples(df):
    """Collect a DataFrame's rows as plain tuples."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected, tolerance=1e-9):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} differs from {expected_row}"


def assert_stratified(labels, is_test, test_size):
    """Assert that the test set size is exact and each class is within one row of its proportional count."""
    n_test = math.ceil(round(len(labels) * test_size, 9))
    assert sum(is_test) == n_test
    test_counts = Counter(label for label, in_test in zip(labels, is_test) if in_test)
    for label, class_size in Counter(labels).items():
        assert abs(test_counts[label] - n_test * class_size / len(labels)) <= 1


def _is_close(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance)
    return actual == expected


def _sort_key(row):
    """Build a sort key that compares non-float values first, so floating-point error does not reorder rows."""
    flattened = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    non_floats = [repr(value) for value in flattened if not isinstance(value, float)]
    return non_floats, [
        round(value, 5) for value in flattened if isinstance(value, float)
    ]
