"""Compare results regardless of row order."""

import numpy as np
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _row_sort_key(row: dict) -> list:
    key_values = (
        value
        for value in row.values()
        if not isinstance(value, (float, list, np.ndarray))
    )
    return [str(value) for value in key_values if value is not None]


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order, with a float tolerance of 1e-9."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for column, value in expected_row.items():
            context = f"{column} of {_row_sort_key(expected_row)}"
            if isinstance(value, (float, list, np.ndarray)):
                assert actual_row[column] is not None, f"{context} is null"
                arrays = np.array(actual_row[column], float), np.array(value, float)
                np.testing.assert_allclose(
                    *arrays, rtol=1e-9, atol=1e-9, strict=True, err_msg=context
                )
            else:
                assert (
                    actual_row[column] == value
                ), f"{context}: {actual_row[column]} != {value}"
