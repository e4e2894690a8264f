"""Helpers for comparing results against expected rows, reference SQL and output files."""

import csv
from pathlib import Path

import duckdb
import pytest

from touchtrail.catalogue import get_reference_sql
from touchtrail.sources.tables import SCHEMAS


def assert_same_rows(actual, expected):
    """Assert that the rows match, including duplicates, in any order and within a float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_non_float_sort_key) for rows in (actual, expected)
    )
    assert list(map(_non_float_sort_key, actual)) == list(
        map(_non_float_sort_key, expected)
    )
    assert _float_values(actual) == pytest.approx(
        _float_values(expected), rel=1e-9, abs=1e-10
    )


def assert_matches_sql(result_df, job, data_dir):
    """Assert that ``result_df`` has the columns and rows of the job's reference SQL on ``data_dir``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        expected = conn.sql(get_reference_sql(job))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def list_csv_files(folder):
    return sorted(Path(folder).glob("*.csv"))


def read_csv_rows(path):
    """Read a CSV file's header and rows with a parser independent of Spark."""
    with open(path, newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def read_report_rows(folder):
    """Read the rows of a report, which must consist of exactly one CSV file."""
    (path,) = list_csv_files(folder)
    return read_csv_rows(path)


def file_names(folder):
    """Return the path and modification time of every part file under ``folder``."""
    return {(path, path.stat().st_mtime_ns) for path in Path(folder).rglob("part-*")}


def _non_float_sort_key(row):
    return repr(["fraction" if isinstance(value, float) else value for value in row])


def _float_values(rows):
    return [value for row in rows for value in row if isinstance(value, float)]
