"""Helpers for comparing results."""

import io
import math
import re
from contextlib import redirect_stdout
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb


def spy(monkeypatch, module, name):
    """Patch a module's function to record its return values, and return the list they are appended to."""
    original_fn, results = getattr(module, name), []

    def wrapper(*args, **kwargs):
        results.append(original_fn(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(module, name, wrapper)
    return results


def measure_shuffle(df):
    """Execute `df` and return the total `rows` and uncompressed `bytes` across its shuffle stages."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    stage_pattern = r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w)\w*, rowCount=([\d.E+]+)"
    stages = re.findall(stage_pattern, plan.getvalue())
    assert stages
    total_bytes = sum(
        float(size) * 1024 ** "BKMG".index(unit) for size, unit, _ in stages
    )
    return SimpleNamespace(
        rows=sum(float(rows) for *_, rows in stages), bytes=total_bytes
    )


@cache
def duck(folder):
    """Return a cached DuckDB connection with a view for each Parquet table in `folder`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def tuples(df, *columns):
    """Collect the rows of `df` as sorted tuples, with nulls first."""
    table = df.select(*columns or ["*"]).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_nulls_first,
    )


def values(df, column):
    """Collect one column as a sorted list, with nulls first."""
    return [value for (value,) in tuples(df, column)]


def collect_as_map(df, key_col, value_col):
    """Collect `df` as a dict mapping `key_col` to `value_col`."""
    return dict(tuples(df, key_col, value_col))


def assert_matches_sql(df, sql, folder):
    """Assert that `df` has the same columns and rows as the DuckDB result of `sql`, and return the row count."""
    return assert_table_matches_sql(df.toArrow(), sql, folder)


def assert_table_matches_sql(actual, sql, folder):
    """Assert that an Arrow table matches the DuckDB result of `sql`, and return the row count."""
    expected = duck(folder).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            _values_match(name, row[name], expected_row[name]) for name in row
        ), f"\n{row}\n{expected_row}"
    return actual.num_rows


def _sorted_rows(table):
    sort_columns = [field.name for field in table.schema if field.type != "double"]
    return sorted(
        table.to_pylist(),
        key=lambda row: _nulls_first(row[name] for name in sort_columns),
    )


def _nulls_first(row):
    return [(value is not None, value) for value in row]


def _values_match(column, actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        # A standard deviation exactly halfway between two cents may round either way.
        return math.isclose(
            actual,
            expected,
            rel_tol=1e-9,
            abs_tol=0.0100001 if column.startswith("stddev") else 1e-12,
        )
    return type(actual) is type(expected) and actual == expected
