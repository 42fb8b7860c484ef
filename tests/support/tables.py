"""Helpers for building small test tables and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boardpress.sources.warehouse import SCHEMAS


def _to_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples. Tuples may omit trailing columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, rows, schema):
    """Create a DataFrame, where ``schema`` is a DDL string or the name of a warehouse table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_files_df(spark, files):
    """Create an ``extract_files`` DataFrame from a mapping of path to text or bytes."""
    rows = [
        (path, content.encode() if isinstance(content, str) else content)
        for path, content in files.items()
    ]
    return create_df(spark, rows, "extract_files")


def write_warehouse(folder, **tables):
    """Write every warehouse table as Parquet and return the folder. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def query(tables_dir, sql):
    """Run DuckDB SQL against the warehouse tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _collect_as_arrow(table):
    return table if isinstance(table, pa.Table) else table.toArrow()


def collect_tuples(table):
    """Return the rows of a DataFrame or Arrow table as a list of tuples."""
    return list(
        zip(*(column.to_pylist() for column in _collect_as_arrow(table).columns))
    )


def assert_same_rows(actual, expected):
    """Assert that a DataFrame or Arrow table has the expected rows in any order, with a small float tolerance."""
    actual = _collect_as_arrow(actual)
    is_float = [pa.types.is_floating(data_type) for data_type in actual.schema.types]
    actual, expected = collect_tuples(actual), [tuple(row) for row in expected]

    def mask_floats(row):
        """Replace each float column's value with an is-null flag so rows can be compared exactly."""
        return tuple(
            value is None if masked else value
            for value, masked in zip(row, is_float, strict=True)
        )

    def extract_floats(rows):
        return {
            (mask_floats(row), i): row[i] or 0.0
            for row in rows
            for i in range(len(row))
            if is_float[i]
        }

    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected!r:.900}\nabsent: {missing!r:.900}"
    assert extract_floats(actual) == pytest.approx(
        extract_floats(expected), rel=1e-9, abs=1e-9
    )


def read_folder_contents(folder):
    """Read a local folder recursively into a mapping of relative path to bytes."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}
