"""Helpers for building small test tables and comparing results regardless of row order."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetdeed.plans.sql import build_statement
from fleetdeed.schemas import TABLE_SCHEMAS

Rows = Iterable[Mapping]


def make_timestamp(**offset: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(**offset)


def arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named input schema, filling omitted columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def write_data_folder(folder: Path, **tables: Rows) -> str:
    """Write every input table as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def sql_rows(data_dir: str, query: str) -> list[dict]:
    return connect_duckdb(data_dir).sql(query).to_arrow_table().to_pylist()


def reference_sql_rows(data_dir: str, name: str) -> list[dict]:
    """Run one of the library's SQL statements in DuckDB and return its rows."""
    return sql_rows(data_dir, build_statement(name))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [
        tuple(row.values())
        for row in collect_rows(df.select(*columns).orderBy(*columns))
    ]


def project_rows(rows: Rows, columns: Iterable[str]) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def assert_same_rows(actual: DataFrame | Rows, expected: Rows) -> None:
    """Assert that the rows match in any order, with the same column order and duplicate counts."""
    if isinstance(actual, DataFrame):
        actual = collect_rows(actual)
    actual_counts = Counter(map(_normalize_value, actual))
    expected_counts = Counter(map(_normalize_value, expected))
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {sorted(unexpected, key=repr)[:2]}\n"
        f"{missing.total()} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )


def _normalize_value(value):
    if isinstance(value, Mapping):
        return tuple((name, _normalize_value(item)) for name, item in value.items())
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return f"{value:.10g}" if isinstance(value, float) else value
