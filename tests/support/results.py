"""Collect results as multisets of plain tuples, and run the library's SQL statements in DuckDB."""

from collections import Counter
from datetime import UTC, datetime
from urllib.parse import urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from recallkit.sources.tables import INPUT_SCHEMAS, table_path
from recallkit.statements import load_statement


def run_duckdb_query(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        return pa.table(connection.sql(load_statement(name)))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def to_multiset(result: DataFrame | pa.Table | list[tuple]) -> Counter:
    return Counter(result if isinstance(result, list) else rows(result))


def assert_same_rows(actual, expected) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_compression_codecs(df: DataFrame) -> set[str]:
    footers = [pq.read_metadata(urlsplit(uri).path) for uri in df.inputFiles()]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return value
