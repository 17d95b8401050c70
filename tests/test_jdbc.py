"""Tests for JDBC reads and writes, using an embedded in-process database."""

from contextlib import nullcontext
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from recallkit.session import create_local_dataframe
from recallkit.sources import jdbc
from recallkit.sources.tables import read_table
from tests.support.folders import create_text_df
from tests.support.results import assert_same_rows, rows


@pytest.fixture(scope="module")
def database(spark):
    return jdbc.get_session_database(spark)


def list_staging_tables(database) -> list[tuple]:
    return rows(
        database.read_query(
            "SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLENAME LIKE 'staging%'"
        )
    )


def test_replace_overwrites_schema_and_supports_special_column_names(spark, database):
    database.replace("상품 표", create_text_df(spark, "old"))
    schema = "`담당 부서` string, `select` double, `x.1` boolean"
    new_df = create_local_dataframe(
        spark, [("", 1.5, True), (None, None, None)], schema
    )
    database.replace("상품 표", new_df)
    assert database.read_table("상품 표").dtypes == new_df.dtypes
    assert_same_rows(database.read_table("상품 표"), new_df)
    assert database.has("상품 표") and not database.has("상품_표")


def test_append_matches_columns_by_name_and_is_atomic(spark, database):
    database.replace(
        "pairs", create_local_dataframe(spark, [(1, "a")], "n int, text string")
    )
    database.append(
        "pairs", create_local_dataframe(spark, [("b", 2)], "text string, n int")
    )
    with pytest.raises(Py4JJavaError):
        database.append(
            "pairs", create_local_dataframe(spark, [(3,), (2**40,)], "n bigint")
        )
    assert_same_rows(database.read_table("pairs"), [(1, "a"), (2, "b")])
    assert rows(database.read_table("pairs").filter("text = 'b'")) == [(2, "b")]
    assert list_staging_tables(database) == []


@pytest.mark.parametrize(
    ("connections", "split_by"), [(1, None), (5, None), (3, '"doc_cycl"')]
)
def test_partitioned_read_returns_each_row_exactly_once(
    spark, database, awkward_dir, connections, split_by
):
    inspections_df = read_table(spark, awkward_dir, "recall_inspection")
    database.replace("tests", inspections_df)
    result_df = jdbc.Database(spark, database.url, connections=connections).read_query(
        'SELECT * FROM "tests"', split_by
    )
    assert_same_rows(result_df, inspections_df)
    assert result_df.select(spark_partition_id()).distinct().count() == connections


def test_replace_aborts_on_staged_row_count_mismatch(spark, database, monkeypatch):
    database.replace("guarded", create_text_df(spark, "old"))
    monkeypatch.setattr(database, "_count", lambda name: 2)
    with pytest.raises(jdbc.IncompleteLoadError):
        database.replace("guarded", create_text_df(spark, "new"))
    assert (
        rows(database.read_table("guarded")) == [("old",)]
        and list_staging_tables(database) == []
    )


def test_read_is_range_partitioned_on_indexed_integer_column(
    spark, database, monkeypatch
):
    source_df = create_local_dataframe(
        spark, [(n or None, str(n)) for n in range(100)], "n int, text string"
    )
    database.replace("keyed", source_df)
    with database._connection() as connection:
        database._execute(connection, 'CREATE INDEX by_n ON "keyed" ("n")')
    monkeypatch.setattr(database, "_row_hash", None)
    result_df = database.read_table("keyed")
    assert_same_rows(result_df, source_df)
    bounds = sorted(
        rows(result_df.groupBy(spark_partition_id()).agg(F.min("n"), F.max("n")))
    )
    assert len(bounds) == jdbc.MAX_CONNECTIONS and all(
        a[2] < b[1] for a, b in zip(bounds, bounds[1:])
    )


def test_mysql_swaps_tables_in_one_statement_and_uses_cursor_fetch(spark, monkeypatch):
    mysql = jdbc.Database(spark, "jdbc:mysql://database.invalid/recalls")
    connection = Mock()
    connection.getMetaData().getDatabaseProductName.return_value = "MySQL"
    connection.getMetaData().getIdentifierQuoteString.return_value = "`"
    monkeypatch.setattr(mysql, "_connect", lambda: connection)
    monkeypatch.setattr(mysql, "_exists", lambda *_: True)
    monkeypatch.setattr(mysql, "_staged", lambda _: nullcontext("new"))
    mysql.replace("t", create_text_df(spark))
    statements = [
        call.args[0]
        for call in connection.createStatement().executeUpdate.call_args_list
    ]
    assert statements == [
        "RENAME TABLE `t` TO `new_replaced`, `new` TO `t`",
        "DROP TABLE `new_replaced`",
    ]
    assert {
        "useCursorFetch": "true",
        "connectTimeout": "30000",
    }.items() <= mysql._options.items()


def test_role_specific_settings_override_shared_settings():
    # These URLs and credentials are dummy values.
    config = {
        "url": "jdbc:a:",
        "user": "both",
        "raw.url": "jdbc:b:",
        "raw.password": "",
        "password": "general",
    }
    session = SimpleNamespace(
        conf={f"{jdbc.SETTINGS_PREFIX}.{name}": value for name, value in config.items()}
    )
    raw_db, analysis_db = (
        jdbc.get_configured_database(session, role) for role in ("raw", "analysis")
    )
    assert (raw_db.url, raw_db._properties) == (
        "jdbc:b:",
        {"user": "both", "password": ""},
    )
    assert (analysis_db.url, analysis_db._properties) == (
        "jdbc:a:",
        {"user": "both", "password": "general"},
    )


def test_connect_makes_three_attempts_with_two_second_retry_delay(
    spark, database, monkeypatch
):
    retry_delays = []
    monkeypatch.setattr(jdbc, "sleep", retry_delays.append)
    with pytest.raises(Py4JJavaError, match="not found"):
        jdbc.Database(spark, "jdbc:derby:memory:absent").read_table("any")
    assert retry_delays == [2, 2]
