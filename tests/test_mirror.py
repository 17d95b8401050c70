"""Tests for database mirror/import round trips and for SQL views under English and Korean table names."""

import pytest

from recallkit.functions.times import fixed_clock
from recallkit.plans.load import run_load
from recallkit.plans.mirror import (
    MIRROR_PROCESS,
    import_table,
    mirror_table,
    mirror_zones,
)
from recallkit.schemas import (
    ANALYSIS,
    DATASET,
    FAILURE,
    HISTORY,
    KOREAN_LABELS,
    KOREAN_TABLE_NAMES,
    PRODUCT,
    SUCCESS,
)
from recallkit.sources.jdbc import get_session_database
from recallkit.storage.views import register_views
from tests.support.folders import REFERENCE_TIME
from tests.support.golden import stage_golden
from tests.support.results import assert_same_rows


@pytest.fixture
def database(spark):
    return get_session_database(spark)


@pytest.fixture
def loaded(zones):
    run_load(zones, stage_golden, fixed_clock(REFERENCE_TIME))
    return zones


def test_round_trip_preserves_tables_and_id_sequences(loaded, database, zone):
    with zone.change() as change:
        for table in KOREAN_TABLE_NAMES:
            mirror_table(loaded.analysis, database, table, korean=True)
            import_table(database, change, table, korean=True)
    assert database.read_table("위해상품_위험도_분석").columns == list(
        KOREAN_LABELS.values()
    )
    for table in KOREAN_TABLE_NAMES:
        assert zone.read(table).dtypes == loaded.analysis.read(table).dtypes
        assert_same_rows(zone.read(table), loaded.analysis.read(table))

    run_load(loaded._replace(analysis=zone), stage_golden)
    assert_same_rows(zone.read(DATASET).select("id"), [(n,) for n in range(1, 11)])
    assert_same_rows(zone.read(HISTORY).select("id"), [(1,), (2,)])


def test_mirror_appends_incrementally_and_replaces_table_after_deletes(
    loaded, database, monkeypatch
):
    mirror_table(loaded.analysis, database, DATASET)
    run_load(loaded, stage_golden)
    with monkeypatch.context() as patch:
        patch.setattr(database, "replace", None)
        for _ in range(2):
            mirror_table(loaded.analysis, database, DATASET)
    assert database.key_span(DATASET, "id") == (10, 1, 10)

    with loaded.analysis.change() as change:
        change.replace(DATASET, change.read(DATASET).filter("id <> 4"))
    mirror_table(loaded.analysis, database, DATASET)
    assert_same_rows(
        database.read_ranges(DATASET, "id").select("id"),
        loaded.analysis.read(DATASET).select("id"),
    )


def test_mirror_zones_writes_to_separate_databases_and_records_run_history(
    spark, loaded, database, monkeypatch
):
    raw_db = get_session_database(spark)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(raw_db, "replace", None)
        mirror_zones(loaded, raw_db, database)
    mirror_zones(loaded, raw_db, database)
    assert raw_db.has(PRODUCT) and not raw_db.has(ANALYSIS)
    assert_same_rows(database.read_table(ANALYSIS), loaded.analysis.read(ANALYSIS))
    history_df = (
        database.read_table(HISTORY)
        .filter("id > 1")
        .select("id", "process_name", "status")
    )
    assert_same_rows(
        history_df, [(2, MIRROR_PROCESS, FAILURE), (3, MIRROR_PROCESS, SUCCESS)]
    )


def test_views_are_queryable_by_english_and_korean_names(spark, loaded):
    register_views(loaded.analysis)
    expected = [("식품", 9, 9), ("완구", 2, 1), ("전기", 1, 1)]
    korean_query = "SELECT `제품유형`, COUNT(*), SUM(`위해상품여부`) FROM `위해상품_위험도_분석` GROUP BY 1"
    english_query = (
        f"SELECT product_type, COUNT(*), SUM(is_hazardous) FROM {ANALYSIS} GROUP BY 1"
    )
    for query in (korean_query, english_query):
        assert_same_rows(spark.sql(query), expected)
