"""End-to-end CLI tests, from local workbooks to exports."""

import os
import re

import pytest

from recallkit import cli
from recallkit.jobs import jobs
from recallkit.reports.dashboard import PREVIEW_PANEL, STATUS_PANEL
from recallkit.schemas import (
    ANALYSIS,
    DATASET,
    FAILURE,
    HISTORY,
    HISTORY_SCHEMA,
    MANIFEST_SCHEMA,
    SUCCESS,
)
from recallkit.session import create_local_dataframe
from recallkit.sources.jdbc import URL_SETTING, get_session_database
from recallkit.streaming.deliveries import WORKBOOKS
from tests.support.folders import REFERENCE_TIME, write_parquet
from tests.support.golden import golden_delivery
from tests.support.results import assert_same_rows, run_duckdb_query


@pytest.fixture
def database(spark):
    embedded_db = get_session_database(spark)
    spark.conf.set(URL_SETTING, embedded_db.url)
    yield embedded_db
    spark.conf.unset(URL_SETTING)


@pytest.fixture
def listed(tmp_path) -> list[tuple]:
    """Write the golden delivery's workbooks to disk and return their manifest rows."""
    manifest = []
    for (_, snapshot_id, table), (_, _, content) in zip(*golden_delivery()):
        (tmp_path / f"{table}.xlsx").write_bytes(content)
        manifest.append((str(tmp_path / f"{table}.xlsx"), snapshot_id, table))
    return manifest


def test_workbooks_can_be_loaded_without_a_manifest_and_queried(
    spark, zones, listed, tmp_path
):
    workbook_args = [
        arg for uri, _, table in listed for arg in ("--workbook", table, uri)
    ]
    for dataset_args in ([], ["--dataset", "merge"]):
        cli.main(
            [
                "refresh",
                *workbook_args,
                *dataset_args,
                "--raw",
                zones.raw.root,
                "--analysis",
                zones.analysis.root,
            ]
        )
    query = "SELECT COUNT(*) AS examples FROM `위해상품_데이터셋`"
    output = str(tmp_path / "out")
    cli.main(["sql", query, "--zone", zones.analysis.root, "--output", output])
    assert_same_rows(spark.read.parquet(output), [(5,)])


def test_ingest_processes_each_workbook_once(zone, listed, tmp_path):
    args = ["ingest", "--workbooks", str(tmp_path), "--zone", zone.root, "--once"]
    cli.main(args)
    # Synthetic late-arriving file: an HTML error page saved as .xlsx, with an old modification time.
    (tmp_path / "late.xlsx").write_bytes(b"<html/>")
    os.utime(
        tmp_path / "late.xlsx", (REFERENCE_TIME.timestamp(), REFERENCE_TIME.timestamp())
    )
    cli.main(args)
    expected_outcomes = [
        ("loaded", 10),
        ("loaded", 8),
        ("loaded", 5),
        ("unreadable", None),
    ]
    assert_same_rows(
        zone.read(WORKBOOKS).select("outcome", "row_count"), expected_outcomes
    )


def test_watch_in_replace_mode_overwrites_dataset(zones, listed, tmp_path):
    inbox = tmp_path / "inbox"
    zone_args = ["--raw", zones.raw.root, "--analysis", zones.analysis.root]
    write_parquet(
        inbox / "1.parquet",
        [(uri, n, table) for uri, _, table in listed for n in (1, 2)],
        MANIFEST_SCHEMA,
    )
    cli.main(
        ["watch", "--inbox", str(inbox), "--once", "--dataset", "replace", *zone_args]
    )
    assert_same_rows(
        zones.analysis.read(DATASET).select("id"), [(n,) for n in range(6, 11)]
    )


def test_dashboard_shows_only_committed_runs_and_skips_refresh_when_unchanged(
    spark, zone
):
    def create_history_df(run_id: int, status: str):
        return create_local_dataframe(
            spark, [(run_id, "job", status, None, REFERENCE_TIME)], HISTORY_SCHEMA
        )

    args = ["dashboard", "--once", "--analysis", zone.root]
    zone.replace(HISTORY, create_history_df(1, FAILURE))
    with zone.change() as change:
        change.append(HISTORY, create_history_df(2, SUCCESS))
        cli.main(args)
        assert_same_rows(zone.read(STATUS_PANEL).select("id"), [(1,)])
    cli.main(args)
    assert_same_rows(zone.read(STATUS_PANEL).select("id"), [(2,), (1,)])
    panel_before = zone.table(STATUS_PANEL)
    cli.main(args)
    assert zone.table(STATUS_PANEL) == panel_before


def test_commands_run_end_to_end_on_shared_zones(
    spark, zones, zone, database, listed, tmp_path, capsys
):
    inbox = tmp_path / "inbox"
    write_parquet(inbox / "1.parquet", listed, MANIFEST_SCHEMA)
    analysis_args = ["--analysis", zones.analysis.root]
    zone_args = ["--raw", zones.raw.root, *analysis_args]

    cli.main(["refresh", "--manifest", str(inbox), *zone_args])
    cli.main(["watch", "--inbox", str(inbox), "--once", *zone_args])
    cli.main(["validate", *zone_args])
    cli.main(["dashboard", "--once", *analysis_args])
    assert "duplicate_key" in capsys.readouterr().out
    assert [
        zones.analysis.read(name).count()
        for name in (DATASET, STATUS_PANEL, PREVIEW_PANEL)
    ] == [10, 5, 12]
    cli.main(["dashboard", "--once", "--panels", zone.root, *analysis_args])
    assert [zone.read(name).count() for name in (STATUS_PANEL, PREVIEW_PANEL)] == [
        5,
        12,
    ]

    for compression in ("none", "gzip"):
        cli.main(["export", "--compression", compression, *analysis_args])
        assert (
            spark.read.json(capsys.readouterr().out.strip())
            .filter("`위험도등급` = '위험'")
            .count()
            == 7
        )
    cli.main(["unused", "--zone", zones.raw.root])
    assert len(capsys.readouterr().out.split()) == 3
    cli.main(["mirror", "--zone", zones.analysis.root, ANALYSIS])
    assert_same_rows(database.read_table(ANALYSIS), zones.analysis.read(ANALYSIS))
    cli.main(["import", "--zone", zones.raw.root, ANALYSIS])
    assert_same_rows(zones.raw.read(ANALYSIS), zones.analysis.read(ANALYSIS))


def test_any_listed_job_can_be_run(spark, awkward_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "recall_code_audit" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "recall_code_audit",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        run_duckdb_query("recall_code_audit", awkward_dir),
    )


def test_workbooks_can_be_loaded_directly_into_a_database(database, listed):
    cli.main(
        [
            "refresh-databases",
            *(arg for uri, _, table in listed for arg in ("--workbook", table, uri)),
        ]
    )
    assert database.key_span(DATASET, "id") == (5, 1, 5)
    assert database.key_span(HISTORY, "id") == (2, 1, 2)
