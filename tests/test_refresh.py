"""End-to-end tests for loading, validation and run history, from workbooks to findings."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recallkit.functions.times import fixed_clock
from recallkit.plans import load, queries
from recallkit.plans.refresh import load_delivery, refresh
from recallkit.plans.validation import (
    prune_findings,
    repair_derived_tables,
    run_validation,
)
from recallkit.schemas import (
    ANALYSIS,
    DATASET,
    DATASET_SCHEMA,
    FAILURE,
    FINDINGS,
    FINDINGS_SCHEMA,
    HISTORY,
    LOAD_PROCESS,
    RAW_SCHEMAS,
    SUCCESS,
    VALIDATION_PROCESS,
)
from recallkit.session import create_local_dataframe
from recallkit.sources.fetch import DeliveryError, get_snapshot_listing
from recallkit.storage.scratch import SHARED_FOLDER_SETTING
from recallkit.storage.zone import Zone
from tests.support import golden
from tests.support.folders import REFERENCE_TIME, company, inspection, product
from tests.support.golden import (
    golden_delivery,
    get_run_statuses,
    make_manifest_and_fetcher,
    stage_golden,
)
from tests.support.results import assert_same_rows, rows
from tests.support.xlsx_files import workbook

SUCCESSFUL_REFRESH_STATUSES = [(LOAD_PROCESS, SUCCESS), (VALIDATION_PROCESS, SUCCESS)]


def store_findings(zone, *ages: timedelta):
    findings = [
        (1, REFERENCE_TIME - age, "row_count", "product", None, "rows", 1, "info")
        for age in ages
    ]
    zone.replace(
        FINDINGS, create_local_dataframe(zone.spark, findings, FINDINGS_SCHEMA)
    )
    return findings


@pytest.mark.parametrize(
    ("tables", "answer", "message"),
    [
        (3, None, "company.xlsx: missing"),
        (3, (503, None), "HTTP status 503"),
        (3, (200, b"<html/>"), "BadZipFile"),
        (
            3,
            (200, workbook(["doc_no", "doc_cycl"])),
            "lacks the columns bzenty_type_nm",
        ),
        (2, None, "no company table"),
        (0, None, "no product table"),
    ],
    ids=[
        "absent file",
        "refused file",
        "unreadable file",
        "absent column",
        "absent table",
        "empty manifest",
    ],
)
def test_invalid_delivery_raises_records_failure_and_loads_no_data(
    spark, zones, tables, answer, message
):
    manifest_rows, files = golden_delivery()
    manifest, fetch = make_manifest_and_fetcher(
        spark,
        manifest_rows[:tables],
        files[:2] + ([(files[2][0], *answer)] if answer else []),
    )
    recent_finding, _ = store_findings(zones.analysis, timedelta(1), timedelta(40))
    with pytest.raises(DeliveryError, match=message) as exc_info:
        refresh(manifest, zones, fetch, fixed_clock(REFERENCE_TIME))
    assert rows(zones.analysis.read(HISTORY)) == [
        (1, LOAD_PROCESS, FAILURE, str(exc_info.value), REFERENCE_TIME)
    ]
    assert (zones.raw.table_names(), zones.analysis.table_names()) == (
        [],
        [FINDINGS, HISTORY],
    )
    assert rows(zones.analysis.read(FINDINGS)) == [recent_finding]


def test_extra_columns_are_preserved_and_do_not_affect_load(spark, zones):
    manifest_rows, files = golden_delivery()
    extra_columns = ["document", "Cycle", "risk_grade", "test_item", "_cell", "비고.1"]
    tables = zip(
        files,
        RAW_SCHEMAS.values(),
        (golden.PRODUCTS, golden.INSPECTIONS, golden.COMPANIES),
    )
    extended_files = [
        (
            file[0],
            200,
            workbook(
                schema.names + extra_columns, *((*row, *extra_columns) for row in table)
            ),
        )
        for file, schema, table in tables
    ]
    manifest, fetch = make_manifest_and_fetcher(spark, manifest_rows, extended_files)
    assert load_delivery(get_snapshot_listing(manifest), zones, fetch) == 5
    assert (
        zones.analysis.read("company").columns[-len(extra_columns) :] == extra_columns
    )


def test_load_that_fails_after_appending_examples_can_be_retried(zones, monkeypatch):
    load.run_load(zones, stage_golden)
    original_append = load.append_examples

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(load, "append_examples", append_then_fail)
        load.run_load(zones, stage_golden)
    assert zones.analysis.read(DATASET).count() == 5
    load.run_load(zones, stage_golden)
    assert sorted(rows(zones.analysis.read(DATASET).select("id"))) == [
        (n,) for n in range(1, 11)
    ]
    assert [status for _, status in get_run_statuses(zones.analysis)] == [
        SUCCESS,
        FAILURE,
        SUCCESS,
    ]


def test_validation_fails_on_a_missing_raw_table(zones):
    with pytest.raises(LookupError, match="product"):
        run_validation(zones)
    assert get_run_statuses(zones.analysis) == [
        (VALIDATION_PROCESS, FAILURE)
    ] and not zones.analysis.has(FINDINGS)


def test_repair_is_idempotent(zones):
    stage_golden(zones.raw)
    assert repair_derived_tables(zones) == {ANALYSIS: "rebuilt", DATASET: "created"}
    assert zones.analysis.read(DATASET).schema == DATASET_SCHEMA
    assert repair_derived_tables(zones) == {ANALYSIS: "kept", DATASET: "kept"}


def test_findings_expire_when_age_in_whole_days_exceeds_retention(zone):
    findings = store_findings(
        zone, timedelta(30), timedelta(31, microseconds=-1), timedelta(31)
    )
    for _ in range(2):
        prune_findings(zone, REFERENCE_TIME)
        assert_same_rows(zone.read(FINDINGS), findings[:2])
    prune_findings(zone, REFERENCE_TIME, days=29)
    assert rows(zone.read(FINDINGS)) == []


def test_prune_deletes_expired_findings_without_rewriting_other_partitions(
    spark, tmp_path
):
    zone = Zone(spark, str(tmp_path), grace_seconds=0)
    findings = store_findings(
        zone,
        timedelta(0),
        timedelta(20, hours=23),
        timedelta(21),
        timedelta(25),
        timedelta(40),
    )
    prune_findings(zone, REFERENCE_TIME)
    current_day_files = zone.read(
        FINDINGS, [REFERENCE_TIME.date().isoformat()]
    ).inputFiles()
    prune_findings(zone, REFERENCE_TIME, days=20)
    assert_same_rows(
        spark.read.parquet(*map(str, tmp_path.rglob("*.parquet"))), findings[:2]
    )
    assert (
        len(current_day_files) == 1
        and current_day_files[0] in zone.read(FINDINGS).inputFiles()
    )
