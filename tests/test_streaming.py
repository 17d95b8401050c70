"""Tests that streaming output is independent of micro-batch boundaries, failures and restarts."""

import shutil
from datetime import timedelta
from itertools import count
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from recallkit.operators import sieves
from recallkit.operators.notices import RecallTables
from recallkit.plans.analysis import analysis_rows, store_analysis
from recallkit.reports.dashboard import PREVIEW_PANEL, STATUS_PANEL
from recallkit.schemas import (
    ANALYSIS,
    DATASET,
    FAILURE,
    FILES_SCHEMA,
    HISTORY,
    HISTORY_SCHEMA,
    LOAD_PROCESS,
    MANIFEST_SCHEMA,
    PRODUCT_SCHEMA,
    RAW_SCHEMAS,
    SUCCESS,
    VALIDATION_PROCESS,
)
from recallkit.sources.tables import table_path
from recallkit.streaming import analysis, deliveries, notices, runs
from recallkit.streaming.inputs import read_parquet_stream, read_backfill_stream
from recallkit.streaming.queries import stream_refresh
from recallkit.streaming.runner import LostCheckpointError, start_stream
from tests.support import golden
from tests.support.folders import (
    MANY_DOC_NOS,
    REFERENCE_TIME,
    company,
    build_snapshot,
    inspection,
    product,
    create_recall_tables,
    write_data_folder,
    write_parquet,
)
from tests.support.results import assert_same_rows, rows
from tests.support.xlsx_files import workbook


class StreamSourceFolder:
    """A folder of Parquet files used as a streaming source."""

    def __init__(self, spark, folder: Path, schema):
        folder.mkdir()
        self.stream = read_parquet_stream(spark, str(folder), schema)
        self._folder = folder
        self._schema = schema
        self._numbers = count()

    def deliver(self, *records: tuple) -> None:
        write_parquet(
            self._folder / f"{next(self._numbers)}.parquet", records, self._schema
        )


@pytest.fixture
def inbox(spark, tmp_path):
    counter = count()
    return lambda schema: StreamSourceFolder(
        spark, tmp_path / f"inbox{next(counter)}", schema
    )


def run_and_replay(zone, start_query) -> None:
    """Process available input, then replay the last batch to simulate a crash between sink and checkpoint commits."""
    start_query().awaitTermination()
    commits = Path(urlsplit(zone.root).path).glob("_streams/*/commits/[0-9]*")
    last_commit = max(commits, key=lambda commit: int(commit.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()
    restarted_query = start_query()
    restarted_query.awaitTermination()
    assert restarted_query.recentProgress[0]["batchId"] == int(last_commit.name)


def make_run_row(run_id: int, hours: float, status: str = FAILURE) -> tuple:
    return run_id, LOAD_PROCESS, status, None, REFERENCE_TIME + timedelta(hours=hours)


@pytest.mark.parametrize("files", [1, 6])
def test_backfill_processes_each_row_once_across_batches(spark, zone, tmp_path, files):
    history = [make_run_row(n, n) for n in range(12)]
    batches = []
    for n in range(files):
        write_parquet(
            f"{table_path(str(tmp_path), 'run_history')}/{n}.parquet",
            history[n::files],
            HISTORY_SCHEMA,
        )
    stream = read_backfill_stream(spark, str(tmp_path), "run_history")
    start_stream(
        stream, zone, "played", lambda batch_df, _: batches.append(rows(batch_df))
    ).awaitTermination()
    assert len(batches) == 3
    assert_same_rows(sum(batches, []), history)


def test_incremental_analysis_matches_full_recompute_after_each_batch(
    spark, zone, inbox
):
    sources = [inbox(schema) for schema in RAW_SCHEMAS.values()]
    null_inspection = inspection("A", item=None, result=None)
    batches = [
        ([product("A"), product("C"), product(None)], [inspection("b")], []),
        (
            [product("B"), product("a ")],
            [null_inspection],
            [company("B"), company("c")],
        ),
        (
            [product("A")],
            [null_inspection, inspection("B"), inspection(None)],
            [company("A"), company("A")],
        ),
        (
            [],
            [inspection("A", item="납"), inspection("C")],
            [company("b", role="판매")],
        ),
    ]
    cumulative_rows = [[], [], []]
    for batch in batches:
        for source, table_rows, new_rows in zip(sources, cumulative_rows, batch):
            source.deliver(*new_rows)
            table_rows += new_rows
        run_and_replay(
            zone,
            lambda: analysis.maintain_analysis(
                RecallTables(*(src.stream for src in sources)), zone
            ),
        )
        assert_same_rows(
            zone.read(ANALYSIS),
            analysis_rows(create_recall_tables(spark, *cumulative_rows)),
        )


def test_small_batch_prunes_partitions_and_rewrites_only_unmatched_rows(
    zone, inbox, rows_read
):
    sources = [inbox(schema) for schema in RAW_SCHEMAS.values()]
    streams, (uninspected, *inspected) = (
        RecallTables(*(src.stream for src in sources)),
        MANY_DOC_NOS,
    )
    for source, make_row, doc_nos in zip(
        sources, (product, inspection, company), (MANY_DOC_NOS, inspected, MANY_DOC_NOS)
    ):
        source.deliver(*map(make_row, doc_nos))
    analysis.maintain_analysis(streams, zone).awaitTermination()
    files = set(zone.read(ANALYSIS).inputFiles())
    scanned = rows_read()
    sources[1].deliver(inspection(uninspected), inspection(inspected[0]))
    analysis.maintain_analysis(streams, zone).awaitTermination()
    [rewritten] = files - set(zone.read(ANALYSIS).inputFiles())
    assert (
        "-no-inspection/" in rewritten
        and scanned[ANALYSIS] == 1
        and max(scanned.values()) < len(MANY_DOC_NOS) / 3
    )
    assert (
        zone.read(ANALYSIS).dropna(subset="test_item").count()
        == zone.read(ANALYSIS).count()
        == len(inspected) + 2
    )


def test_matched_rows_are_written_to_one_folder_without_dictionary_encoding(
    zone, inbox
):
    sources = [inbox(schema) for schema in RAW_SCHEMAS.values()]
    for source, make_row in zip(sources, (product, inspection, company)):
        source.deliver(*map(make_row, MANY_DOC_NOS))
    analysis.maintain_analysis(
        RecallTables(*(src.stream for src in sources)), zone
    ).awaitTermination()
    assert len(zone.table(ANALYSIS).paths) == 1 and zone.read(ANALYSIS).count() == len(
        MANY_DOC_NOS
    )
    footers = [
        pq.read_metadata(urlsplit(uri).path) for uri in zone.read(ANALYSIS).inputFiles()
    ]
    assert not any(
        footer.row_group(0).column(2).has_dictionary_page for footer in footers
    )


def test_prefilter_false_positives_do_not_drop_or_duplicate_notices(
    spark, zone, inbox, monkeypatch
):
    monkeypatch.setattr(sieves, "_WORDS", 1)
    sources = [inbox(schema) for schema in RAW_SCHEMAS.values()]
    keys = [f"É{n}" for n in range(200)]
    null_key_rows = [product(None), product("É1", None)]
    first = (
        [*map(product, keys), product(""), *null_key_rows],
        [*map(inspection, keys[::2])],
        [*map(company, keys[::3])],
    )
    late_keys = [f"e{n} " for n in range(30)]
    second = (
        [*map(product, late_keys[::4]), *null_key_rows],
        [*map(inspection, late_keys[:20])],
        [*map(company, ["", *late_keys[10:]])],
    )
    for batch in (first, second):
        for source, new_rows in zip(sources, batch):
            source.deliver(*new_rows)
        analysis.maintain_analysis(
            RecallTables(*(src.stream for src in sources)), zone
        ).awaitTermination()
    full_tables = create_recall_tables(
        spark, *(earlier + later for earlier, later in zip(first, second))
    )
    assert_same_rows(zone.read(ANALYSIS), analysis_rows(full_tables))


def test_small_notice_and_inspection_batches_prune_partitions(
    spark, zones, inbox, rows_read
):
    product_source = inbox(PRODUCT_SCHEMA)
    inspection_source = inbox(RAW_SCHEMAS["inspection"])
    products = [product(doc_no, prdct_nm=doc_no) for doc_no in MANY_DOC_NOS]
    tables = create_recall_tables(
        spark, products, [], list(map(company, MANY_DOC_NOS))
    )._replace(inspection=inspection_source.stream)

    def process_batch(
        new_products: list[tuple], new_inspections: list[tuple]
    ) -> set[str]:
        product_source.deliver(*new_products)
        inspection_source.deliver(*new_inspections)
        notices.maintain_current_notices(
            product_source.stream, zones.raw
        ).awaitTermination()
        analysis.maintain_dataset(tables, zones.analysis).awaitTermination()
        return set(zones.raw.read(notices.CURRENT_NOTICES).inputFiles())

    files = process_batch(products, list(map(inspection, MANY_DOC_NOS)))
    scanned = rows_read()
    key = MANY_DOC_NOS[0]
    assert (
        len(
            files
            - process_batch(
                [product(key, 2)], [inspection(key), inspection(key, item="납")]
            )
        )
        == 1
    )
    assert (
        len(files) == 8
        and len(scanned) == 4
        and max(scanned.values()) < len(MANY_DOC_NOS) / 3
    )
    assert zones.analysis.read(DATASET).count() == len(MANY_DOC_NOS) + 1


def test_cases_are_deduplicated_across_batches(spark, zone, inbox):
    inspection_source = inbox(RAW_SCHEMAS["inspection"])
    tables = create_recall_tables(spark, [product()])._replace(
        inspection=inspection_source.stream
    )
    for items in (["pH", "pH"], ["pH"], ["pH", "PH"]):
        inspection_source.deliver(*(inspection(item=item) for item in items))
        run_and_replay(zone, lambda: analysis.maintain_dataset(tables, zone))
    expected = [
        (1, "pH 기준 부적합으로 인한 회수"),
        (2, "PH 기준 부적합으로 인한 회수"),
    ]
    assert_same_rows(zone.read(DATASET).select("id", "output_text"), expected)


def test_late_notice_is_counted_once_by_event_date(zone, inbox):
    product_source = inbox(PRODUCT_SCHEMA)
    today = REFERENCE_TIME.replace(tzinfo=None)
    late_event_time = today - timedelta(days=2000)
    for event_times in ([late_event_time, today], [late_event_time, None]):
        product_source.deliver(
            *(product(ntfctn_dt=event_time) for event_time in event_times)
        )
        run_and_replay(
            zone, lambda: notices.maintain_daily_grades(product_source.stream, zone)
        )
    counts_df = zone.read(notices.DAILY_GRADES).select("notified_on", "product_rows")
    assert_same_rows(
        counts_df, [(late_event_time.date(), 2), (today.date(), 1), (None, 1)]
    )


def test_late_lower_cycle_does_not_overwrite_higher_cycle(zone, inbox):
    product_source = inbox(PRODUCT_SCHEMA)
    for keys in ([("A", 2), ("B", None), (None, 1)], [("a", 1), ("b ", 1), ("A", 2)]):
        product_source.deliver(*(product(*key) for key in keys))
        run_and_replay(
            zone, lambda: notices.maintain_current_notices(product_source.stream, zone)
        )
    assert_same_rows(
        zone.read(notices.CURRENT_NOTICES).select("doc_no", "doc_cycl"),
        [("A", 2), ("b ", 1)],
    )
    assert rows(zone.read(notices.UNNUMBERED_NOTICES)) == [product(None)]


def test_restart_raises_when_checkpoint_is_missing(zone, inbox):
    product_source = inbox(PRODUCT_SCHEMA)
    product_source.deliver(product())
    notices.maintain_daily_grades(product_source.stream, zone).awaitTermination()
    shutil.rmtree(Path(urlsplit(zone.root).path) / "_streams")
    with pytest.raises(LostCheckpointError):
        notices.maintain_daily_grades(product_source.stream, zone)


def test_late_failure_merges_adjacent_bursts(zone, inbox):
    history_source = inbox(HISTORY_SCHEMA)
    for new_rows, sizes in (
        ([make_run_row(1, 0), make_run_row(2, 4), make_run_row(3, 6.01)], [1, 1, 1]),
        ([make_run_row(4, 2)], [3, 1]),
    ):
        history_source.deliver(*new_rows)
        run_and_replay(
            zone, lambda: runs.maintain_failure_bursts(history_source.stream, zone)
        )
        assert [
            burst[-1] for burst in sorted(rows(zone.read(runs.FAILURE_BURSTS)))
        ] == sizes


def test_dashboard_keeps_latest_ten_distinct_runs_and_refreshes_preview(
    spark, zone, inbox
):
    history_source = inbox(HISTORY_SCHEMA)
    batches = {
        150: [make_run_row(n, n) for n in range(12)],
        3: [make_run_row(11, 11), make_run_row(20, -5), make_run_row(21, 2.5)],
    }
    for product_count, new_rows in batches.items():
        store_analysis(zone, create_recall_tables(spark, [product()] * product_count))
        history_source.deliver(*new_rows)
        run_and_replay(
            zone, lambda: runs.maintain_dashboard(history_source.stream, zone)
        )
        assert zone.read(PREVIEW_PANEL).count() == min(product_count, 100)
    assert [run[1] for run in rows(zone.read(STATUS_PANEL))] == [*range(11, 2, -1), 21]


def test_workbooks_are_ingested_once_and_failures_are_quarantined(zone, inbox):
    file_source = inbox(FILES_SCHEMA)
    valid_file = ("good", 200, workbook(["x"], [1], [], [2]))
    for new_rows in (
        [valid_file, valid_file, ("page", 200, b"<html/>")],
        [valid_file, ("refused", 404, None)],
    ):
        file_source.deliver(*new_rows)
        run_and_replay(
            zone, lambda: deliveries.ingest_on_arrival(file_source.stream, zone)
        )
    assert_same_rows(
        zone.read(deliveries.CELLS).select("uri", "row_no", "value"),
        [("good", 2, "1"), ("good", 4, "2")],
    )
    assert_same_rows(
        zone.read(deliveries.QUARANTINED_WORKBOOKS),
        [
            ("page", "unreadable", "BadZipFile: File is not a zip file"),
            ("refused", "http_error", "HTTP status 404"),
        ],
    )


def test_refresh_recovers_from_invalid_snapshots_and_failure_at_each_step(
    spark, zones, inbox, monkeypatch
):
    manifest_source = inbox(MANIFEST_SCHEMA)
    (invalid_manifest, _), (valid_manifest, files), (late_manifest, _) = map(
        golden.golden_delivery, (1, 2, 0)
    )
    _, fetch = golden.make_manifest_and_fetcher(spark, valid_manifest, files)

    def run_refresh():
        deliveries.refresh_on_arrival(
            manifest_source.stream, zones, fetch
        ).awaitTermination()

    def inject_failure(*_):
        raise OSError("stopped")

    all_steps = ["load_delivery", "run_validation", "_log_cycle"]
    for manifest, failing_steps in (
        (invalid_manifest, ["_log_cycle"]),
        (valid_manifest, all_steps),
        (late_manifest, []),
    ):
        manifest_source.deliver(*manifest)
        for step in failing_steps:
            with monkeypatch.context() as patched, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patched.setattr(deliveries, step, inject_failure)
                run_refresh()
        run_refresh()
    expected_cycles = [
        (1, FAILURE, None, 0, 0, 0, 0, 0),
        (2, SUCCESS, SUCCESS, 10, 8, 5, 12, 5),
    ]
    assert_same_rows(zones.analysis.read(deliveries.CYCLES), expected_cycles)
    expected_statuses = [
        (LOAD_PROCESS, FAILURE),
        (LOAD_PROCESS, SUCCESS),
        (VALIDATION_PROCESS, SUCCESS),
    ]
    assert golden.get_run_statuses(zones.analysis) == expected_statuses


def test_only_examples_accumulate_across_valid_and_invalid_snapshots(spark, tmp_path):
    first = build_snapshot(
        1,
        product=[product("A"), product("B")],
        inspection=[inspection("A")],
        company=[company("A")] * 2,
    )
    invalid_manifest, _ = build_snapshot(
        2, product=[product("X")], inspection=[inspection("X")], company=[company("X")]
    )
    inspections = [inspection("C"), inspection("C", item="납"), inspection("unknown")]
    third = build_snapshot(
        3, product=[product("C")], inspection=inspections, company=[company("C")]
    )
    folder = write_data_folder(
        tmp_path,
        source_manifest=first[0] + invalid_manifest + third[0],
        source_files=first[1] + third[1],
    )
    assert sorted(rows(stream_refresh(spark, folder))) == [
        (1, SUCCESS, SUCCESS, 2, 1, 2, 3, 1),
        (2, FAILURE, None, 2, 1, 2, 3, 1),
        (3, SUCCESS, SUCCESS, 1, 3, 1, 2, 3),
    ]


def test_timeout_is_recorded_and_retried_up_to_max_attempts(
    spark, zones, inbox, monkeypatch
):
    monkeypatch.setattr(deliveries, "DOWNLOAD_TRIES", 2)
    manifest_source = inbox(MANIFEST_SCHEMA)
    (failing_manifest, _), (recoverable_manifest, files) = map(
        golden.golden_delivery, (1, 2)
    )

    def simulate_timeout(manifest_df):
        return manifest_df.selectExpr(
            "*",
            "int(NULL) http_status",
            "binary(NULL) content",
            "'timed out' fetch_error",
        )

    for manifest, retry_fetcher in (
        (failing_manifest, simulate_timeout),
        (
            recoverable_manifest,
            golden.make_manifest_and_fetcher(spark, recoverable_manifest, files)[1],
        ),
    ):
        manifest_source.deliver(*manifest)
        with pytest.raises(StreamingQueryException, match="timed out"):
            deliveries.refresh_on_arrival(
                manifest_source.stream, zones, simulate_timeout
            ).awaitTermination()
        deliveries.refresh_on_arrival(
            manifest_source.stream, zones, retry_fetcher
        ).awaitTermination()
    assert [
        cycle[:2] for cycle in sorted(rows(zones.analysis.read(deliveries.CYCLES)))
    ] == [(1, FAILURE), (2, SUCCESS)]
    messages = [
        run.error_message
        for run in zones.analysis.read(HISTORY).orderBy("id").collect()
    ]
    assert [message and message.endswith(": timed out") for message in messages] == [
        True,
        True,
        True,
        None,
        None,
    ]


def test_cases_are_staged_without_fingerprints_and_deduplicated_under_skew(
    spark, zone, inbox, monkeypatch
):
    def record_staged_columns(df):
        staged_columns.update(df.columns)
        return original_staged(df)

    original_staged = analysis.staged
    staged_columns = set()
    monkeypatch.setattr(analysis, "staged", record_staged_columns)
    inspection_source = inbox(RAW_SCHEMAS["inspection"])
    sizes = {"crowded": 1500, "a": 3, "b": 3, "c": 3}
    tables = create_recall_tables(
        spark, [product(name, prdct_nm=name) for name in sizes]
    )._replace(inspection=inspection_source.stream)
    for offset in (0, 1):
        inspection_source.deliver(
            *[
                inspection(name, result=str(offset + n))
                for name in sizes
                for n in range(sizes[name])
            ]
            * 2
        )
        analysis.maintain_dataset(tables, zone).awaitTermination()
    inputs = rows(zone.read(DATASET).select("input_data"))
    assert len(inputs) == len(set(inputs)) == sum(sizes.values()) + len(sizes)
    assert "case" not in staged_columns
