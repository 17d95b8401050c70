"""Tests for storage zones, ID assignment, exports and scratch storage."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, expr, length, raise_error, when

from recallkit.session import create_local_dataframe
from recallkit.storage import scratch
from recallkit.storage.export import get_latest_export_path, export_json_lines
from recallkit.storage.identity import append_with_ids
from recallkit.storage.zone import ConcurrentChangeError, MissingTableError, Zone
from tests.support.folders import create_text_df
from tests.support.results import assert_same_rows, get_compression_codecs, rows


def local(uri: str) -> Path:
    return Path(urlsplit(uri).path)


def test_replace_changes_schema_without_affecting_existing_readers(spark, zone):
    original_df = zone.replace("표", create_text_df(spark, "a", None))
    zone.replace("표", original_df.select(length("text").alias("길이.1")))
    reloaded_df = Zone(spark, zone.root).read("표")
    assert reloaded_df.dtypes == [("길이.1", "int")]
    assert_same_rows(reloaded_df, [(1,), (None,)])
    assert_same_rows(original_df, [("a",), (None,)])


def test_transaction_is_isolated_and_rolls_back_on_failure(spark, zone):
    zone.replace("kept", create_text_df(spark, "old"))
    with pytest.raises(Exception, match="task died"), zone.change() as txn:
        txn.replace("kept", create_text_df(spark, "new"))
        assert rows(txn.read("kept")) == [("new",)] and rows(zone.read("kept")) == [
            ("old",)
        ]
        txn.append(
            "added",
            spark.range(9).select(
                when(col("id") == 8, raise_error("task died")).otherwise(0)
            ),
        )
    assert zone.table_names() == ["kept"] and rows(zone.read("kept")) == [("old",)]
    assert zone.unused_folders() == []


def test_concurrent_transactions_conflict_only_on_same_table(spark, zone):
    concurrent_writer = Zone(spark, zone.root)
    with zone.change() as txn:
        txn.append("mine", create_text_df(spark, "a"))
        concurrent_writer.replace("theirs", create_text_df(spark, "b"))
    with pytest.raises(ConcurrentChangeError), zone.change() as txn:
        txn.append("theirs", create_text_df(spark, "lost"))
        concurrent_writer.replace("theirs", create_text_df(spark, "c"))
    assert zone.table_names() == ["mine", "theirs"] and rows(zone.read("theirs")) == [
        ("c",)
    ]


def test_ensure_creates_only_missing_tables(spark, zone):
    schema = create_text_df(spark).schema
    with pytest.raises(MissingTableError):
        zone.read("new")
    zone.replace("old", create_text_df(spark, "a"))
    with zone.change() as txn:
        assert (txn.ensure("new", schema), txn.ensure("old", schema)) == (True, False)
    assert (rows(zone.read("new")), rows(zone.read("old"))) == ([], [("a",)])


def test_append_matches_columns_by_name(spark, zone):
    zone.replace(
        "t", create_local_dataframe(spark, [(1, "a")], "n bigint, text string")
    )
    with zone.change() as txn:
        txn.append("t", create_local_dataframe(spark, [("b", 2)], "text string, n int"))
        with pytest.raises(ValueError, match="has the columns"):
            txn.append("t", create_text_df(spark, "c"))
    assert_same_rows(zone.read("t"), [(1, "a"), (2, "b")])


def test_partitions_are_read_and_replaced_independently(spark, tmp_path):
    zone = Zone(spark, str(tmp_path / "구역 [1] 100%"))
    partition_expr = expr("id DIV 10")
    with zone.change() as txn:
        txn.replace("t", spark.range(40), partition_expr)
    unchanged_files = set(zone.read("t", ["0", "3"]).inputFiles())
    with zone.change() as txn:
        txn.replace_parts(
            "t", ["1", "2"], txn.read("t", ["1"]).filter("id > 17"), partition_expr
        )
    assert len(unchanged_files) == 2 and unchanged_files < set(
        zone.read("t").inputFiles()
    )
    assert zone.table("t").parts() == {"0", "1", "3"}
    assert_same_rows(
        zone.read("t"), [(n,) for n in (*range(10), 18, 19, *range(30, 40))]
    )
    assert [folder[-1] for folder in zone.unused_folders()] == ["1", "2"]


def test_external_partitions_are_replaced_without_modifying_source(spark, tmp_path):
    source_path = str(tmp_path / "source")
    df = spark.range(6).withColumn("parity", col("id") % 2)
    df.write.partitionBy("parity").parquet(source_path)
    with Zone(spark, str(tmp_path / "zone"), grace_seconds=0).change() as txn:
        txn.create("t", df.schema, [source_path])
        txn.replace_parts(
            "t", ["1"], txn.read("t", ["1"]).filter("id <> 3"), col("parity")
        )
    assert_same_rows(txn.zone.read("t"), df.filter("id <> 3"))
    assert_same_rows(spark.read.parquet(source_path), df)


def test_zone_deletes_only_its_own_superseded_files_after_grace_period(spark, tmp_path):
    hours = []
    zone = Zone(spark, str(tmp_path), timer=lambda: hours[-1] * 3600)

    def write(writer: Zone, name: str, hour: int) -> Path:
        hours.append(hour)
        return local(writer.replace(name, create_text_df(spark, "a")).inputFiles()[0])

    earlier_run = write(Zone(spark, zone.root), "t", 0)
    superseded = write(zone, "t", 0)
    live = write(zone, "t", 1)
    write(zone, "other", 6)
    assert superseded.exists()
    write(zone, "other", 7)
    assert earlier_run.exists() and live.exists() and not superseded.exists()


def test_table_names_are_escaped_to_prevent_path_traversal(spark, zone):
    for name in ("../outside", "_versions", ""):
        [file] = zone.replace(name, create_text_df(spark, "a")).inputFiles()
        assert local(file).parents[2] == local(zone.root) and not local(file).parents[
            1
        ].name.startswith("_")


@pytest.mark.parametrize(("part", "files"), [(None, 1), ("id % 2", 2)])
def test_compaction_preserves_rows_partitions_and_last_id(spark, zone, part, files):
    for n in range(4):
        with zone.change() as txn:
            txn.append("t", spark.range(n, n + 1), last_id=9, part=part and expr(part))
    original_table = zone.table("t")
    with zone.change() as txn:
        txn.compact("t")
    assert_same_rows(zone.read("t"), spark.range(4))
    assert (zone.table("t").parts(), zone.table("t").last_id) == (
        original_table.parts(),
        9,
    )
    assert len(zone.read("t").inputFiles()) == files and len(zone.unused_folders()) == 4


def test_unused_folders_excludes_active_and_unmanaged_folders(spark, zone, tmp_path):
    for value in ("old", "new"):
        zone.replace("t", create_text_df(spark, value))
    (local(zone.folder_of("t")) / "notes").mkdir()
    (tmp_path / "alias").symlink_to(local(zone.root))
    assert (
        len(zone.unused_folders())
        == len(Zone(spark, str(tmp_path / "alias")).unused_folders())
        == 1
    )
    assert Zone(spark, str(tmp_path)).unused_folders() == []


def test_ids_are_consecutive_and_never_reused(spark, zone):
    zone.replace("t", create_local_dataframe(spark, [(7, -1)], "id bigint, n bigint"))
    skewed_df = spark.range(100, numPartitions=9).filter("id < 30 OR id > 70").toDF("n")
    with zone.change() as txn:
        assert append_with_ids(txn, "t", skewed_df) == 59
        assert append_with_ids(txn, "t", skewed_df.limit(0)) == 0
        txn.replace_parts("t", [], txn.read("t").filter("id <= 60"))
    with zone.change() as txn:
        append_with_ids(txn, "t", skewed_df)
    assert sorted(row_id for row_id, _ in rows(zone.read("t"))) == [
        *range(7, 61),
        *range(67, 126),
    ]


def test_export_replaces_previous_export(spark, zone):
    assert get_latest_export_path(zone, "e") is None
    for values in (["old"], ["한\n글", None]):
        with zone.change() as txn:
            export_json_lines(txn, "e", create_text_df(spark, *values))
    files = sorted(local(get_latest_export_path(zone, "e")).glob("*.json"))
    lines = [
        line for file in files for line in file.read_text(encoding="utf-8").splitlines()
    ]
    assert list(map(json.loads, lines)) == [{"text": "한\n글"}, {"text": None}]


def test_staged_files_use_shared_folder_and_are_cleaned_up(spark):
    with scratch.staged(create_text_df(spark, "a")) as staged_df:
        [file] = map(local, staged_df.inputFiles())
        assert file.is_relative_to(local(spark.conf.get(scratch.SHARED_FOLDER_SETTING)))
    assert not file.exists()


@pytest.mark.parametrize(
    ("master", "expected"),
    [
        ("local", True),
        ("local[8]", True),
        ("local-cluster[2,1,512]", False),
        ("yarn", False),
    ],
)
def test_local_disk_fallback_requires_local_master(master, expected):
    assert scratch.runs_in_one_process(SimpleNamespace(master=master)) is expected


def test_unpartitioned_tables_and_staged_files_use_zstd_compression(spark, zone):
    with scratch.staged(create_text_df(spark, "a", "b")) as staged_df:
        assert (
            get_compression_codecs(staged_df)
            == get_compression_codecs(zone.replace("whole", staged_df))
            == {"ZSTD"}
        )
