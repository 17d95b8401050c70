"""Tests that tables rebuilt by a repair use the same compression as a regular load."""

import re

from recallkit.plans.validation import repair_derived_tables
from recallkit.schemas import ANALYSIS
from recallkit.storage.zone import Change
from tests.support.folders import company, inspection, product, create_recall_tables
from tests.support.results import get_compression_codecs, get_physical_plan


def test_rebuilt_analysis_table_is_compressed_with_zstd(spark, zones):
    with zones.raw.change() as change:
        change.replace_all(
            create_recall_tables(spark, [product()], [inspection()]).by_name()
        )
    assert repair_derived_tables(zones)[ANALYSIS] == "rebuilt"
    assert get_compression_codecs(zones.analysis.read(ANALYSIS)) == {"ZSTD"}


def test_rebuild_shuffles_each_table_once_with_packed_text_columns(
    spark, zones, monkeypatch, capsys
):
    with zones.raw.change() as change:
        change.replace_all(
            create_recall_tables(
                spark, [product()], [inspection()], [company()]
            ).by_name()
        )
    shuffle_inputs = []
    original_replace = Change.replace

    def replace_spy(change, name, df):
        shuffle_inputs.extend(
            re.findall(r"\) Exchange\nInput (.*)", get_physical_plan(df, capsys))
        )
        original_replace(change, name, df)

    monkeypatch.setattr(Change, "replace", replace_spy)
    repair_derived_tables(zones)
    assert len(shuffle_inputs) == 3 and not re.search(
        "product_name|test_item|company_name", " ".join(shuffle_inputs)
    )
    assert (
        zones.analysis.read(ANALYSIS)
        .dropna(subset=["product_name", "test_item", "company_name"])
        .count()
        == 1
    )
