"""Tests for the compression and row ordering that keep loaded tables small."""

from functools import partial
from itertools import groupby

from pyspark.sql.functions import substring_index

from recallkit.plans.load import run_load
from recallkit.schemas import DATASET, PRODUCT
from recallkit.sources.tables import RAW_INPUTS, copy_inputs
from tests.support.folders import inspection, product, write_data_folder
from tests.support.results import get_compression_codecs, rows


def test_load_compresses_table_copies_and_clusters_examples_by_product(zones, tmp_path):
    names = [f"P{n}" for n in range(30)]
    inspections = [inspection(name, result=str(n)) for n in range(5) for name in names]
    products = [product(name, prdct_nm=name) for name in names]
    data_dir = write_data_folder(
        tmp_path / "data", recall_product=products, recall_inspection=inspections
    )
    assert run_load(
        zones, partial(copy_inputs, data_dir=data_dir, inputs=RAW_INPUTS)
    ) == len(inspections)
    ordered_products = rows(
        zones.analysis.read(DATASET)
        .orderBy("id")
        .select(substring_index("input_data", ",", 1))
    )
    assert len(list(groupby(ordered_products))) == len(names)
    assert [get_compression_codecs(zone.read(PRODUCT)) for zone in zones] == [
        {"ZSTD"},
        {"ZSTD"},
    ]
