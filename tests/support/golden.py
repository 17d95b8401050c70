"""A synthetic golden dataset, small enough to compute every expected result by hand."""

from recallkit.schemas import FILES_SCHEMA, HISTORY, MANIFEST_SCHEMA
from recallkit.session import create_local_dataframe
from recallkit.sources.fetch import make_archive_fetcher
from tests.support.folders import (
    company,
    build_snapshot,
    inspection,
    product,
    create_recall_tables,
)
from tests.support.results import rows

PRODUCTS = [
    product("N1", 1, rtrvl_rsn_nm="자진회수", rtrvl_rsn_cd="1"),
    product("N1", 2, rtrvl_rsn_nm="자진회수", rtrvl_rsn_cd="21"),
    product("N2", prdct_nm="과자", plor_nm="중국", rtrvl_rsn_cd="32"),
    product(
        "N3",
        prdct_nm="인형",
        prdct_type_nm="완구",
        plor_nm="중국",
        rtrvl_rsn_nm="판매중지",
        rtrvl_rsn_cd="3",
    ),
    product("N4", prdct_nm="블록", prdct_type_nm="완구", plor_nm="베트남"),
    product("N5", prdct_nm="전구", prdct_type_nm="전기", rtrvl_rsn_cd="40"),
    product("N6", prdct_nm=None, rtrvl_rsn_cd="1"),
    product("N7", prdct_type_nm=None, rtrvl_rsn_cd="1"),
    product("N8", plor_nm=None, rtrvl_rsn_cd="1"),
    product(None, prdct_nm="두부", rtrvl_rsn_cd="2"),
]
INSPECTIONS = [
    inspection("N1", 1),
    inspection("n1 ", 1, item="보존료", result="소브산 검출"),
    inspection("N1", 2),
    inspection("N2", item=None, result="부적합"),
    inspection("N3", item="납", result=None),
    inspection("N6", item="이물", result="검출"),
    inspection("N9", item="이물", result="검출"),
    inspection(None, item="세균수", result="초과"),
]
COMPANIES = [
    company("N1", 1),
    company("N1", 1, role="판매", name="업체B"),
    company("N1", 1, role="판매", name="업체C"),
    company("N1", 2),
    company("N4", role="수입", name="업체D"),
]


def golden_delivery(snapshot_id: int = 1) -> tuple[list[tuple], list[tuple]]:
    return build_snapshot(
        snapshot_id, product=PRODUCTS, inspection=INSPECTIONS, company=COMPANIES
    )


def stage_golden(raw) -> None:
    """Load the golden rows directly into a raw zone, bypassing workbook parsing."""
    with raw.change() as change:
        change.replace_all(
            create_recall_tables(raw.spark, PRODUCTS, INSPECTIONS, COMPANIES).by_name()
        )


def make_manifest_and_fetcher(spark, manifest_rows: list[tuple], files: list[tuple]):
    """Return a manifest DataFrame and an archive fetcher that serves the given files."""
    return create_local_dataframe(
        spark, manifest_rows, MANIFEST_SCHEMA
    ), make_archive_fetcher(create_local_dataframe(spark, files, FILES_SCHEMA))


def get_run_statuses(zone) -> list[tuple]:
    """Return (process_name, status) for each run history row, ordered by ID."""
    return rows(zone.read(HISTORY).orderBy("id").select("process_name", "status"))
