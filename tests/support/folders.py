"""Build test rows and data folders. All rows are synthetic, and many are intentionally dirty."""

import random
import unicodedata
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recallkit.operators.notices import RecallTables
from recallkit.schemas import (
    FAILURE,
    LOAD_PROCESS,
    PRODUCT_SCHEMA,
    RAW_SCHEMAS,
    SUCCESS,
    VALIDATION_PROCESS,
)
from recallkit.session import create_local_dataframe
from recallkit.sources.tables import INPUT_SCHEMAS, table_path
from tests.support.xlsx_files import workbook

REFERENCE_TIME = datetime(2025, 3, 9, 12, tzinfo=UTC)
# Forty ranges of document numbers, with twenty documents in each.
MANY_DOC_NOS = [f"FD-{n:06d}" for n in range(0, 40_000, 50)]


def product(doc_no="N1", doc_cycl=1, **others) -> tuple:
    values = {
        "doc_no": doc_no,
        "doc_cycl": doc_cycl,
        "prdct_nm": "김치",
        "prdct_type_nm": "식품",
        "plor_nm": "한국",
    }
    return tuple((values | others).get(name) for name in PRODUCT_SCHEMA.names)


def inspection(
    doc_no="N1", doc_cycl=1, item="대장균", spec=None, result="양성"
) -> tuple:
    return doc_no, doc_cycl, item, spec, result


def company(
    doc_no="N1", doc_cycl=1, role="제조", name="업체A", number=None, address=None
) -> tuple:
    return doc_no, doc_cycl, role, name, number, address


def create_recall_tables(
    spark: SparkSession, products=(), inspections=(), companies=()
) -> RecallTables:
    tables = zip((products, inspections, companies), RAW_SCHEMAS.values())
    return RecallTables(
        *(create_local_dataframe(spark, rows, schema) for rows, schema in tables)
    )


def create_text_df(spark: SparkSession, *values: str | None) -> DataFrame:
    return create_local_dataframe(spark, [(value,) for value in values], "text string")


def write_parquet(path: Path | str, rows: Sequence[tuple], schema: StructType) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_data_folder(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write every input table to the folder as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_parquet(table_path(str(folder), name), tables.get(name, ()), schema)
    return str(folder)


def build_snapshot(
    snapshot_id: int, **tables: Sequence[tuple]
) -> tuple[list[tuple], list[tuple]]:
    """Return the manifest rows and file rows for a snapshot with one workbook per recall table."""
    uris = {
        name: f"https://files.invalid/{snapshot_id}/{name}.xlsx" for name in RAW_SCHEMAS
    }
    files = [
        (uri, 200, workbook(RAW_SCHEMAS[name].names, *tables.get(name, ())))
        for name, uri in uris.items()
    ]
    return [(uri, snapshot_id, name) for name, uri in uris.items()], files


def write_edge_case_folder(folder: Path, seed: int = 7) -> str:
    """Write small tables sampled from a few edge-case values to produce many ties, nulls and near-duplicate strings."""
    rng = random.Random(seed)
    products = _generate_rows(rng, 150, *_PRODUCT_VALUES)
    inspections = _generate_rows(rng, 500, *_INSPECTION_VALUES)
    companies = _generate_rows(rng, 160, *_COMPANY_VALUES)
    run_times = [
        REFERENCE_TIME + timedelta(hours=hour, microseconds=offset)
        for hour in range(-12, 30)
        for offset in (0, 0, 1)
    ]
    runs = _generate_rows(rng, 120, *_RUN_VALUES, [None, None, *run_times])
    finding_times = [
        REFERENCE_TIME - timedelta(days=days, seconds=offset)
        for days in (0, 1, 30, 31, 40)
        for offset in (0, 1, 3600)
    ]
    manifest, files = [], []
    for snapshot_id in (1, 2, 4, 7):
        snapshot_manifest, snapshot_files = build_snapshot(
            snapshot_id,
            product=rng.sample(products, 80),
            inspection=rng.sample(inspections, 90),
            company=rng.sample(companies, 40),
        )
        manifest += snapshot_manifest
        files += snapshot_files
    manifest += [(uri, 2, "company") for uri in ("gone", "refused", "page", "nothing")]
    files += [
        ("refused", 503, files[0][2]),
        ("page", 200, b"<html/>"),
        ("nothing", 204, None),
    ]
    files.append(("cut", 200, files[0][2][:200]))
    return write_data_folder(
        folder,
        recall_product=products,
        prior_product=rng.sample(products, 130)
        + _generate_rows(rng, 15, *_PRODUCT_VALUES),
        recall_inspection=inspections,
        recall_company=companies,
        run_history=[
            (run_id, *run)
            for run_id, run in zip(rng.sample(range(1, 999), len(runs)), runs)
        ],
        past_findings=_generate_rows(
            rng, 120, range(1, 12), finding_times, *_FINDING_VALUES
        ),
        source_manifest=manifest,
        source_files=files,
    )


def _generate_rows(
    rng: random.Random, count: int, *column_values: Sequence
) -> list[tuple]:
    rows = [tuple(map(rng.choice, column_values)) for _ in range(count)]
    return rows + rng.choices(rows, k=count // 8)


def _normalize_nfd(text: str) -> str:
    return unicodedata.normalize("NFD", text)


_DOC_NOS = [
    None,
    "",
    " ",
    "N1",
    "n1",
    "N1 ",
    " N1",
    "Né",
    "NE",
    _normalize_nfd("né"),
    "문서",
    _normalize_nfd("문서"),
    "문소",
]
_DOC_NOS += [f"D{number}" for number in range(25)]
_CYCLES = [None, 1, 1, 1, 1, 1, 2, 2, 5, -1]
_DATES = [
    None,
    "",
    "20240229",
    "20230229",
    " 2024-03-10 ",
    "2024.3.1",
    "2024/12/31",
    "2024-01/02",
    "2024년 3월 09일",
]
_DATES += [
    "1899-12-31",
    "2099.12.31",
    "21000101",
    "2024-03-10\n",
    "２０２４0101",
    "별도 표기",
]
_PRODUCT_VALUES = (
    _DOC_NOS,
    _CYCLES,
    [
        None,
        "",
        "Café",
        "cafe ",
        " cafe",
        "김치",
        _normalize_nfd("김치"),
        '열무 "김치"',
        "a\\b\t\n🍀",
        "N/A",
        "긴 이름" * 80,
    ],
    [None, "", "식품", "식품", "식품 ", " 식품", "Décor", "decor", "완구"],
    [None, "", " ", "한국", "한국", "중국", "Perú", "PERU"],
    _DATES,
    [None, "12개월", "null", "None"],
    [None, "ZC-1", "x" * 255 + "  "],
    [None, "007"],
    [None, "", " ", "자진회수", "자진회수 ", "폐기"],
    [None, "", "1", "21", "02", "2,3", "A03", "40", "321", "１"],
    [None, 0, 20240301, 20240230, 20230115, 99999999, -20240301, 2147483647, 202431],
    [
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(2023, 3, 11),
        datetime(2023, 3, 12, 23, 59, 59, 999999),
    ]
    + [datetime(2025, 1, 1), datetime(2025, 1, 31), datetime(2024, 12, 31, 23, 59, 59)],
    _DATES,
)
_TEST_ITEMS = [
    "대장균",
    "대장균 ",
    "납",
    "보존료",
    "합성수지 이물",
    "이물",
    "이물, 납, 세균수",
    "pH",
    "PH",
    "산가",
]
_LIMITS = [
    "0 mg 이하",
    "1,000 CFU/g 이하",
    "2 mg 이하",
    "2 mg 이하",
    "0.5 MG 이상",
    "4이하",
    "2 mg 이하\n",
]
_INSPECTION_VALUES = (
    [*_DOC_NOS, "unknown"],
    [*_CYCLES, 9],
    [None, "", " ", *_TEST_ITEMS],
    [None, "", "불검출", *_LIMITS],
    [
        None,
        "",
        " ",
        "검출",
        "불검출",
        "\t소브산　검출, 납 검출",
        "소브산\xa0검출",
        "소브산 검출",
        "1,250 cfu/g 검출",
    ]
    + ["3 mg", "3 MG ", "2 mg", "0.25mg", "0 mg", "1,25 mg", "8", "3. mg"],
)
_COMPANY_VALUES = (
    [*_DOC_NOS, *(f"X{number}" for number in range(40))],
    _CYCLES,
    [None, "제조", "제조 ", "판매"],
    [
        None,
        "",
        " ",
        "가게",
        " 가게 ",
        "Shop",
        "shop",
        *(f"업체{number}" for number in range(12)),
    ],
    [
        None,
        "없음",
        "000-11",
        "00000000011",
        *["000-00-00001", "0000000001"] * 5,
        *(f"{n:010d}" for n in range(2, 70)),
    ],
    [None, "", "서울", "서울 ", "부산", "대구", "광주"],
)
_RUN_VALUES = (
    [None, LOAD_PROCESS.lower(), "", *[LOAD_PROCESS, VALIDATION_PROCESS] * 6],
    [None, "", f"{SUCCESS} ", "success", *[SUCCESS, FAILURE] * 5],
    [None, "", "timeout", "line one\nline two"],
)
_FINDING_VALUES = (
    ["row_count", "row_count", "row_count", "ROW_COUNT", "null_count"],
    [None, "product", "Product", "company"],
    [None, 1],
    ["rows"],
    [None, 0, 100, 110, 111, 90, -100],
    ["info", "warning"],
)
