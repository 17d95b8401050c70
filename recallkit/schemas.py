"""Names, schemas and constants for the recall tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

PRODUCT = "product"
INSPECTION = "inspection"
COMPANY = "company"
ANALYSIS = "risk_analysis"
DATASET = "training_dataset"
HISTORY = "run_history"
FINDINGS = "findings"

# Table names used by Korean consumers and their databases.
KOREAN_TABLE_NAMES = {
    PRODUCT: "위해상품",
    INSPECTION: "위해상품부적합검사",
    COMPANY: "위해상품업체",
    ANALYSIS: "위해상품_위험도_분석",
    DATASET: "위해상품_데이터셋",
    HISTORY: "데이터셋_최신화_이력",
}

# Process names (load, validation) and statuses (success, failure) as stored in the run history.
LOAD_PROCESS = "ETL 프로세스"
VALIDATION_PROCESS = "데이터 검증"
SUCCESS = "성공"
FAILURE = "실패"

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


PRODUCT_SCHEMA = _schema(
    doc_no=_TEXT,
    doc_cycl=_INT,
    prdct_nm=_TEXT,
    prdct_type_nm=_TEXT,
    plor_nm=_TEXT,
    mnftr_ymd=_TEXT,
    rtl_term_cn=_TEXT,
    safe_cert_no=_TEXT,
    prdct_prmsn_no=_TEXT,
    rtrvl_rsn_nm=_TEXT,
    rtrvl_rsn_cd=_TEXT,
    rpt_ymd=_INT,
    ntfctn_dt=TimestampNTZType(),
    cmd_bgng_dd_cn=_TEXT,
)
INSPECTION_SCHEMA = _schema(
    doc_no=_TEXT,
    doc_cycl=_INT,
    icpt_insp_artcl_cn=_TEXT,
    icpt_insp_spcfct_cn=_TEXT,
    icpt_insp_rslt_cn=_TEXT,
)
COMPANY_SCHEMA = _schema(
    doc_no=_TEXT,
    doc_cycl=_INT,
    bzenty_type_nm=_TEXT,
    bzenty_nm=_TEXT,
    bzenty_brno=_TEXT,
    bzenty_addr=_TEXT,
)
RAW_SCHEMAS = {
    PRODUCT: PRODUCT_SCHEMA,
    INSPECTION: INSPECTION_SCHEMA,
    COMPANY: COMPANY_SCHEMA,
}

MANIFEST_SCHEMA = _schema(uri=_TEXT, snapshot_id=_LONG, table_name=_TEXT)
FILES_SCHEMA = _schema(uri=_TEXT, http_status=_INT, content=BinaryType())
DATASET_SCHEMA = _schema(
    id=_LONG,
    input_data=_TEXT,
    output_text=_TEXT,
    created_at=TimestampType(),
    updated_at=TimestampType(),
)
HISTORY_SCHEMA = _schema(
    id=_LONG,
    process_name=_TEXT,
    status=_TEXT,
    error_message=_TEXT,
    created_at=TimestampType(),
)
FINDINGS_SCHEMA = _schema(
    run_id=_LONG,
    logged_at=TimestampType(),
    check_name=_TEXT,
    subject=_TEXT,
    doc_cycl=_INT,
    metric=_TEXT,
    metric_value=_LONG,
    severity=_TEXT,
)

# A product row must have a name, a type and a country of origin to be included in the analysis.
REQUIRED_PRODUCT_COLUMNS = ("prdct_nm", "prdct_type_nm", "plor_nm")

# Mapping from raw to analysis column names, excluding the key columns.
ANALYSIS_NAMES = {
    PRODUCT: {
        "prdct_nm": "product_name",
        "prdct_type_nm": "product_type",
        "plor_nm": "origin_country",
        "mnftr_ymd": "manufactured_on",
        "rtl_term_cn": "shelf_life",
        "safe_cert_no": "safety_cert_no",
        "prdct_prmsn_no": "permit_no",
        "rtrvl_rsn_nm": "recall_action",
        "rtrvl_rsn_cd": "recall_code",
        "rpt_ymd": "reported_on",
        "ntfctn_dt": "notified_at",
        "cmd_bgng_dd_cn": "recall_start",
    },
    INSPECTION: {
        "icpt_insp_artcl_cn": "test_item",
        "icpt_insp_spcfct_cn": "test_spec",
        "icpt_insp_rslt_cn": "test_result",
    },
    COMPANY: {
        "bzenty_type_nm": "company_type",
        "bzenty_nm": "company_name",
        "bzenty_brno": "company_reg_no",
        "bzenty_addr": "company_address",
    },
}

# The analysis columns in table order, mapped to their Korean labels.
KOREAN_LABELS = {
    "doc_no": "doc_no",
    "doc_cycl": "doc_cycl",
    "product_name": "제품명",
    "product_type": "제품유형",
    "origin_country": "제조국",
    "manufactured_on": "제조일자",
    "shelf_life": "유통기한",
    "safety_cert_no": "안전인증번호",
    "permit_no": "제품허가번호",
    "recall_action": "회수조치내용",
    "recall_code": "회수조치코드",
    "reported_on": "신고일자",
    "notified_at": "통보일자",
    "recall_start": "회수시작일",
    "test_item": "부적합검사항목",
    "test_spec": "부적합검사규격",
    "test_result": "부적합검사결과",
    "company_type": "업체유형",
    "company_name": "업체명",
    "company_reg_no": "사업자등록번호",
    "company_address": "업체주소",
    "is_hazardous": "위해상품여부",
    "risk_grade": "위험도등급",
}
ANALYSIS_COLUMNS = tuple(KOREAN_LABELS)
