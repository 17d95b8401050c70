"""Tests for compression of the JSON Lines export."""

import gzip
from pathlib import Path
from urllib.parse import urlsplit

from recallkit.plans.queries import json_export
from tests.support.folders import MANY_DOC_NOS, product, write_data_folder
from tests.support.results import assert_same_rows


def test_export_writes_gzipped_json_lines(spark, tmp_path):
    lines_df = json_export(
        spark,
        write_data_folder(tmp_path, recall_product=list(map(product, MANY_DOC_NOS))),
    )
    compressed_parts = [
        Path(urlsplit(uri).path).read_bytes() for uri in lines_df.inputFiles()
    ]
    decompressed = b"".join(map(gzip.decompress, compressed_parts))
    assert_same_rows(lines_df, [(line,) for line in decompressed.decode().splitlines()])
    assert (
        lines_df.count() == len(MANY_DOC_NOS)
        and sum(map(len, compressed_parts)) < len(decompressed) / 10
    )
