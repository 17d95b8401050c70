"""Verify table replicas against their sources by checksum, since equal row counts do not imply equal contents."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from recallkit.functions.text import first_match, quoted
from recallkit.quality.profiles import per_table


def compare_copies(
    source_tables: Mapping[str, DataFrame], replica_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return source and replica row counts per table, with a `verdict`: `same`, `different`, `missing` or `unexpected`.

    The checksum is the sum of the 64-bit row hashes, so it is order-independent but sensitive to duplicates.
    Each table is scanned once without shuffling its rows; only a hash collision could hide a difference.
    """
    source_checksums_df = per_table(source_tables, _checksum).toDF(
        "table_name", "original_rows", "original_sum"
    )
    replica_checksums_df = per_table(replica_tables, _checksum).toDF(
        "table_name", "copy_rows", "copy_sum"
    )
    verdict = first_match(
        [
            (col("copy_rows").isNull(), "missing"),
            (col("original_rows").isNull(), "unexpected"),
            (F.expr("original_rows = copy_rows AND original_sum <=> copy_sum"), "same"),
        ],
        default="different",
    )
    comparison_df = source_checksums_df.join(replica_checksums_df, "table_name", "full")
    return comparison_df.select(
        "table_name", "original_rows", "copy_rows", verdict.alias("verdict")
    )


def _checksum(rows: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so prefix each value with its column name to distinguish which columns are null.
    hash_inputs = [
        expr for name in sorted(rows.columns) for expr in (lit(name), col(quoted(name)))
    ]
    return rows.agg(
        count("*"), F.sum(xxhash64(*hash_inputs).cast("decimal(28,0)"))
    ).toDF("row_count", "checksum")
