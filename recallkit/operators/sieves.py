"""Filter rows by any number of notice keys without a shuffle.

The filter is a bitmap of bounded size, so it can always be broadcast. Like a Bloom filter, it allows false
positives but no false negatives. Either all rows of a notice match, across all tables, or none do.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    left,
    length,
    when,
    xxhash64,
)

from recallkit.operators.notices import RAW_NOTICE_KEY, with_document_key
from recallkit.operators.rows import all_not_null

_WORDS = 1 << 19
# Documents that differ only in a suffix of this length share a bitmap word, so sequential numbers use few words.
_LOCALITY_SUFFIX_LENGTH = 2


def build_notice_bitmap(df: DataFrame) -> DataFrame:
    """Build a bitmap filter from the notice keys in `df`. Materialize it if it is used more than once."""
    positions_df = _with_bit_position(df.filter(all_not_null(RAW_NOTICE_KEY)))
    return positions_df.groupBy(col("_word").alias("word")).agg(
        bit_or("_bit").alias("bits")
    )


def filter_by_bitmap(
    df: DataFrame, bitmap_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows that match the bitmap, or the rest with `left_anti`. Rows with a null key column never match."""
    is_bit_set = (col("_word") == col("word")) & (
        col("bits").bitwiseAND(col("_bit")) != 0
    )
    return (
        _with_bit_position(df)
        .join(broadcast(bitmap_df), is_bit_set, how)
        .select(*df.columns)
    )


def _with_bit_position(df: DataFrame) -> DataFrame:
    prefix = left("document", length("document") - _LOCALITY_SUFFIX_LENGTH)
    # Unlike `pmod`, a bit mask is non-nullable, so the key is not evaluated again for the join's null check.
    word_index = xxhash64(prefix).bitwiseAND(_WORDS - 1)
    bit_mask = when(
        all_not_null(RAW_NOTICE_KEY),
        expr("shiftleft(1L, hash(document, doc_cycl) & 63)"),
    ).otherwise(0)
    return with_document_key(df).withColumns({"_word": word_index, "_bit": bit_mask})
