"""Shared helpers for document operators.

A document table has an integer `doc_id` and a `text` column. Operators read only these two, so other columns may
have any name. Null text is treated as empty. Each row is a separate document, even if its id is null or duplicated.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recallkit.llm.arrays import SLICE_BYTES, small_batches

KEY_TYPE = "struct<doc_id: bigint, variant: bigint>"


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def concat_bytes(chunks: Column) -> Column:
    """Concatenate an array of binary values. `array_join` requires strings; the casts preserve the bytes."""
    return array_join(chunks.cast("array<string>"), "").cast("binary")


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Select (doc_id, text) with the text as bytes."""
    return docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))


def row_key() -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different texts."""
    # The cast also makes the fields nullable to match a materialized key, which avoids an extra shuffle in joins.
    return struct("doc_id", xxhash64(text_bytes())).cast(KEY_TYPE)


def map_texts(
    texts: DataFrame,
    transform: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the binary `text` column with the columns computed by `transform` and declared in `schema_ddl`.

    Texts are processed in batches of about `slice_bytes`.
    """
    passthrough_schema = texts.drop("text").schema
    schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(schema_ddl)]
    ).toNullable()
    names = passthrough_schema.names
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, slice_bytes):
            yield pa.record_batch(
                [*batch.select(names).columns, *transform(batch["text"])],
                schema=arrow_schema,
            )

    return texts.mapInArrow(transform_batches, schema)


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return (key, row): the `row_key` and the original row, nested in a struct to avoid column name collisions."""
    return docs.select(row_key().alias("key"), struct("*").alias("row"))


def deduplicate_by(df: DataFrame, column: str) -> DataFrame:
    """Keep one arbitrary row for each value of `column`.

    Spark also applies this limit before the shuffle, and a later join on the column needs no second shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(column).orderBy(column))
    return df.withColumn("copy", row_number).where("copy = 1").drop("copy")


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose `row_key` is in `keys.key`, with all their columns, deduplicated by key."""
    return (
        deduplicate_by(to_keyed_rows(docs), "key")
        .join(keys, "key", "left_semi")
        .select("row.*")
    )
