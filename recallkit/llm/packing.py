"""Pack documents into training sequences of bounded length, splitting only those longer than a sequence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from recallkit.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    bounds_to_row_indices,
    small_batches,
)
from recallkit.llm.documents import concat_bytes, select_text_bytes
from recallkit.llm.packing_plan import LENGTH_GROUPS, plan_packing, iter_slots
from recallkit.llm.tokenizing import ENCODER_SLICE_BYTES, tokenizer_per_worker
from recallkit.session import create_local_dataframe
from recallkit.storage.scratch import materialize

_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, first_offset bigint, per_sequence bigint"


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and return (doc_id, piece, start, length, ids) for each chunk.

    Documents longer than `capacity` are split from the end, so only the first chunk can be shorter than `capacity`.
    A null or empty text produces one chunk containing only `end_id`. `ids` are little-endian unsigned 32-bit integers.
    """
    encoder = tokenizer_per_worker(docs.sparkSession, tokenizer_path)

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, ENCODER_SLICE_BYTES):
            ids, bounds = encoder.get().encode(batch["text"], end_id)
            chunk_bounds = lengths_to_bounds(-(-np.diff(bounds) // capacity))
            doc_indices = bounds_to_row_indices(chunk_bounds)
            chunk_indices = np.arange(chunk_bounds[-1])
            remaining_chunks = chunk_bounds[doc_indices + 1] - chunk_indices - 1
            split_offsets = np.append(
                0, bounds[doc_indices + 1] - remaining_chunks * capacity
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": (chunk_indices - chunk_bounds[doc_indices]).astype(np.int32),
                "start": split_offsets[:-1] - bounds[doc_indices],
                "length": np.diff(split_offsets),
                "ids": to_binary_array(ids, split_offsets),
            }
            yield pa.record_batch(columns)

    return select_text_bytes(docs).mapInArrow(
        chunk, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def pack(chunks: DataFrame, capacity: int, groups: int = LENGTH_GROUPS) -> DataFrame:
    """Bin-pack rows into sequences without gaps, assigning each row a `sequence_id` and an `offset` within it.

    Only `length` is read, and it must be between 1 and `capacity`; other columns are passed through. Every row gets
    its own slot, including duplicates. Packing is planned globally from a length histogram of at most `capacity`
    entries. The n-th chunk of each length is then assigned to the n-th slot planned for that length.
    """
    numbered = chunks.select(
        zeroifnull("length").cast("bigint").alias("length"),
        spark_partition_id().alias("task"),
        monotonically_increasing_id().alias("serial"),
        struct("*").alias("row"),
    )
    # Materialize so that a task retry cannot change the row numbering.
    materialized = materialize(numbered)
    counts = materialize(materialized.groupBy("length", "task").count())
    histogram = dict(counts.groupBy("length").sum("count").collect())
    # The plan adds only a few layouts per distinct length, so this table's size is bounded by the capacity alone.
    slots = create_local_dataframe(
        chunks.sparkSession,
        iter_slots(plan_packing(histogram, capacity, groups)),
        _SLOT_SCHEMA,
    )

    # Rank in two stages so no window holds more than one task's chunks, even when lengths are skewed.
    task_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - col("count")
    local_rank = (
        row_number().over(Window.partitionBy("length", "task").orderBy("serial")) - 1
    )
    with_offsets = materialized.join(
        counts.withColumn("earlier", task_offset), ["length", "task"]
    )
    ranked = with_offsets.withColumn("rank", col("earlier") + local_rank)

    assigned = ranked.join(broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    sequence_id = expr("first_sequence + (rank - first_rank) DIV per_sequence")
    offset = expr("first_offset + (rank - first_rank) % per_sequence * length")
    row = col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into (sequence_id, doc_ids, offsets, ids), with one array element per chunk."""
    grouped = packed_chunks.groupBy("sequence_id").agg(
        array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        concat_bytes(col("pieces.ids")).alias("ids"),
    )
