"""Store a corpus as a single stream of token ids, in grammar-compressed shards that support random access.

The folder contains Parquet files under `shards`, with one row per shard, and `manifest.json`, which is written last.
Each write task produces one *part*: a range partition of doc ids. The manifest records each part's stream offset.

| Column | Content |
| --- | --- |
| `part`, `start`, `n_tokens` | The shard's partition id, its offset within that partition, and its token count |
| `doc_ids`, `doc_lengths` | The shard's documents, in order; no document spans two shards |
| `first_rule`, `rules`, `rule_lengths`, `sequence` | The shard's `Grammar` |

The three binary columns hold little-endian 32-bit integers split into byte planes (all first bytes, then all second
bytes and so on), so that the unused high bytes take almost no space after compression.
"""

import json
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from recallkit.llm.arrays import to_binary_array, lengths_to_bounds, small_batches
from recallkit.llm.documents import select_text_bytes
from recallkit.llm.grammar import Grammar, compress
from recallkit.llm.tokenizing import (
    ENCODER_SLICE_BYTES,
    TOKEN_ID,
    WordwiseEncoder,
    tokenizer_per_worker,
)
from recallkit.storage.files import Folder

SHARD_TOKENS = 1 << 19

_MANIFEST_FILE = "manifest.json"
_SHARD_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "first_rule": pa.int32(),
        "rules": pa.binary(),
        "rule_lengths": pa.binary(),
        "sequence": pa.binary(),
    }
)
# Parquet's defaults assume small rows, and would buffer a hundred shards before checking their size.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_tokens(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenStore":
    """Tokenize every document, append `end_id`, and write the token ids to a new folder in ascending doc_id order.

    A shard is flushed after the first document that brings it to at least `shard_tokens`. A null or empty text is
    encoded as just `end_id`. Null doc ids sort first, and rows with the same doc_id are stored consecutively in a
    deterministic order. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    folder = Folder(spark, location)
    encoder = tokenizer_per_worker(spark, tokenizer_path)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _iter_shards(
            _encode_documents(batches, encoder.get(), end_id), shard_tokens
        )

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        select_text_bytes(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = sorted_docs.mapInArrow(
        compress_partition, from_arrow_schema(_SHARD_SCHEMA)
    ).withColumn("part", spark_partition_id())
    shards.write.options(**_WRITE_OPTIONS).parquet(f"{folder.uri}/shards")

    size_by_part = dict(_read_shards(folder).groupBy("part").sum("n_tokens").collect())
    sizes = (
        size_by_part.get(part, 0) for part in range(max(size_by_part, default=-1) + 1)
    )
    folder.create_text(
        _MANIFEST_FILE,
        json.dumps({"end_id": end_id, "part_bounds": [0, *accumulate(sizes)]}),
    )
    return TokenStore(spark, location)


class TokenStore:
    """Reader for a completed `write_tokens` folder. Token ids are read as little-endian unsigned 32-bit integers."""

    def __init__(self, spark: SparkSession, location: str):
        folder = Folder(spark, location)
        self._part_bounds = np.array(
            json.loads(folder.read_text(_MANIFEST_FILE))["part_bounds"]
        )
        self.n_tokens = int(self._part_bounds[-1])
        self.shards = _read_shards(folder)

    def documents(self) -> DataFrame:
        """Return (doc_id, start, n_tokens, ids) for every document, where `start` is its offset in the token stream."""
        part_bounds = self._part_bounds

        def decompress_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _rows(batches):
                bounds = lengths_to_bounds(shard["doc_lengths"])
                columns = {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": part_bounds[shard["part"]] + shard["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary_array(
                        _grammar_from_shard(shard).expand().astype(TOKEN_ID), bounds
                    ),
                }
                yield pa.record_batch(columns)

        return self.shards.mapInArrow(
            decompress_shards,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Return (start, ids) for the token range [start, stop), with one row per overlapping shard.

        Other partitions are pruned using Parquet statistics, and only the rules covering the range are expanded.
        """
        part_bounds = self._part_bounds
        first_part, last_part = (
            np.searchsorted(part_bounds, [start, stop - 1], "right") - 1
        ).tolist()

        def extract_range(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _rows(batches):
                shard_offset = int(part_bounds[shard["part"]]) + shard["start"]
                local_start = max(start - shard_offset, 0)
                local_stop = min(stop - shard_offset, shard["n_tokens"])
                if local_start < local_stop:
                    ids = (
                        _grammar_from_shard(shard)
                        .extract(local_start, local_stop)
                        .astype(TOKEN_ID)
                    )
                    yield pa.record_batch(
                        {"start": [shard_offset + local_start], "ids": [ids.tobytes()]}
                    )

        shards = self.shards.where(col("part").between(first_part, last_part)).drop(
            "doc_ids", "doc_lengths"
        )
        return shards.mapInArrow(extract_range, "start bigint, ids binary")


def _read_shards(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(
        from_arrow_schema(_SHARD_SCHEMA).add("part", "integer")
    ).parquet(f"{folder.uri}/shards")


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: WordwiseEncoder, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in small_batches(batches, ENCODER_SLICE_BYTES):
        ids, bounds = encoder.encode(batch["text"], end_id)
        yield from zip(batch["doc_id"].to_pylist(), np.split(ids, bounds[1:-1]))


def _iter_shards(
    documents: Iterable[tuple[int | None, np.ndarray]], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    pending, start, end = [], 0, 0
    for doc_id, ids in documents:
        pending.append((doc_id, ids))
        end += len(ids)
        if end - start >= shard_tokens:
            yield _build_shard(pending, start)
            pending, start = [], end
    if pending:
        yield _build_shard(pending, start)


def _build_shard(
    documents: list[tuple[int | None, np.ndarray]], start: int
) -> pa.RecordBatch:
    doc_ids, encoded_docs = zip(*documents)
    ids = np.concatenate(encoded_docs)
    grammar = compress(ids)
    binary_columns = map(
        _to_byte_planes, (grammar.rules, grammar.rule_lengths, grammar.sequence)
    )
    row = [
        start,
        len(ids),
        doc_ids,
        list(map(len, encoded_docs)),
        grammar.first_rule,
        *binary_columns,
    ]
    return pa.record_batch([[value] for value in row], schema=_SHARD_SCHEMA)


def _grammar_from_shard(shard: dict) -> Grammar:
    rules, rule_lengths, sequence = (
        _from_byte_planes(shard[name]) for name in ("rules", "rule_lengths", "sequence")
    )
    return Grammar(shard["first_rule"], rules.reshape(-1, 2), rule_lengths, sequence)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _to_byte_planes(numbers: np.ndarray) -> bytes:
    return numbers.astype("<i4").ravel().view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.ravel().view("<i4")
