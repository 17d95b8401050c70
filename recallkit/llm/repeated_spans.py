"""Remove every long byte sequence that occurs more than once in a corpus (Lee et al., 2022) using suffix sorting.

A single suffix array would be many times the size of the corpus. Instead, Spark partitions the suffixes into q-gram
buckets so that suffixes sharing their first `window` bytes are co-located, and tasks sort each bucket independently:

1. Split the texts into passages, each containing windows from a single bucket; see `anchors`.
2. Skip buckets whose q-gram occurs as an anchor only once, since they cannot contain duplicate windows. This
   filters out most of a corpus.
3. Deduplicate identical passages and weight them by occurrence count, so a heavily duplicated text costs no more
   to sort than two copies.
4. Sort the suffixes of the passages in each task; see `bucket_refinement`. A window is repeated if the total weight
   of the windows sharing its final bucket pointer is greater than one.
5. Salt oversized buckets to split them across tasks. These tasks also emit a digest of each distinct window,
   which is used to detect duplicates across tasks.

Bytes are compared exactly, except in steps 3 and 5, which assume that 128-bit digests do not collide.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    decode,
    encode,
    flatten,
    get,
    inline,
    is_valid_utf8,
    isnotnull,
    length,
    pmod,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_128_digest

from recallkit.llm.anchors import find_passages
from recallkit.llm.arrays import (
    lengths_to_bounds,
    flatten_binary_array,
    concat_ranges,
    bounds_to_row_indices,
    run_bounds,
    iter_row_slices,
    small_batches,
)
from recallkit.llm.bucket_refinement import sort_suffixes
from recallkit.llm.documents import KEY_TYPE, to_keyed_rows, deduplicate_by, text_bytes
from recallkit.llm.intermediates import keeps_only_its_result
from recallkit.storage.scratch import materialize

WINDOW = 200
MAX_BUCKET_BYTES = 1 << 20

# Buckets are independent, so sort them in small blocks that fit in the CPU cache.
_BLOCK_BYTES = 1 << 15
_PASSAGE_SCHEMA = f"key {KEY_TYPE}, start int, length int, bucket bigint, n_anchors int, digest binary"
_MATCH_SCHEMA = "digest binary, first int, stop int, witness binary, repeated boolean, undecided boolean"


def split_on_repeated_spans(
    docs: DataFrame, window: int = WINDOW, max_bucket_bytes: int = MAX_BUCKET_BYTES
) -> DataFrame:
    """Return (row, spans, kept) for each row: the row as a struct, its removed byte ranges and the remaining pieces.

    A byte of the UTF-8 text is removed if it falls within a sequence of `window` bytes that also occurs at another
    position, in the same document or a different one. All occurrences are removed. `spans` holds the maximal
    (start, stop) ranges in ascending order, and `kept` holds the binary pieces before, between and after them.
    Nothing is removed from null, empty or short texts. Duplicate rows count as repeats of each other. IDs may be
    null or duplicated.
    """
    keyed_df = to_keyed_rows(docs)
    text = text_bytes("row.text")
    spans_df = _find_repeated_spans(
        keyed_df.select("key", text.alias("text")), window, max_bucket_bytes
    )
    annotated_df = keyed_df.join(spans_df, "key", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    return annotated_df.select(
        "row", "spans", _pieces_between(text, col("spans")).alias("kept")
    )


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove the spans found by `split_on_repeated_spans` from `text`, preserving all other columns.

    Partially removed characters are dropped entirely, as are documents whose text is completely removed.
    """
    split_df = split_on_repeated_spans(docs, window)
    remaining_text = array_join(transform("kept", _trim_partial_characters), "")
    text = when(size("spans") == 0, col("row.text")).otherwise(remaining_text)
    cleaned_df = split_df.select(
        "spans", col("row").withField("text", text).alias("row")
    )
    return cleaned_df.filter("size(spans) = 0 OR row.text <> ''").select("row.*")


@keeps_only_its_result
def _find_repeated_spans(
    texts: DataFrame, window: int, max_bucket_bytes: int
) -> DataFrame:
    """Return (key, spans) for the texts that contain at least one repeated span."""
    occurrences_df = _find_candidate_passages(texts, window)
    distinct_df = _deduplicate_passages(occurrences_df, max_bucket_bytes)
    # Each collected array, here and below, is limited to the passages of a single text.
    grouped_df = distinct_df.groupBy("key").agg(
        collect_list(struct(*distinct_df.drop("key").columns)).alias("wanted")
    )
    passages_df = (
        deduplicate_by(texts, "key")
        .join(grouped_df, "key")
        .select(inline(_with_span_bytes(col("wanted"), col("text"))))
    )
    repeats_df = materialize(
        _find_repeats_in_passages(passages_df.drop("start", "length"), window)
    )

    span = struct(
        (col("start") + col("first")).alias("start"),
        (col("start") + col("stop")).alias("stop"),
    )
    spans_df = (
        occurrences_df.join(repeats_df, "digest")
        .groupBy("key")
        .agg(sort_array(collect_set(span)).alias("spans"))
    )
    return spans_df.select("key", _merge_spans(col("spans")).alias("spans"))


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Materialize (key, start, length, bucket, digest) for the passages that may contain a repeated window."""
    passages_df = texts.mapInArrow(
        partial(_extract_passages, window=window), _PASSAGE_SCHEMA
    )
    # Computing the passages twice is cheaper than materializing all of them.
    bucket_sizes_df = passages_df.groupBy("bucket").agg(
        F.sum("n_anchors").alias("size")
    )
    candidate_buckets_df = materialize(
        bucket_sizes_df.filter("size > 1").select("bucket")
    )
    return materialize(
        passages_df.drop("n_anchors").join(candidate_buckets_df, "bucket", "left_semi")
    )


def _deduplicate_passages(
    occurrences_df: DataFrame, max_bucket_bytes: int
) -> DataFrame:
    """Return one row per distinct passage with its count (`weight`) and whether its bucket is salted (`spread`)."""
    representative = F.min(struct("key", "start", "length", "bucket")).alias("example")
    weighted_df = occurrences_df.groupBy("digest").agg(
        count("*").alias("weight"), representative
    )
    distinct_df = materialize(weighted_df.select("digest", "weight", "example.*"))
    task_counts_df = distinct_df.groupBy("bucket").agg(
        ceil(F.sum("length") / max_bucket_bytes).alias("tasks")
    )
    joined_df = distinct_df.join(
        materialize(task_counts_df.filter("tasks > 1")), "bucket", "left"
    )
    salted_bucket = xxhash64("bucket", pmod(xxhash64("digest"), "tasks"))
    return joined_df.withColumns(
        {"bucket": salted_bucket, "spread": isnotnull("tasks")}
    ).drop("tasks")


def _find_repeats_in_passages(passages_df: DataFrame, window: int) -> DataFrame:
    """Return (digest, first, stop) for the byte ranges covered by repeated windows in each passage."""
    partitioned_df = passages_df.repartition("bucket").sortWithinPartitions("bucket")
    matches_df = partitioned_df.mapInArrow(
        partial(_find_repeated_windows, window=window), _MATCH_SCHEMA
    )
    is_repeated = col("repeated") | col("undecided") & (
        count("*").over(Window.partitionBy("witness")) > 1
    )
    return (
        matches_df.withColumn("repeated", is_repeated)
        .filter("repeated")
        .select("digest", "first", "stop")
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping sorted spans. They cover distinct windows, so their stops are also sorted."""
    starts = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > get(spans, i - 1)["stop"])
    )
    stops = F.filter(
        spans,
        lambda span, i: (i == size(spans) - 1)
        | (span["stop"] < get(spans, i + 1)["start"]),
    )
    return zip_with(
        starts, stops, lambda first, last: first.withField("stop", last["stop"])
    )


def _pieces_between(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], length(text))
    gaps = zip_with(
        starts,
        stops,
        lambda start, stop: struct(
            start.alias("start"), (stop - start).alias("length")
        ),
    )
    return _with_span_bytes(gaps, text)["text"]


def _with_span_bytes(spans: Column, text: Column) -> Column:
    """Add a `text` field with the corresponding bytes to each (start, length) struct in an array."""

    def extract_spans(full_text: Column) -> Column:
        return transform(
            spans,
            lambda span: span.withField(
                "text", substring(full_text, span["start"] + 1, span["length"])
            ),
        )

    # Bind the text to a lambda argument so it is read once. Otherwise Spark would copy the full text for every span.
    return flatten(transform(array(text), extract_spans))


def _trim_partial_characters(piece: Column) -> Column:
    """Decode UTF-8 bytes to a string, dropping incomplete characters at either end."""
    partial_char_pattern = r"\A[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
    trimmed = encode(
        regexp_replace(decode(piece, "ISO-8859-1"), partial_char_pattern, ""),
        "ISO-8859-1",
    )
    return (
        when(is_valid_utf8(piece.cast("string")), piece)
        .otherwise(trimmed)
        .cast("string")
    )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        data, bounds = flatten_binary_array(batch["text"])
        # Shorter q-grams produce fewer passages, but more of them share a bucket by chance.
        passages = find_passages(data, bounds, window, gram=max(window // 4, 1))
        columns = {
            "key": batch["key"].take(passages.text),
            "start": (passages.start - bounds[passages.text]).astype(np.int32),
            "length": passages.length.astype(np.int32),
            "bucket": passages.bucket,
            "n_anchors": passages.n_anchors.astype(np.int32),
            "digest": _hash_byte_ranges(
                data, passages.start, passages.start + passages.length
            ),
        }
        yield pa.record_batch(columns)


def _find_repeated_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit each run of repeated windows and, for salted buckets, one digest (`witness`) per distinct window."""
    for passages in _rebatch_by_bucket(batches):
        data, bounds = flatten_binary_array(passages["text"])
        weights = passages["weight"].to_numpy()
        is_salted = passages["spread"].to_numpy(zero_copy_only=False)
        pointers = np.empty(len(data), np.int64)
        bucket_bounds = bounds[run_bounds(passages["bucket"].to_numpy())]
        for block in iter_row_slices(bucket_bounds, _BLOCK_BYTES):
            low, high = bucket_bounds[list(block)]
            pointers[low:high] = low + sort_suffixes(data[low:high], window)[1]

        n_windows = np.diff(bounds) - window + 1
        starts = concat_ranges(bounds[:-1], n_windows)
        passage_indices = bounds_to_row_indices(lengths_to_bounds(n_windows))
        pointers = pointers[starts]
        is_repeated = np.bincount(pointers, weights[passage_indices])[pointers] > 1

        run_offsets = run_bounds(passage_indices, is_repeated)
        first, last = (
            endpoints[is_repeated[run_offsets[:-1]]]
            for endpoints in (run_offsets[:-1], run_offsets[1:] - 1)
        )
        salted_indices = np.flatnonzero(is_salted[passage_indices])
        distinct_indices = salted_indices[
            np.unique(pointers[salted_indices], return_index=True)[1]
        ]
        is_repeated_run = np.repeat([True, False], [len(first), len(distinct_indices)])
        first = np.concatenate([first, distinct_indices])
        last = np.concatenate([last, distinct_indices])
        columns = {
            "digest": passages["digest"].take(passage_indices[first]),
            "first": (starts[first] - bounds[passage_indices[first]]).astype(np.int32),
            "stop": (starts[last] + window - bounds[passage_indices[first]]).astype(
                np.int32
            ),
            "witness": _hash_byte_ranges(data, starts[first], starts[last] + window),
            "repeated": is_repeated_run,
            "undecided": ~is_repeated[first],
        }
        yield pa.record_batch(columns)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by bucket into small batches without splitting a bucket across batches."""
    pending = []
    for batch in small_batches(batches):
        rows = pa.concat_batches([*pending, batch])
        last_bucket_start = run_bounds(rows["bucket"].to_numpy())[-2]
        pending = [rows[last_bucket_start:]]
        if last_bucket_start:
            yield rows[:last_bucket_start]
    yield from pending


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    view = memoryview(data)
    return pa.array(
        [
            xxh3_128_digest(view[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        ],
        pa.binary(),
    )
