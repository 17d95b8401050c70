"""Approximate nearest neighbour search by cosine similarity, using rotated one-bit codes (Gao and Long, 2024).

Each vector is encoded as the sign bits of its randomly rotated residual from the centroid. With three correction
scalars, the code gives an unbiased estimate of any inner product and an error bound for that estimate. Only vectors
that could be in the top k under that bound are reranked by exact cosine similarity.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    desc,
    exists,
    explode,
    forall,
    hypot,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
)

from recallkit.llm.arrays import concat_ranges, run_bounds
from recallkit.storage.scratch import materialize

# The error bound, in standard deviations of the estimate.
CONFIDENCE = 2.5
# Low-dimensional vectors are rotated into this many dimensions, since the error scales as 1 / sqrt(code length).
MIN_BITS = 256

_BLOCK_COMPONENTS = 1 << 22
_ESTIMATES_PER_BATCH = 1 << 20
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Quantizer:
    """A one-bit quantizer defined by the centroid of the unit vectors and a random rotation with orthonormal rows."""

    centre: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: np.ndarray) -> dict[str, np.ndarray | list[bytes]]:
        """Return each vector's bit-packed `code` and its `scale`, `shift` and `error` correction scalars."""
        residuals = _l2_normalize(vectors) - self.centre
        rotated = residuals @ self.rotation
        bits = self.rotation.shape[1]
        squared_norm = (rotated**2).sum(axis=1)
        scale = squared_norm / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        return {
            "code": list(map(bytes, np.packbits(rotated > 0, axis=1))),
            "scale": scale.astype(np.float32),
            "shift": (residuals @ self.centre).astype(np.float32),
            "error": np.sqrt(
                np.maximum(bits * scale**2 - squared_norm, 0) / (bits - 1)
            ).astype(np.float32),
        }

    def estimator(self, encoded: pa.Table):
        """Return a function that estimates queries' cosine similarities to `encoded`, with standard deviations."""
        packed = np.frombuffer(b"".join(encoded["code"].to_pylist()), np.uint8).reshape(
            len(encoded), -1
        )
        scale, shift, error = (
            encoded[name].to_numpy() for name in ("scale", "shift", "error")
        )
        scaled_signs = np.where(np.unpackbits(packed, axis=1).T, scale, -scale)

        def estimate(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            normalized = _l2_normalize(queries)
            rotated = ((normalized - self.centre) @ self.rotation).astype(np.float32)
            cosines = (
                rotated @ scaled_signs
                + shift
                + (normalized @ self.centre).astype(np.float32)[:, None]
            )
            return cosines, np.outer(np.linalg.norm(rotated, axis=1), error)

        return estimate


@dataclass(frozen=True)
class VectorIndex:
    """Materialized (vec_id, embedding, code, scale, shift, error, serial) rows and the quantizer that encoded them."""

    rows: DataFrame
    quantizer: Quantizer

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = CONFIDENCE,
        block_rows: int | None = None,
    ) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for up to `k` nearest neighbours found for each valid query.

        `score` is the double-precision cosine similarity of the original vectors, and ties go to the smaller id.
        Rows with the same id as the query are excluded. Duplicate rows count separately, as candidates and queries.

        Index rows and queries are hash-partitioned into blocks of about `block_rows`, and each pair of blocks (a
        tile) is searched independently. This bounds memory and avoids key skew, but scans every code.
        """
        quantizer = self.quantizer
        valid_queries = _materialize_with_serial(filter_valid_vectors(queries))
        block_rows = block_rows or _BLOCK_COMPONENTS // quantizer.rotation.shape[1]
        n_query_blocks = max(ceil(valid_queries.count() / block_rows), 1)
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        n_row_blocks = max(
            ceil(self.rows.count() / block_rows), ceil(parallelism / n_query_blocks)
        )

        def search_tile(rows: pa.Table, query_rows: pa.Table) -> pa.Table:
            return _search_tile(quantizer, rows, query_rows, k, confidence)

        row_tiles = _group_into_tiles(
            self.rows, "row_block", n_row_blocks, "query_block", n_query_blocks
        )
        query_tiles = _group_into_tiles(
            valid_queries, "query_block", n_query_blocks, "row_block", n_row_blocks
        )
        schema = "serial bigint, query_id bigint, vec_id bigint, score double"
        candidates = row_tiles.cogroup(query_tiles).applyInArrow(search_tile, schema)
        rank = row_number().over(
            Window.partitionBy("serial").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return (vec_id, embedding), dropping null ids and vectors that are null, zero or not all finite numbers."""
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda component: component != 0)
    )
    return vectors.filter(is_valid).select(col("vec_id").cast("bigint"), "embedding")


def build_index(vectors: DataFrame, seed: int = 0) -> VectorIndex:
    """Quantize and index the vectors that pass `filter_valid_vectors`. Shorter vectors are treated as zero-padded."""
    valid_vectors = filter_valid_vectors(vectors)
    norm = aggregate("embedding", lit(0.0), hypot)
    components = valid_vectors.withColumn("length", norm).select(
        "length", posexplode("embedding")
    )
    means = components.groupBy("pos").agg(avg(col("col") / col("length"))).collect()
    centre = np.array([mean for _, mean in sorted(means)] or [0.0])
    bits = max(MIN_BITS, 64 * ceil(len(centre) / 64))
    quantizer = Quantizer(
        centre,
        np.linalg.qr(
            np.random.default_rng(seed).standard_normal((bits, len(centre)))
        ).Q.T,
    )

    def encode_batches(batches):
        for batch in batches:
            codes = quantizer.encode(_to_scaled_matrix(batch["embedding"], len(centre)))
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "embedding": batch["embedding"], **codes}
            )

    schema = f"{valid_vectors.schema.toNullable().toDDL()}, code binary, scale float, shift float, error float"
    return VectorIndex(
        _materialize_with_serial(valid_vectors.mapInArrow(encode_batches, schema)),
        quantizer,
    )


def _materialize_with_serial(df: DataFrame) -> DataFrame:
    return materialize(df.withColumn("serial", monotonically_increasing_id()))


def _group_into_tiles(
    df: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
):
    bucketed = df.withColumn(block_col, pmod(F.hash("serial"), lit(n_blocks)))
    replicated = bucketed.withColumn(
        other_block_col, explode(sequence(lit(0), lit(n_other_blocks - 1)))
    )
    return replicated.groupBy("row_block", "query_block")


def _search_tile(
    quantizer: Quantizer,
    rows: pa.Table,
    query_rows: pa.Table,
    k: int,
    confidence: float,
) -> pa.Table:
    ids = rows["vec_id"].to_numpy()
    query_ids = query_rows["vec_id"].to_numpy()
    dimensions = len(quantizer.centre)
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(rows) and len(query_rows):
        vectors, queries = (
            _to_scaled_matrix(t["embedding"].combine_chunks(), dimensions)
            for t in (rows, query_rows)
        )
        estimate = quantizer.estimator(rows)
        batch_size = max(_ESTIMATES_PER_BATCH // len(rows), 1)
        for start in range(0, len(query_rows), batch_size):
            batch = slice(start, start + batch_size)
            cosines, stddevs = estimate(queries[batch])
            cosines[query_ids[batch, None] == ids] = -np.inf
            query, row, score = _rerank(
                queries[batch],
                vectors,
                cosines,
                confidence * stddevs + _ROUNDING_TOLERANCE,
                k,
            )
            order = np.lexsort((ids[row], -score, query))
            bounds = run_bounds(query)
            top_k = order[concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), k))]
            results.append((start + query[top_k], row[top_k], score[top_k]))
    query, row, score = map(np.concatenate, zip(*results))
    serial = query_rows["serial"].to_numpy()[query]
    return pa.table(
        {
            "serial": serial,
            "query_id": query_ids[query],
            "vec_id": ids[row],
            "score": score,
        }
    )


def _rerank(
    queries: np.ndarray,
    vectors: np.ndarray,
    estimates: np.ndarray,
    errors: np.ndarray,
    k: int,
):
    """Return (query index, row index, exact cosine) for every row whose upper bound reaches the query's cutoff.

    The cutoff is the k-th best exact cosine among the `2 * k` rows with the highest estimates.
    """
    n_top = min(2 * k, len(vectors))
    top_rows = np.argpartition(estimates, -n_top, axis=1)[:, -n_top:]
    exact = _cosine_similarities(
        queries, vectors, np.repeat(np.arange(len(queries)), n_top), top_rows.ravel()
    ).reshape(-1, n_top)
    exact[np.isneginf(np.take_along_axis(estimates, top_rows, axis=1))] = -np.inf
    cutoff = np.sort(exact, axis=1)[:, -min(k, n_top), None]
    query, row = np.nonzero((estimates + errors >= cutoff) & np.isfinite(estimates))
    return query, row, _cosine_similarities(queries, vectors, query, row)


def _cosine_similarities(
    queries: np.ndarray, vectors: np.ndarray, query: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity for each (query, row) index pair.

    Uses per-pair sums instead of a matrix product, so equal vectors get bit-identical scores in every task.
    """
    cosines = np.empty(len(query))
    step = max(_ESTIMATES_PER_BATCH // vectors.shape[1], 1)
    for start in range(0, len(query), step):
        a = queries[query[start : start + step]]
        b = vectors[row[start : start + step]]
        cosines[start : start + step] = (a * b).sum(axis=1) / (
            np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
        )
    return cosines


def _to_scaled_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Convert embeddings to a zero-padded float64 matrix with one row per vector.

    Each row is scaled by a power of two, which is exact and keeps its squared norm from overflowing or underflowing.
    """
    lengths = embeddings.value_lengths().to_numpy()
    if lengths.max() > dimensions:
        raise ValueError(f"a query has more than the index's {dimensions} dimensions")
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = embeddings.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
