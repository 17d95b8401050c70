"""Exact deduplication against a persistent index of text digests."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, translate, unhex

from recallkit.llm.documents import filter_by_keys, row_key
from recallkit.session import shuffle_partitions
from recallkit.storage.files import Folder
from recallkit.storage.scratch import materialize

_LAYOUT_FILE = "layout.json"


def text_digest() -> Column:
    """Return the 32-byte SHA-256 of `text` in UTF-8 after lowercasing A-Z. Null is treated as empty."""
    lowercased = translate(coalesce("text", lit("")), ascii_uppercase, ascii_lowercase)
    return unhex(sha2(lowercased, 256))


class DigestIndex:
    """An index of (digest, keep_id) for each distinct text ingested, stored as Parquet bucketed and sorted by digest.

    Joins against the index are sort-merge joins that shuffle only the new rows. All state is stored in the index
    directory, so any later session can open it without a metastore. `buckets` applies only when the index is
    created; choose it for the expected final size. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self._spark = spark
        folder = Folder(spark, location)
        if not folder.holds(_LAYOUT_FILE):
            folder.create_text(
                _LAYOUT_FILE,
                json.dumps({"buckets": buckets or shuffle_partitions(spark)}),
            )
        self.buckets: int = json.loads(folder.read_text(_LAYOUT_FILE))["buckets"]
        self._files = f"{folder.uri}/digests"

    def entries(self) -> DataFrame:
        """Return the current index entries."""
        with self._table() as table_name:
            return self._spark.table(table_name).hint("merge")

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index."""
        return df.join(self.entries(), "digest", "left_anti")

    def admit(self, docs: DataFrame) -> DataFrame:
        """Index a batch's new texts and return (key, doc_id, keep_id, group_size, kept, digest) for every row.

        An already indexed text retains its `keep_id`. For a new text, the row with the largest id is kept.
        `group_size` is the number of rows in this batch with that text. The operation is idempotent, so a failed
        job can safely be retried.

        Null and empty texts form one group. Null ids sort below all others. Duplicate rows are all counted and get
        the same result. An empty batch returns no rows.
        """
        digests = materialize(
            docs.select(row_key().alias("key"), text_digest().alias("digest"))
        )
        stats = digests.groupBy("digest").agg(
            F.max("key.doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        groups = materialize(stats)
        self._append(self.unseen(groups.select("digest", "keep_id")))
        # Materialize so both sides of the final join are plain shuffles, which lets Spark split skewed partitions.
        canonical = materialize(groups.drop("keep_id").join(self.entries(), "digest"))
        is_kept = col("key.doc_id").eqNullSafe(col("keep_id")).alias("kept")
        return digests.join(canonical, "digest").select(
            "key", "key.doc_id", "keep_id", "group_size", is_kept, "digest"
        )

    def _append(self, entries: DataFrame) -> None:
        with self._table() as table_name:
            entries.repartition(self.buckets, "digest").write.insertInto(table_name)

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Temporarily register the index files as an external table and yield its name.

        Spark reads bucketing metadata only from the catalog. Dropping the table does not delete the files.
        """
        table_name = f"digest_index_{uuid4().hex}"
        location = self._files.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE EXTERNAL TABLE {table_name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def deduplicate_with_index(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add the documents to the index and return the deduplicated rows with all their columns."""
    return filter_by_keys(docs, index.admit(docs).filter("kept").select("key"))
