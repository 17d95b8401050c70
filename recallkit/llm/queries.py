"""Full-table corpus jobs that read from a data directory. Large output values are returned as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lower, sha2, size

from recallkit.llm.byte_bpe import ByteBpe
from recallkit.llm.digest_index import DigestIndex
from recallkit.llm.documents import concat_bytes, text_bytes
from recallkit.llm.jaccard_join import similarity_groups
from recallkit.llm.neighbours import build_index
from recallkit.llm.packing import chunk_documents, pack
from recallkit.llm.quality import QUALITY_THRESHOLD, QualityModel, fit_quality_model
from recallkit.llm.repeated_spans import split_on_repeated_spans
from recallkit.llm.token_counts import UnigramVocabulary, count_tokens
from recallkit.llm.token_store import write_tokens
from recallkit.llm.tokenizing import vocabulary_path
from recallkit.sources.tables import table_path
from recallkit.storage.scratch import new_scratch_location

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
STORE_END_ID = 2
PACKING_END_ID = 0
SEQUENCE_TOKENS = 2048
QUERY_ID_DIVISOR = 50
NEIGHBOURS = 5


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 over five-word shingles."""
    groups = similarity_groups(read_corpus(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "copy_of")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return build_index(vectors).search(
        vectors.filter(col("vec_id") % QUERY_ID_DIVISOR == 0), NEIGHBOURS
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring ASCII case."""
    dedup_results = DigestIndex(spark, new_scratch_location(spark)).admit(
        read_corpus(spark, data_dir, "documents")
    )
    return dedup_results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a grammar-compressed token store and read back each document's offset, token count and id checksum."""
    docs = read_corpus(spark, data_dir, "documents")
    store = write_tokens(
        docs, new_scratch_location(spark), vocabulary_path(TOKENIZER_FILE), STORE_END_ID
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's removed and retained bytes after removing all repeated 200-byte substrings."""
    split_docs = split_on_repeated_spans(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    retained_bytes = concat_bytes(col("kept"))
    with_sizes = split_docs.select(
        "row.doc_id",
        length(text_bytes("row.text")).alias("n_bytes"),
        "spans",
        retained_bytes.alias("kept"),
    )
    return with_sizes.select(
        "doc_id",
        col("n_bytes").cast("bigint"),
        (col("n_bytes") - length("kept")).cast("bigint").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning its token count and digests of both results."""
    round_tripped = ByteBpe(spark, vocabulary_path(RANKS_FILE)).round_trip(
        read_corpus(spark, data_dir, "documents")
    )
    return round_tripped.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document, using the SentencePiece vocabulary and its scores as a unigram model."""
    vocabulary = UnigramVocabulary.from_sentencepiece(vocabulary_path(PIECES_FILE))
    return count_tokens(read_corpus(spark, data_dir, "documents"), vocabulary)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a model trained without the held-out labels."""
    docs = read_corpus(spark, data_dir, "documents")
    score = quality_model(spark, data_dir).score()
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of at most 2,048 tokens and return each chunk's position."""
    docs = read_corpus(spark, data_dir, "documents")
    chunks = chunk_documents(
        docs, vocabulary_path(TOKENIZER_FILE), PACKING_END_ID, SEQUENCE_TOKENS
    )
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `conversations` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout split used to evaluate the classifier."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in `data_dir`, excluding the holdout split."""
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_corpus(spark, data_dir, "documents"), labels)
