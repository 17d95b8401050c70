"""Build packed training sequences from raw documents: filter by quality, deduplicate three ways, tokenize and pack.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes all rows of `docs`. All but
the last preserve the input columns. Null text is treated as empty, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, zeroifnull

from recallkit.llm.digest_index import DigestIndex, deduplicate_with_index
from recallkit.llm.jaccard_join import drop_near_duplicates
from recallkit.llm.packing import assemble_sequences, chunk_documents, pack
from recallkit.llm.queries import (
    PACKING_END_ID,
    SEQUENCE_TOKENS,
    TOKENIZER_FILE,
    quality_model,
    read_corpus,
)
from recallkit.llm.repeated_spans import remove_repeated_spans
from recallkit.llm.tokenizing import vocabulary_path
from recallkit.session import build_session
from recallkit.storage.scratch import materialize, new_scratch_location


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`."""
    return quality_model(spark, sf_dir).accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest doc_id."""
    return deduplicate_with_index(docs, DigestIndex(spark, new_scratch_location(spark)))


def drop_similar_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte span, recompute `n_chars`, and drop documents whose text is entirely removed."""
    deduped_df = remove_repeated_spans(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", zeroifnull(length("text")).cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset) for each document chunk.

    `assemble_sequences` concatenates the chunks into one row per sequence.
    """
    chunks_df = chunk_documents(
        docs, vocabulary_path(TOKENIZER_FILE), PACKING_END_ID, SEQUENCE_TOKENS
    )
    return pack(chunks_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_similar_documents),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the sequences as Parquet")
    options = parser.parse_args()
    assemble_sequences(run(build_session(), options.data)).write.parquet(options.output)


if __name__ == "__main__":
    main()
