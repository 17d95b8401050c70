"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from recallkit.session import create_local_dataframe
from recallkit.sources.tables import table_path

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row copy digest count kept spans size shingles score ids start length offset part".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "x",
    "One two",
    "ONE  two\n",
    "it's  they'LL 'd don't\t's 1,000.5 ²³ 007",
    "a  b　 c \n d\x85 e \x1c f​ g",
    "É é ß İ ǅ 한국어 텍스트 日本語 🙂🙂 \U0001f9ea é",
    "nul\x00byte <|endoftext|> ▁marker ﻿�",
    "trailing spaces   ",
    "a" * 700,
    "ab " * 500,
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(num_words))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"e{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case texts, a very long text, boundary and null IDs, a duplicate ID and a duplicate row."""
    duplicate_row = (50, generate_text(50, 80))
    boundary_rows = [
        (-(2**63), generate_text(1, 30)),
        (2**63 - 1, generate_text(2, 60_000)),
        (None, generate_text(3, 70)),
        (None, None),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *boundary_rows,
        duplicate_row,
        duplicate_row,
        (50, generate_text(51, 80)),
    ]


def documents(spark, rows, num_partitions: int = 3):
    """Create a DataFrame from (doc_id, text) rows, adding the `CONFLICTING_COLUMN_NAMES` columns."""
    schema = ", ".join(
        [
            "doc_id bigint",
            "text string",
            *(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES),
        ]
    )
    return create_local_dataframe(
        spark, [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows], schema
    ).repartition(num_partitions)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(table_path(data_dir, name), columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))
