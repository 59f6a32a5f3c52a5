"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

import duckdb
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebook.sources.inputs import create_small_dataframe

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "fingerprint text_hash text_digest digest spans score prediction row count key keys item "
    "item_id start ids n_tokens is_first draw bytes _route a.b"
).split()

# Edge cases for a tokenizer's split pattern, normaliser and special tokens.
TRICKY_FRAGMENTS = [
    *"abeilmrstvdAZ019 \n\t\r.,;:!?'\"-=_<>|\x00\x1c\x7f\x85\xa0   　​",
    *"éßİΣ½٣中😀̸́",
    *[
        "  ",
        "\n\n",
        "'s",
        "'re",
        "'ll",
        "'ve",
        " the",
        "aaaaaaa",
        "-" * 70,
        "0000000",
        "ÃÂÃÂ",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|endof"],
]
tricky_texts = st.lists(st.sampled_from(TRICKY_FRAGMENTS) | st.text(max_size=3)).map(
    "".join
)


def make_text(seed: int, num_words: int) -> str:
    """Generate random words from a vocabulary large enough that two seeds share no shingles."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, very long and duplicate texts with null, negative and duplicate IDs."""
    return [
        (1, make_text(1, 80)),
        (2, None),
        (3, ""),
        (4, " \t\n "),
        (5, make_text(5, 50_000)),
        (6, "Twice the same row."),
        (6, "Twice the same row."),
        (7, make_text(7, 40)),
        (7, make_text(8, 40)),
        (None, make_text(9, 30)),
        (None, make_text(10, 30)),
        (-8, "It's 12 o'clock<|endoftext|>ÇA VA ?\r\n 中文 😀 é  "),
        (9, "t" * 3_001),
        (10, "12345 !!!"),
        (11, make_text(1, 80)),
    ]


def documents(
    spark: SparkSession, rows: Sequence[Sequence], extra_ddl: str = ""
) -> DataFrame:
    """Build a three-partition document DataFrame, adding ``extra_ddl`` and ``CLASHING_COLUMNS``."""
    docs = create_small_dataframe(
        spark, rows, f"doc_id long, text string{extra_ddl}"
    ).repartition(3)
    return docs.select("*", *(F.lit("clash").alias(name) for name in CLASHING_COLUMNS))


def run_duckdb_query(data_dir: str, table: str, query: str) -> list[tuple]:
    """Run a DuckDB query against one Parquet table in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.execute(query).fetchall()
