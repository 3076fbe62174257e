"""Builders for small test corpora. All texts and vectors built here are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.builders import table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
row version host fingerprint component_id place ids spans start length score label kept n_words lines number
findings paragraph occurrences new_text redacted remaining shard vector_id odd.name
""".split()


def make_random_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ren", "tu", "sha", "bé", "on", "di", "vor"),
):
    """Generate a text of `n_words` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(spark, texts, source="host"):
    """Create a documents DataFrame from {doc_id: text} or from (doc_id, text) pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, text, "xx", source, text and len(text) or 0)
            for doc_id, text in pairs
        ],
    )


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


EDGE_CASE_TEXTS = {
    -(2**63): None,
    -1: "",
    0: " \t\r\n\x0b\x0c",
    1: "one",
    2: "Two WORDS",
    3: "É\xa0x\x1cy\x85z\u2028 😀 日本語 \x00 <|endoftext|> #*$%&|<>",
    4: "!!! 123 ???",
    5: "line\nline\n\n \nline\r\nline\r\n",
    6: make_random_text(6, 30_000),
    7: "again " * 20_000,
    8: "x" * 100_000,
    2**63 - 1: make_random_text(6, 120),
}


def make_edge_case_documents(spark):
    """Create documents from `EDGE_CASE_TEXTS` with null metadata, conflicting columns, a duplicate and a null ID."""
    rows = [(doc_id, text, None, None, None) for doc_id, text in make_edge_case_pairs()]
    return with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))


def make_edge_case_pairs():
    return [
        *EDGE_CASE_TEXTS.items(),
        (2**63 - 1, EDGE_CASE_TEXTS[2**63 - 1]),
        (None, make_random_text(9, 80)),
    ]


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def read_texts(folder):
    return {row["doc_id"]: row["text"] for row in read_rows(folder, "documents")}
