"""Test corpora and helpers for the text operators. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import table

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Ünï çødé 漢字 😀",
    "\x00\x1f",
    "a" * 300_000,
    "one two three " * 40_000,
]


def create_docs_df(spark, texts):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, DOCS_SCHEMA, list(enumerate(texts)))


def generate_words(seed, num_words, vocabulary=5000):
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def collect_by_doc_id(df, column):
    """Collect `column` into a dict keyed by `doc_id`."""
    return dict(df.select("doc_id", column).collect())


def read_stored_rows(data_dir, name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
