"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the previous stage's output and the data directory holding its reference tables.
All stages accept empty input, and columns that are not in the `documents` schema are passed
through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from quayside.llm.decontamination import drop_contaminated
from quayside.llm.jobs import MIN_QUALITY, RECIPE, SOURCE_WEIGHTS, quality_model
from quayside.llm.mixing import mix_documents, assign_cyclic_weights
from quayside.llm.near_duplicates import drop_near_duplicates
from quayside.llm.secret_scan import (
    generate_default_samples,
    redacted,
    train_randomness_model,
)
from quayside.sources.scratch import RollingCheckpoint
from quayside.sources.tables import read_table, read_text_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    The classifier is trained on the labelled documents in `sf_dir`. Null texts are scored as empty
    strings, and duplicate rows get the same score.
    """
    return docs.filter(quality_model(spark, sf_dir).score() >= MIN_QUALITY)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id in each cluster.

    Rows are also deduplicated by id. Null or blank texts and rows with a null id are all kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null texts, empty texts and duplicate rows are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars` where the text changes. All rows are kept, including null texts."""
    text = redacted("text", train_randomness_model(generate_default_samples(docs)))
    n_chars = when(text != col("text"), length(text)).otherwise(col("n_chars"))
    return docs.withColumns({"text": text, "n_chars": n_chars})


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix: one row per sampled document and `epoch`, with its `taken` word count and `shard`.

    Null is treated as its own source, duplicate rows count once, and texts without words are never sampled.
    `n_chars` is recomputed because the last text sampled from a source may be truncated.
    """
    mixed_df = mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), RECIPE)
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing to Parquet after each stage."""
    docs = read_text_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.save(stage(spark, docs, sf_dir))
    return docs
