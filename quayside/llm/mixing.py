"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size token blocks.

`compute_source_targets` converts weights to token counts. `compute_shard_quotas` allocates blocks by
highest quotient, so that every shard, and every prefix of the shard sequence, has the sources in
proportion. `select_blocks` fills those quotas from a seeded shuffle of each source.

A token here is a word. Everything is DataFrame code, and no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quayside.functions.columns import finite_or_null
from quayside.operators.joins import null_safe_join
from quayside.operators.ordered import position, running_total, with_running_aggregates
from quayside.session import get_shuffle_partitions
from quayside.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
DOCUMENT_KEY = ["doc_id", "source", "text_hash"]

# Batch size for enumerating a source's blocks, so that no single task generates them all.
LISTED_AT_ONCE = 4096
RANGES_PER_PARTITION = 8


@dataclass(frozen=True)
class MixConfig:
    """Size and sharding settings for a mix.

    The mix has `scale` times as many tokens as the corpus and uses each source for at most
    `max_epochs` epochs. A shard holds `shard_blocks` blocks of `block_tokens` tokens.
    """

    scale: float = 1.0
    max_epochs: int = 1
    block_tokens: int = 1024
    shard_blocks: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.scale < 0
            or min(self.max_epochs, self.block_tokens, self.shard_blocks) < 1
        ):
            raise ValueError(
                f"The scale cannot be negative, nor a count below 1: {self}"
            )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize one row per document, with `doc_id`, `source`, `text_hash` and its `size` in tokens.

    Rows are deduplicated by id, source and text. Null is a valid id or source, and a null or
    blank text has size 0. Other columns are ignored.
    """
    size = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    return materialize(docs.select(*_document_key(), size.alias("size")).distinct())


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, in code point order with nulls last."""
    sources = sizes.select("source").distinct().withColumn("unnamed", isnull("source"))
    ranked_sources = with_running_aggregates(
        sources, [], ["unnamed", "source"], place=position()
    )
    pattern_index = ((col("place") - 1) % len(pattern)).cast("int")
    return ranked_sources.select(
        "source", get(lit(list(pattern)), pattern_index).alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each `source` with its `source_size` and `target`, the number of tokens it should contribute.

    The token budget is split by `weight`. Targets are capped at `max_epochs` times the source's size,
    and the excess is redistributed by weight until none exceeds its cap. A source whose weight is
    missing, null, non-finite or non-positive contributes nothing. If a source has several weights,
    the largest is used.
    """
    # Decimal sums do not depend on row order, so reruns give identical results.
    weight = (
        F.max(finite_or_null(col("weight").cast("double")))
        .cast("decimal(28, 12)")
        .alias("weight")
    )
    valid_weights = weights.groupBy("source").agg(weight).filter(col("weight") > 0)
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        null_safe_join(source_sizes, valid_weights, ["source"], "left").withColumn(
            "limit", config.max_epochs * col("source_size")
        )
    )
    budget = config.scale * float(sources.agg(F.sum("source_size")).first()[0] or 0)

    # Water-filling: sources reach their caps in a known order. Treating too few or too many as capped
    # underestimates the tokens per unit of weight, so the true value is the maximum over all cutoffs.
    running_totals = with_running_aggregates(
        sources.filter(isnotnull("weight")).withColumn(
            "full_at", col("limit") / col("weight").cast("double")
        ),
        [],
        ["full_at", "source"],
        limits=running_total("limit"),
        open_weight=running_total("weight", from_end=True),
    )
    remaining_budget = budget - (col("limits") - col("limit"))
    tokens_per_weight = (
        running_totals.agg(F.max(remaining_budget / col("open_weight"))).first()[0]
        or 0.0
    )
    target = least(
        col("limit").cast("double"), zeroifnull("weight") * tokens_per_weight
    )
    return sources.select("source", "source_size", target.alias("target"))


def compute_shard_quotas(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Return the block `quota`, `first_block` index and total `tokens` for each `shard` and `source`.

    The next block always goes to the source with the highest quotient
    target / (2 x allocated blocks + 1), with ties broken by source name. Allocation stops when a
    source reaches its target, so only its last block can be partial.
    """
    n_blocks = ceil(col("goal") / config.block_tokens)
    batch_end = least(col("batch") + LISTED_AT_ONCE, n_blocks)
    source_blocks = (
        targets.withColumn("goal", F.round("target").cast("long"))
        .filter(col("goal") > 0)
        .withColumn(
            "batch", explode(sequence(lit(0), n_blocks - 1, lit(LISTED_AT_ONCE)))
        )
        .repartition(get_shuffle_partitions(targets.sparkSession), "source", "batch")
        .withColumn("block", explode(sequence("batch", batch_end - 1)))
        .select(
            "source",
            "block",
            (col("target") / (2 * col("block") + 1)).alias("quotient"),
            least(
                lit(config.block_tokens),
                col("goal") - col("block") * config.block_tokens,
            ).alias("tokens"),
        )
    )
    # In descending quotient order, a block's relative position in its source's target matches that in the mix.
    progress = config.block_tokens / (2 * col("quotient"))
    ranked_blocks = _with_end_offset(
        source_blocks, [], progress, [desc("quotient"), "source", "block"], lit(1)
    )
    return ranked_blocks.groupBy(
        _floor_divide(col("end") - 1, config.shard_blocks).alias("shard"), "source"
    ).agg(
        count("*").alias("quota"),
        F.min("block").alias("first_block"),
        F.sum("tokens").alias("tokens"),
    )


def select_blocks(sizes: DataFrame, quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Fill the quotas, returning a row per document segment with `shard`, `block`, `epoch`, `first_token` and `tokens`.

    Each source's documents are concatenated in a seeded order, reshuffled every epoch, and split
    into blocks. No document repeats until every document in its source has been used once.
    """
    size = col("size")
    block_tokens = config.block_tokens
    epoch_docs = (
        sizes.filter(size > 0)
        .withColumn("epoch", explode(sequence(lit(0), lit(config.max_epochs - 1))))
        .withColumn("draw", xxhash64(lit(config.seed), "epoch", *DOCUMENT_KEY))
    )
    progress = (col("epoch") + col("draw") / 2.0**64 + 0.5) / config.max_epochs
    doc_offsets = _with_end_offset(
        epoch_docs, ["source"], progress, ["epoch", "draw", "doc_id", "text_hash"], size
    )
    start, end = col("end") - size, col("end")
    segments = doc_offsets.withColumn(
        "block",
        explode(
            sequence(
                _floor_divide(start, block_tokens), _floor_divide(end - 1, block_tokens)
            )
        ),
    )
    allocated_blocks = quotas.select(
        "shard",
        "source",
        explode(sequence("first_block", col("first_block") + col("quota") - 1)).alias(
            "block"
        ),
        (col("first_block") * block_tokens + col("tokens")).alias("quota_end"),
    )
    segment_start = greatest(start, col("block") * block_tokens)
    segment_end = least(end, (col("block") + 1) * block_tokens, "quota_end")
    return (
        null_safe_join(segments, allocated_blocks, ["source", "block"], "inner")
        .filter(segment_end > segment_start)
        .withColumns(
            {
                "first_token": segment_start - start,
                "tokens": segment_end - segment_start,
            }
        )
        .select(
            *DOCUMENT_KEY, "size", "shard", "block", "epoch", "first_token", "tokens"
        )
    )


def summarize_mix(sizes: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Summarize what each document in `sizes` contributes to the mix, including unselected documents.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken` (selected tokens, including repeats),
    `source` and the `shards` holding those tokens. Each source contributes its target, rounded to a
    whole token.
    """
    targets = compute_source_targets(sizes, weights, config)
    contributions = (
        select_blocks(sizes, compute_shard_quotas(targets, config), config)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sum("tokens").alias("taken"),
            sort_array(collect_set("shard")).alias("shards"),
        )
    )
    return null_safe_join(
        null_safe_join(sizes, contributions, DOCUMENT_KEY, "left"),
        targets,
        ["source"],
        "inner",
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "source",
        coalesce("shards", array()).alias("shards"),
    )


def mix_documents(docs: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix: one row per selected document and `epoch`, with its `taken` token count and first `shard`.

    The text that crosses a source's target is truncated there. Documents are defined as in
    `compute_document_sizes`, and blank ones never appear. Existing `epoch`, `taken` and `shard`
    columns are overwritten.
    """
    sizes = compute_document_sizes(docs)
    segments = select_blocks(
        sizes,
        compute_shard_quotas(compute_source_targets(sizes, weights, config), config),
        config,
    )
    selections = segments.groupBy(
        struct(*DOCUMENT_KEY).alias("key"), "size", "epoch"
    ).agg(F.sum("tokens").alias("taken"), F.min("shard").alias("shard"))
    unique_docs = docs.groupBy(struct(*_document_key()).alias("key")).agg(
        first(struct("*")).alias("row")
    )
    truncated_text = array_join(
        F.slice(split("row.text", WORD_END_PATTERN), 1, col("taken").cast("int")), ""
    )
    row = col("row").withField(
        "text",
        when(col("taken") < col("size"), truncated_text).otherwise(col("row.text")),
    )
    for name in ("epoch", "taken", "shard"):
        row = row.withField(name, col(name))
    return unique_docs.join(selections, "key").select(row.alias("row")).select("row.*")


def _with_end_offset(
    df: DataFrame,
    keys: Sequence[str],
    progress: Column,
    order: Sequence[Column | str],
    length: Column,
) -> DataFrame:
    """Add an `end` offset: the running total of `length` within each key, sorted by `order`.

    `progress` must increase with that order, roughly uniformly from 0 to 1. It splits each key into
    ranges that are windowed separately, so even a skewed key is spread across all tasks.
    """
    n_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ranged_df = df.withColumn("range", floor(progress * n_ranges))
    range_key = [*keys, "range"]
    range_start = F.sum("length").over(
        Window.partitionBy(*keys).orderBy("range")
    ) - col("length")
    range_offsets = (
        ranged_df.groupBy(range_key)
        .agg(F.sum(length).alias("length"))
        .select(*range_key, range_start.alias("start"))
    )
    range_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = null_safe_join(
        ranged_df.withColumn("end", F.sum(length).over(range_window)),
        range_offsets,
        range_key,
        "inner",
    )
    return joined_df.select(*df.columns, (col("start") + col("end")).alias("end"))


def _document_key() -> list[Column]:
    return [col("doc_id"), col("source"), xxhash64("text").alias("text_hash")]


def _floor_divide(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient of `dividend` and `divisor`."""
    return call_function("div", dividend, lit(divisor))
