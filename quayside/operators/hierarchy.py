"""Roll-ups over parent-child hierarchies of arbitrary depth, using pointer doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when, zeroifnull

from quayside.operators.joins import lookup_join
from quayside.sources.scratch import RollingCheckpoint


def roll_up(nodes: DataFrame) -> DataFrame:
    """Add each `node`'s `root`, `depth` and the `total` of `value` over the node and its descendants.

    `parent` references another node, or is null for a root; other columns are passed through. Each
    iteration doubles the distance covered, so the iteration count is logarithmic in the depth. Nodes
    in or below a cycle get nulls.
    """
    passthrough_cols = [name for name in nodes.columns if name != "parent"]
    checkpoint = RollingCheckpoint()
    # While `climbing` is true, `top` is the ancestor exactly 2^iterations levels up; afterwards it is the root.
    state = checkpoint.save(
        nodes.select(
            *passthrough_cols,
            coalesce("parent", "node").alias("top"),
            isnotnull("parent").cast("bigint").alias("depth"),
            isnotnull("parent").alias("climbing"),
            col("value").alias("total"),
        )
    )
    # Depths are contiguous, so if an iteration resolves no node to its root, only cycles remain.
    previous_count = None
    unresolved_count = state.filter("climbing").count()
    while unresolved_count not in (0, previous_count):
        state = checkpoint.save(_double_pointers(state, passthrough_cols))
        previous_count = unresolved_count
        unresolved_count = state.filter("climbing").count()

    is_resolved = ~col("climbing")
    return state.select(
        *passthrough_cols,
        when(is_resolved, col("top")).alias("root"),
        when(is_resolved, col("depth")).alias("depth"),
        when(is_resolved, col("total")).alias("total"),
    )


def _double_pointers(state: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    ancestors = state.select(
        col("node").alias("top"), struct("top", "depth", "climbing").alias("above")
    )
    descendant_totals = (
        state.filter("climbing")
        .groupBy(col("top").alias("node"))
        .agg(F.sum("total").alias("below"))
    )
    return lookup_join(
        lookup_join(state, ancestors, ["top"]), descendant_totals, ["node"]
    ).select(
        *passthrough_cols,
        "above.top",
        (col("depth") + col("above.depth")).alias("depth"),
        "above.climbing",
        (col("total") + zeroifnull("below")).alias("total"),
    )
