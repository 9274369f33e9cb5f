"""Exact item co-occurrence counts, without enumerating the pairs in long groups.

Pairs are generated directly only for groups verified to be short. For the few long groups, each
item instead gets a profile: the set of long groups containing it. The co-occurrence count of two
items in long groups is the size of their profiles' intersection. Items with equal profiles are
interchangeable there, so profiles are compared rather than items. Prefix filtering limits each
profile's search to its rarest groups, and only pairs that meet the minimum overlap are emitted.

When many long groups overlap at random, nearly every item has a unique profile and no group is
rare. The row count stays low, but the number of comparisons is quadratic in the number of profiles.

The input must contain distinct, non-null (`group`, `item`) rows.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_size,
    bit_count,
    bitwise_not,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log2,
    posexplode,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from quayside.operators.joins import anti_join, lookup_join, salted_join
from quayside.operators.ordered import position, top_k, with_running_aggregates
from quayside.session import get_shuffle_partitions
from quayside.sources.scratch import materialize

# Groups of up to 2^6 items always count as short.
SHORT_GROUP_BITS = 6


class _GroupSplit(NamedTuple):
    short_pairs: DataFrame
    profiles: DataFrame | None


def find_frequent_pairs(members: DataFrame, min_support: int) -> DataFrame:
    """Return the pairs (`item` < `partner`) whose co-occurrence count, `together`, is at least `min_support`."""
    frequent_items = (
        members.groupBy("item")
        .count()
        .filter(col("count") >= min_support)
        .select("item")
    )
    pairs, profiles = _split_by_group_size(
        materialize(lookup_join(members, frequent_items, ["item"], "left_semi"))
    )
    if profiles is not None:
        eligible = profiles.filter(size("profile") >= min_support)
        query_profiles = eligible.select(
            "profile", lit(min_support).alias("needed")
        ).distinct()
        overlaps = _profile_overlaps(query_profiles, query_profiles).drop("needed")
        partners = eligible.toDF("partner", "partner_profile")
        item_overlaps = _repartition_evenly(
            salted_join(eligible, overlaps, ["profile"]), "item"
        )
        long_pairs = salted_join(item_overlaps, partners, ["partner_profile"]).filter(
            col("item") < col("partner")
        )
        pairs = _add_long_group_counts(pairs, long_pairs, profiles)
    return pairs.filter(col("together") >= min_support)


def find_top_partners(members: DataFrame, k: int) -> DataFrame:
    """Return each `item`'s top `k` partners with their `rank`, by `together` descending, then `partner` ascending."""
    short_pairs, profiles = _split_by_group_size(members)
    pairs = short_pairs.select(explode_symmetric_pairs(), "together")
    if profiles is not None:
        # Keep one extra candidate, since self-pairs are filtered out below.
        top_partners = _find_top_profile_partners(profiles, k + 1)
        candidates = lookup_join(profiles, top_partners, ["profile"], "inner").filter(
            col("item") != col("partner")
        )
        pairs = _add_long_group_counts(pairs, candidates, profiles)
    return top_k(pairs, ["item"], [desc("together"), "partner"], k)


def explode_symmetric_pairs() -> Column:
    """Return an expression that explodes each (`item`, `partner`) pair into both orderings."""
    swapped = struct(col("partner").alias("item"), col("item").alias("partner"))
    return inline(array(struct("item", "partner"), swapped))


def _split_by_group_size(members: DataFrame) -> _GroupSplit:
    sizes = (
        members.groupBy("group")
        .agg(F.count("*").alias("size"))
        .withColumn("bits", ceil(log2("size")))
    )
    group_counts_by_bits = dict(sizes.groupBy("bits").count().collect())

    def count_groups_above(bits: int) -> int:
        return sum(
            count
            for size_bits, count in group_counts_by_bits.items()
            if size_bits > bits
        )

    # Raise the size threshold until it also caps the number of long groups, bounding both item and profile arrays.
    bits = SHORT_GROUP_BITS
    while count_groups_above(bits) > 2**bits:
        bits += 1
    if not count_groups_above(bits):
        return _GroupSplit(_count_short_pairs(members), None)

    # Number groups by ascending size so that each profile lists its rarest groups first.
    long_groups = materialize(
        with_running_aggregates(
            sizes.filter(col("bits") > bits), [], ["size", "group"], number=position()
        )
    )
    profiles = (
        lookup_join(members, long_groups, ["group"], "inner")
        .groupBy("item")
        .agg(sort_array(collect_list("number")).alias("profile"))
    )
    return _GroupSplit(
        _count_short_pairs(lookup_join(members, long_groups, ["group"], "left_anti")),
        materialize(profiles),
    )


def _count_short_pairs(members: DataFrame) -> DataFrame:
    return (
        members.groupBy("group")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", posexplode("items").alias("place", "item"))
        .select(
            "item",
            explode(F.slice("items", col("place") + 2, size("items"))).alias("partner"),
        )
        .groupBy("item", "partner")
        .agg(F.count("*").alias("together"))
    )


def _repartition_evenly(df: DataFrame, column: str) -> DataFrame:
    """Repartition a small DataFrame across all shuffle partitions before a high-fan-out join."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), column)


def _find_top_profile_partners(profiles: DataFrame, k: int) -> DataFrame:
    """Return the `k` `partner` items that share the most long groups with each `profile`; smaller items win ties.

    The search first requires near-complete overlap, then lowers the threshold only for unresolved profiles.
    """
    representatives = materialize(
        top_k(profiles, ["profile"], ["item"], k)
        .drop("rank")
        .toDF("partner", "partner_profile")
    )
    pending = candidate_profiles = materialize(profiles.select("profile").distinct())
    resolved, max_missing = [], 1
    while not pending.isEmpty():
        query_profiles = pending.withColumn(
            "needed", greatest(size("profile") - max_missing, lit(1))
        )
        matches = lookup_join(
            _profile_overlaps(query_profiles, candidate_profiles),
            representatives,
            ["partner_profile"],
            "inner",
        )
        top_matches = top_k(matches, ["profile"], [desc("shared"), "partner"], k)
        partners = top_matches.groupBy("profile", "needed").agg(
            collect_list("partner").alias("partners")
        )
        resolved.append(
            materialize(partners.filter((size("partners") == k) | (col("needed") == 1)))
        )
        pending = materialize(anti_join(pending, resolved[-1], ["profile"]))
        max_missing += 1 + max_missing // 4
    return reduce(DataFrame.union, resolved).select(
        "profile", explode("partners").alias("partner")
    )


def _profile_overlaps(
    query_profiles: DataFrame, candidate_profiles: DataFrame
) -> DataFrame:
    """Pair each query `profile` with every `partner_profile` that shares at least `needed` groups with it.

    Uses prefix filtering: a match must share one of the first size - needed + 1 groups, so only those are joined on.
    """
    prefix = F.slice("profile", 1, size("profile") - col("needed") + 1)
    # A bitmask rejects candidates missing too many groups far more cheaply than an array intersection.
    mask = expr(
        "aggregate(profile, 0L, (mask, number) -> mask | shiftleft(1L, int(number % 64)))"
    )
    queries = query_profiles.select(
        explode(prefix).alias("group"), "profile", "needed", mask.alias("has")
    )
    partners = candidate_profiles.select(
        explode("profile"), "profile", bitwise_not(mask)
    )
    shared_groups = array_intersect("profile", "partner_profile")
    return (
        salted_join(
            _repartition_evenly(queries, "profile"),
            partners.toDF("group", "partner_profile", "lacks"),
            ["group"],
        )
        .filter(
            bit_count(col("has").bitwiseAND(col("lacks")))
            <= size("profile") - col("needed")
        )
        .filter(
            (size(shared_groups) >= col("needed"))
            & (col("group") == array_min(shared_groups))
        )
        .select(
            "profile", "needed", "partner_profile", size(shared_groups).alias("shared")
        )
    )


def _add_long_group_counts(
    short_pairs: DataFrame, candidates: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Union `short_pairs` with `candidates` and total each pair's count across short and long groups."""
    pairs = (
        short_pairs.unionByName(
            candidates.select("item", "partner", lit(0).alias("together"))
        )
        .groupBy("item", "partner")
        .agg(F.sum("together").alias("together"))
    )
    with_profiles = lookup_join(
        lookup_join(pairs, profiles, ["item"]),
        profiles.toDF("partner", "partner_profile"),
        ["partner"],
    )
    shared_count = zeroifnull(array_size(array_intersect("profile", "partner_profile")))
    return with_profiles.select(
        "item", "partner", (col("together") + shared_count).alias("together")
    )
