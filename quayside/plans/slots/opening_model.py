"""Predict whether a poll will find available slots from its district and time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    to_date,
    zeroifnull,
)

from quayside.functions.columns import is_true
from quayside.operators.joins import lookup_join
from quayside.plans.slots.responses import polls
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_text_table

# An observation's weight decays per hour of distance, on top of a baseline weight for every hour in its district.
HOURLY_DECAY = 0.6
DISTRICT_WEIGHT = 0.02
# Number of observations at which a district's own rate has the same weight as the global prior.
PRIOR_PSEUDOCOUNT = 0.5


def predict_openings(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Add the `probability` of `has_slots` to polls with a `district_id` and `fetched_at`.

    Each district releases slots at its own time of day. Its rate is smoothed over nearby hours and
    shrunk towards the global rate for the hour, which is also the fallback for unseen districts.
    """
    hour = F.hour("fetched_at").alias("hour")
    # Polls arrive in bursts with the same outcome, so each hour of each day counts as one observation.
    observations = train_df.groupBy("district_id", to_date("fetched_at"), hour).agg(
        avg(col("has_slots").cast("double")).alias("rate")
    )
    weight = (
        F.pow(lit(HOURLY_DECAY), F.abs(col("hour") - col("target"))) + DISTRICT_WEIGHT
    )
    district_stats = materialize(
        observations.withColumn("target", explode(sequence(lit(0), lit(23))))
        .groupBy("district_id", "target")
        .agg(F.sum(weight * col("rate")).alias("open"), F.sum(weight).alias("seen"))
        .withColumnRenamed("target", "hour")
    )
    global_rates = district_stats.groupBy("hour").agg(
        (F.sum("open") / F.sum("seen")).alias("overall_rate")
    )

    prior = coalesce("overall_rate", lit(0.5))
    probability = (zeroifnull("open") + PRIOR_PSEUDOCOUNT * prior) / (
        zeroifnull("seen") + PRIOR_PSEUDOCOUNT
    )
    enriched_df = lookup_join(
        lookup_join(
            inference_df.select("*", hour), district_stats, ["district_id", "hour"]
        ),
        global_rates,
        ["hour"],
    )
    return enriched_df.select(
        *inference_df.columns, least(probability, lit(1.0)).alias("probability")
    )


def opening_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions and actual outcomes for the last day's polls, training on all earlier days."""
    has_slots = is_true(array_max("sessions.available_capacity") > 0).alias("has_slots")
    outcomes = materialize(
        polls(read_text_table(spark, data_dir, "slot_calls"), ["available_capacity"])
        .select("call_id", "district_id", "fetched_at", has_slots)
        .distinct()
    )
    day = to_date("fetched_at")
    last_day = lit(outcomes.agg(F.max(day)).first()[0])
    return predict_openings(
        outcomes.filter(day < last_day), outcomes.filter(day == last_day)
    )
