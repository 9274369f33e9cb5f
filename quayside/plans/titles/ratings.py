"""Parse critics' ratings, blend ratings across sources, and estimate missing critics' ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_values,
    regexp_extract,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from quayside.functions.text import matches_pattern, parse_as
from quayside.operators.regression import (
    FeatureSpec,
    categorical_features,
    with_predicted_value,
)
from quayside.plans.titles.documents import parse_details_documents
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_table

# The source under which the details service lists the critics' rating.
CRITICS_SOURCE = "Rotten Tomatoes"

NUMBER_PATTERN = r"\d++(?:\.\d++)?"

# Bucket width used to discretize each source's scores into model features.
SCORE_BAND = 10


def parse_critics_rating(ratings: Column | str) -> Column:
    """Parse the integer from the last critics' entry, such as `85%`; return null if it cannot be parsed."""
    value = try_element_at(
        F.filter(ratings, lambda entry: entry["Source"] == CRITICS_SOURCE), lit(-1)
    )["Value"]
    return regexp_extract(value, r"(?s)\A(\d{1,9}).\z", 1).try_cast("int")


def parse_source_scores(ratings: Column) -> Column:
    """Map each source to its last value, such as `85%` or `7.3/10`, normalized to a 100-point scale."""

    def parse_score(source: Column) -> Column:
        value = element_at(
            F.filter(ratings, lambda entry: entry["Source"] == source), -1
        )["Value"]
        parts = F.split(value, "[%/]").try_cast("array<double>")
        return when(matches_pattern(value, f"{NUMBER_PATTERN}%"), parts[0]).when(
            matches_pattern(value, f"{NUMBER_PATTERN}/{NUMBER_PATTERN}"),
            try_divide(100 * parts[0], parts[1]),
        )

    sources = array_distinct(array_compact(ratings["Source"]))
    return map_filter(
        map_from_arrays(sources, transform(sources, parse_score)),
        lambda _, value: value.isNotNull(),
    )


def get_title_ratings(calls: DataFrame) -> DataFrame:
    """Return the critics' `rating` for each `title` with a details document, or null if it is unrated."""
    return parse_details_documents(calls).select(
        "title", parse_critics_rating("Ratings").alias("rating")
    )


def title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the critics' `rating` for each film, defaulting to 0, with a `rated` flag."""
    return get_title_ratings(read_table(spark, data_dir, "title_calls")).withColumns(
        {"rating": zeroifnull("rating"), "rated": isnotnull("rating")}
    )


def blend_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's mean, minimum and maximum normalized score across all rating sources."""
    return (
        parse_details_documents(read_table(spark, data_dir, "title_calls"))
        .select(
            "title",
            explode(parse_source_scores(col("Ratings"))).alias("source", "score"),
        )
        .groupBy("title")
        .agg(
            count("*").cast("int").alias("sources"),
            avg("score").alias("mean_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
    )


def estimate_ratings(train_df: DataFrame, titles: DataFrame) -> DataFrame:
    """Add an `estimated_rating` using a linear regression of `rating` on the other sources' `scores` and the genre.

    The model uses the mean of the available scores as a baseline and learns an adjustment for
    each genre and each source's score buckets.
    """
    scores = transform(map_values("scores"), _clamp_score)
    mean_score = try_divide(
        aggregate(scores, lit(0.0), lambda acc, x: acc + x), array_size(scores)
    )

    def bucketize_score(entry: Column) -> Column:
        return concat_ws(
            " from ", floor(_clamp_score(entry["value"]) / SCORE_BAND), entry["key"]
        )

    score_buckets = coalesce(transform(map_entries("scores"), bucketize_score), array())
    features = FeatureSpec(
        [zeroifnull(mean_score), mean_score.isNull()],
        concat(categorical_features("Genre"), score_buckets),
    )
    predictions = with_predicted_value(
        titles, "estimated_rating", train_df, features, _clamp_score(col("rating"))
    )
    return predictions.withColumn(
        "estimated_rating", _clamp_score(coalesce("estimated_rating", lit(50.0)))
    )


def _clamp_score(score: Column) -> Column:
    return least(greatest(score, lit(0.0)), lit(100.0))


def rating_estimates(
    spark: SparkSession, data_dir: str, test_from_year: int = 2010
) -> DataFrame:
    """Estimate every film's critics' rating, training on rated films and holding out those from `test_from_year` onwards."""
    other_scores = map_filter(
        parse_source_scores(col("Ratings")), lambda source, _: source != CRITICS_SOURCE
    )
    is_test_year = parse_as("Year", r"\d{4}", "int") >= test_from_year
    split = (
        when(isnull("rating"), "missing").when(is_test_year, "test").otherwise("train")
    )
    titles = materialize(
        parse_details_documents(read_table(spark, data_dir, "title_calls"))
        .withColumn("rating", parse_critics_rating("Ratings"))
        .select(
            "title",
            split.alias("role"),
            "rating",
            "Genre",
            other_scores.alias("scores"),
        )
    )
    return estimate_ratings(titles.filter(col("role") == "train"), titles).drop(
        "Genre", "scores"
    )
