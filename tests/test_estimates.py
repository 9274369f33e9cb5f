"""Tests that sketches stay within their error bounds and that models beat simple baselines on holdout data."""

import random
from collections import Counter
from datetime import date, datetime
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from quayside.plans.opportunities.win_model import (
    CATEGORICAL_COLUMNS,
    predict_wins,
    win_probabilities,
)
from quayside.plans.retail import models, summaries
from quayside.plans.slots.opening_model import opening_probabilities
from quayside.plans.slots.sql import POLL_ALERTS_SQL, SESSION_TABLE_SQL
from quayside.plans.titles.ratings import estimate_ratings, rating_estimates
from quayside.plans.titles.sql import TITLE_RATINGS_SQL
from quayside.plans.titles.taste import recommend_by_cooccurrence, taste_recommendations
from quayside.plans.vendors.segments import vendor_segments
from quayside.sources.tables import read_table, table_path
from tests.support import assert_matches_sql, collect_multiset, run_sql, table

# Each model's prediction column, with its lower and upper bounds.
ESTIMATE_BOUNDS = {
    models.quantity_estimates: ("estimated_quantity", 1, 1e300),
    models.demand_forecast: ("forecast_units", 0, 1e300),
    vendor_segments: ("segment", 0, 4),
    win_probabilities: ("win_probability", 0, 1),
    opening_probabilities: ("probability", 0, 1),
    rating_estimates: ("estimated_rating", 0, 100),
    taste_recommendations: ("rank", 1, 10),
}

# Reference SQL for the ground-truth columns that each model returns with its predictions and is evaluated against.
EXPECTED_VALUES_SQL = {
    models.quantity_estimates: """
        SELECT line_id, if(quantity_sold IS NULL, 'missing', 'test') AS role, quantity_sold FROM sales_landing
        WHERE quantity_sold IS NULL OR quantity_sold > 0 AND dump_date = (SELECT max(dump_date) FROM sales_landing)""",
    models.demand_forecast: """
        SELECT vendor_id, sum(if(age = 2, quantity_sold, 0))::BIGINT AS previous_units,
               sum(if(age = 1, quantity_sold, 0))::BIGINT AS actual_units
        FROM (SELECT *, dense_rank() OVER (ORDER BY dump_date DESC) AS age FROM sales_landing)
        WHERE vendor_id IS NOT NULL AND quantity_sold > 0 GROUP BY vendor_id HAVING max(age) > 1""",
    vendor_segments: """
        SELECT vendor_id, count(*) AS landed_rows, avg((quantity_sold IS NULL)::INT) AS missing_share,
               avg(if(sale_date::DATE < dump_date, 1, 0)) AS late_share
        FROM sales_landing WHERE vendor_id IS NOT NULL GROUP BY vendor_id""",
    win_probabilities: """
        SELECT sls_oppty_src_oppty_sht_uid, geo_nm,
               CASE WHEN count(*) FILTER (sls_oppty_stat_nm IN ('Won', 'Lost')) = 0 THEN 'open'
                    WHEN min(inserted_timestamp) < '2023-09-01' THEN 'train' ELSE 'test' END AS role,
               if(role = 'open', NULL, count(*) FILTER (sls_oppty_stat_nm = 'Won') > 0) AS won
        FROM oppty_target WHERE COLUMNS('_sht_uid|geo_nm|inserted_timestamp') IS NOT NULL GROUP BY 1, 2""",
    opening_probabilities: f"""
        WITH readable AS (SELECT DISTINCT call_id, district_id, fetched_at FROM ({POLL_ALERTS_SQL}))
        SELECT *, call_id IN (SELECT call_id FROM ({SESSION_TABLE_SQL}) WHERE available_capacity > 0) AS has_slots
        FROM readable WHERE fetched_at::DATE = (SELECT max(fetched_at)::DATE FROM readable)""",
    rating_estimates: f"""
        SELECT title, CASE WHEN NOT rated THEN 'missing'
                           WHEN regexp_extract(body, '"Year": ?"([0-9]{{4}})"', 1) >= '2010' THEN 'test'
                           ELSE 'train' END AS role, if(rated, rating, NULL) AS rating
        FROM ({TITLE_RATINGS_SQL})
        JOIN (SELECT title, arg_max(body, call_id) AS body FROM title_calls WHERE endpoint = 'details' GROUP BY title)
        USING (title)""",
}

# For each model: the input table, a column, and a SQL expression that changes the holdout labels in that column.
HOLDOUT_LABEL_MUTATIONS = {
    win_probabilities: (
        "oppty_target",
        "sls_oppty_stat_nm",
        """if(sls_oppty_stat_nm = 'Won'
              AND min(inserted_timestamp) OVER (PARTITION BY sls_oppty_src_oppty_sht_uid, geo_nm)
                  BETWEEN '2023-09-01' AND inserted_timestamp - INTERVAL 1 SECOND, 'Lost', sls_oppty_stat_nm)""",
    ),
    opening_probabilities: (
        "slot_calls",
        "body",
        "if(date(fetched_at) = max(date(fetched_at)) OVER (), replace(body, 'available', 'booked'), body)",
    ),
    rating_estimates: (
        "title_calls",
        "body",
        """if(body RLIKE '"Year": ?"20[1-9][0-9]"',
              regexp_replace(body, '(Tomatoes", ?"Value": ?")[0-9]+', '$11'), body)""",
    ),
    taste_recommendations: (
        "title_calls",
        "title",
        """if(size(collect_set(title) OVER (PARTITION BY request_id, endpoint)) >= 3
              AND count(title) OVER (PARTITION BY request_id, endpoint, title) = 1
              AND call_id = max(call_id) OVER (PARTITION BY request_id, endpoint), 'Another Film', title)""",
    ),
}


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_roc_auc(labels, scores):
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize("model", ESTIMATE_BOUNDS)
def test_predictions_stay_within_bounds(spark, rough_dir, empty_dir, model):
    prediction_col, lower_bound, upper_bound = ESTIMATE_BOUNDS[model]
    predictions = to_pandas(model(spark, rough_dir))[prediction_col]
    assert len(predictions) and predictions.between(lower_bound, upper_bound).all()
    assert model(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("model", EXPECTED_VALUES_SQL)
def test_ground_truth_columns_match_reference_sql(spark, sample_dir, model):
    assert_matches_sql(
        model(spark, sample_dir).drop(ESTIMATE_BOUNDS[model][0]).toArrow(),
        EXPECTED_VALUES_SQL[model],
        sample_dir,
    )


@pytest.mark.parametrize("model", HOLDOUT_LABEL_MUTATIONS)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, model
):
    table_name, column, mutation_sql = HOLDOUT_LABEL_MUTATIONS[model]
    source_df = read_table(spark, sample_dir, table_name)
    source_df.withColumn(column, expr(mutation_sql)).write.parquet(
        table_path(tmp_path, table_name)
    )
    assert collect_multiset(
        read_table(spark, tmp_path, table_name), column
    ) != collect_multiset(source_df, column)

    prediction_col = ESTIMATE_BOUNDS[model][0]
    results = [model(spark, folder) for folder in (sample_dir, str(tmp_path))]
    keys = results[0].drop(prediction_col, "won", "has_slots", "rating").columns
    pd.testing.assert_frame_equal(
        *(to_pandas(df.select(*keys, prediction_col).orderBy(keys)) for df in results)
    )


def test_models_learn_a_weight_for_every_categorical_value(spark):
    category = col("id") % 60
    train_df = spark.range(1200).select(
        *(category.cast("string").alias(name) for name in ("geo_nm", "Genre")),
        *(
            lit(None).cast("string").alias(name)
            for name in (*CATEGORICAL_COLUMNS, "tov_usd_am")
        ),
        lit(None).cast("map<string, double>").alias("scores"),
        (category % 2 == 0).alias("won"),
        when(category % 2 == 0, 90).otherwise(10).alias("rating"),
    )
    assert (
        predict_wins(train_df, train_df)
        .where("abs(win_probability - int(won)) > 0.3")
        .isEmpty()
    )
    assert (
        estimate_ratings(train_df, train_df)
        .where("abs(estimated_rating - rating) > 5")
        .isEmpty()
    )


def test_quantity_estimates_beat_median_baseline(spark, large_dir):
    test = to_pandas(models.quantity_estimates(spark, large_dir)).query(
        "role == 'test'"
    )
    mae = (test.estimated_quantity - test.quantity_sold).abs().mean()
    assert len(test) >= 1000
    assert mae <= 0.7 * (test.quantity_sold.median() - test.quantity_sold).abs().mean()


def test_demand_forecast_beats_naive_baseline(spark, large_dir):
    vendors = to_pandas(models.demand_forecast(spark, large_dir))
    errors = (
        vendors[["forecast_units", "previous_units"]]
        .sub(vendors.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert len(vendors) >= 200
    assert errors.forecast_units <= 0.95 * errors.previous_units


@pytest.mark.parametrize(
    ("model", "key"),
    [(models.quantity_estimates, "line_id"), (models.demand_forecast, "vendor_id")],
)
def test_latest_dump_does_not_leak_into_predictions(
    spark, sample_dir, tmp_path, model, key
):
    sales_df = read_table(spark, sample_dir, "sales_landing")
    is_holdout = (col("dump_date") == sales_df.agg(F.max("dump_date")).scalar()) & (
        col("quantity_sold") > 0
    )
    mutated_df = sales_df.withColumn(
        "quantity_sold", when(is_holdout, 777).otherwise(col("quantity_sold"))
    )
    mutated_df.write.parquet(table_path(tmp_path, "sales_landing"))
    prediction_col = ESTIMATE_BOUNDS[model][0]
    assert collect_multiset(
        model(spark, str(tmp_path)), key, prediction_col
    ) == collect_multiset(model(spark, sample_dir), key, prediction_col)


def test_vendor_segments_explain_at_least_half_of_variance(spark, large_dir):
    vendors = to_pandas(vendor_segments(spark, large_dir))
    features = vendors[["missing_share", "late_share"]].assign(
        volume=np.log(vendors.landed_rows)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(vendors.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.5 * (features**2).sum().sum()


def test_win_probabilities_meet_auc_threshold(spark, large_dir):
    test = to_pandas(win_probabilities(spark, large_dir)).query("role == 'test'")
    assert compute_roc_auc(test.won, test.win_probability) >= 0.7


def test_win_probability_defaults_to_half_without_training_data(spark, sample_dir):
    scored_df = win_probabilities(spark, sample_dir, test_from=datetime(2000, 1, 1))
    assert set(collect_multiset(scored_df, "win_probability")) == {(0.5,)}


def test_opening_probabilities_meet_auc_threshold(spark, large_dir):
    test = to_pandas(opening_probabilities(spark, large_dir))
    assert len(test) >= 1000 and test.call_id.is_unique
    assert compute_roc_auc(test.has_slots, test.probability) >= 0.7


def test_rating_estimates_beat_mean_baseline(spark, large_dir):
    titles = to_pandas(rating_estimates(spark, large_dir))
    train, test = (titles[titles.role == role] for role in ("train", "test"))
    assert len(test) >= 200
    error = np.linalg.norm(test.rating - test.estimated_rating)
    assert error <= 0.75 * np.linalg.norm(test.rating - train.rating.mean())


def test_recommender_hit_rate_beats_popularity_baseline(spark, large_dir):
    requested_titles_sql = """
        SELECT request_id, list(title ORDER BY first_call) AS titles
        FROM (SELECT request_id, title, min(call_id) AS first_call FROM title_calls
              WHERE endpoint = 'similar' AND request_id IS NOT NULL AND title IS NOT NULL GROUP BY ALL)
        GROUP BY ALL"""
    history = {
        row["request_id"]: row["titles"]
        for row in run_sql(requested_titles_sql, large_dir).to_pylist()
    }
    holdout = {
        request_id: titles.pop()
        for request_id, titles in history.items()
        if len(titles) >= 3
    }
    popularity = Counter(title for titles in history.values() for title in titles)
    popular_titles = sorted(popularity, key=lambda title: (-popularity[title], title))

    recommended = (
        to_pandas(taste_recommendations(spark, large_dir))
        .groupby("request_id")
        .title.agg(set)
    )
    assert all(
        len(recommended[request_id] & popularity.keys() - set(titles)) == 10
        for request_id, titles in history.items()
    )
    hits = sum(
        title in recommended[request_id] for request_id, title in holdout.items()
    )
    baseline_hits = sum(
        title in [t for t in popular_titles if t not in history[request_id]][:10]
        for request_id, title in holdout.items()
    )
    assert hits >= 1.5 * baseline_hits


def test_recommender_returns_fewer_titles_only_when_candidates_are_exhausted(spark):
    requests_df = table(
        spark,
        "request_id int, title string",
        [(1, "a"), (1, "b"), (2, "b"), (3, "c"), (4, "c")],
    )
    recommendations = sorted(
        collect_multiset(
            recommend_by_cooccurrence(requests_df).where("request_id <= 2")
        )
    )
    assert recommendations == [(1, 1, "c"), (2, 1, "a"), (2, 2, "c")]


def test_recommender_considers_low_ranked_cooccurring_titles(spark):
    title_lists = (
        [["hub", f"near {i}"] for i in range(40) for _ in range(5)]
        + [["hub", "far"]]
        + [["popular"]] * 9
    )
    title_lists.insert(0, ["hub", *(f"near {i}" for i in range(40))])
    rows = [
        (request_id, title)
        for request_id, titles in enumerate(title_lists)
        for title in titles
    ]
    recommendations_df = recommend_by_cooccurrence(
        table(spark, "request_id int, title string", rows)
    ).where("request_id = 0")
    assert sorted(collect_multiset(recommendations_df)) == [
        (0, 1, "far"),
        (0, 2, "popular"),
    ]


@pytest.mark.parametrize("longest", [[], [70, 90]], ids=["all short", "some long"])
def test_recommender_matches_brute_force_pairwise_scoring(spark, longest, any_size):
    rng = random.Random(9)
    films = [f"film {i}" for i in range(120)]
    title_lists = [
        rng.sample(films, size)
        for size in [*longest, 1, 30, *(rng.randint(4, 9) for _ in range(50))]
    ]
    title_counts = Counter(title for titles in title_lists for title in titles)
    pair_counts = Counter(
        pair for titles in title_lists for pair in permutations(titles, 2)
    )
    expected = Counter()
    for request_id, titles in enumerate(title_lists):
        ranked = sorted(
            (
                -max(
                    pair_counts[title, candidate] / title_counts[title]
                    for title in titles
                ),
                -title_counts[candidate],
                candidate,
            )
            for candidate in title_counts.keys() - titles
        )
        expected.update(
            (request_id, rank, candidate)
            for rank, (*_, candidate) in enumerate(ranked[:10], 1)
        )

    rows = [
        (request_id, title)
        for request_id, titles in enumerate(title_lists)
        for title in titles
    ]
    assert (
        collect_multiset(
            recommend_by_cooccurrence(
                table(spark, "request_id int, title string", rows)
            )
        )
        == expected
    )


def test_distinct_count_totals_are_zero_for_empty_input(spark, empty_dir):
    assert collect_multiset(summaries.estimate_distinct_counts(spark, empty_dir)) == {
        (None, 0, 0, 0): 1
    }


def test_sketches_merge_over_any_range_of_dumps(spark, rough_dir, tmp_path):
    sales_df = read_table(spark, rough_dir, "sales_landing")
    sketches = summaries.VendorSketches(spark, str(tmp_path))
    start_date = date(2024, 2, 27)
    sketches.summarise(sales_df)
    sketches.summarise(sales_df.where(col("dump_date") == start_date))
    exact_counts_sql = f"""
        SELECT vendor_id, count(*) AS landed_rows, count(DISTINCT sale_id) AS distinct_sales,
               count(DISTINCT product_id) AS distinct_products
        FROM sales_landing WHERE vendor_id IS NOT NULL AND dump_date >= '{start_date}' GROUP BY ROLLUP (vendor_id)"""
    actual, expected = (
        result.sort_by("vendor_id").to_pandas()
        for result in (
            sketches.estimate(start_date).toArrow(),
            run_sql(exact_counts_sql, rough_dir),
        )
    )
    assert actual.landed_rows.equals(expected.landed_rows)
    pd.testing.assert_frame_equal(actual, expected, check_exact=False, rtol=0.03)


def test_approximate_quantiles_stay_within_rank_error_bound(spark, rough_dir):
    sorted_amounts_sql = """
        SELECT sale_currency, list(sale_amount ORDER BY sale_amount) AS amounts
        FROM sales_landing WHERE isfinite(sale_amount) GROUP BY ALL"""
    amounts_by_currency = {
        row["sale_currency"]: np.array(row["amounts"])
        for row in run_sql(sorted_amounts_sql, rough_dir).to_pylist()
    }
    quantiles = summaries.amount_quantiles(spark, rough_dir).collect()
    assert len(quantiles) == 3 * len(amounts_by_currency)
    for currency, percentile, row_count, amount in quantiles:
        ranks = np.flatnonzero(amounts_by_currency[currency] == amount) + 1
        assert row_count == len(amounts_by_currency[currency])
        assert (
            np.abs(ranks - row_count * percentile / 100).min() <= row_count / 1000 + 1
        )
