"""Evaluate predictions against post-cutoff outcomes and check that post-cutoff data does not leak into them."""

from datetime import datetime, timedelta
from itertools import islice
from random import Random

import numpy as np
import pytest

from tests.support import (
    ALL_TABLES,
    assert_rows_equal,
    query,
    collect_sorted_rows,
    write_tables,
)
from tillhouse.defaults import CALENDAR
from tillhouse.predict import jobs

# Ground-truth query for each prediction job: its expected rows without the prediction column.
OUTCOMES = {
    jobs.repeat_purchase_model: "repeat_purchase_outcomes",
    jobs.customer_value_forecast: "repeat_purchase_outcomes",
    jobs.order_return_model: "return_outcomes",
    jobs.session_conversion_model: "session_outcomes",
    jobs.demand_forecast: "weekly_units_sold",
}

# Input table overrides that change the data after prediction time, used to detect leakage.
ORDERS_TO_SEPTEMBER = {
    "shop_orders": "SELECT * FROM shop_orders WHERE order_date < '2025-10-01'"
}
ORDERS_TO_NOVEMBER = {
    "shop_orders": "SELECT * FROM shop_orders WHERE order_date < '2025-12-01'"
}
EVENTS_TO_SEPTEMBER = {
    "web_events": "SELECT * FROM web_events WHERE event_timestamp < '2025-10'"
}
ALL_RETURNED_FROM_OCTOBER = {"shop_orders": """
        SELECT * REPLACE (if(order_date >= '2025-10-01' AND lower(status) = 'delivered', 'returned', status) AS status)
        FROM shop_orders
    """}
ONLY_SESSION_STARTS_FROM_OCTOBER = {"web_events": """
        SELECT * EXCLUDE (started_at) REPLACE (event_at::VARCHAR AS event_at)
        FROM events_with_session_start
        WHERE started_at < '2025-10-01' OR event_at <= started_at + INTERVAL 60 SECOND
    """}


def roc_auc(labels, scores):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


@pytest.mark.parametrize("job", OUTCOMES)
def test_edge_case_rows_have_correct_outcomes_and_finite_predictions(
    spark, awkward_dir, job
):
    result = job(spark, awkward_dir)
    truth_cols = result.columns[:-1]
    assert_rows_equal(
        result.select(truth_cols),
        query(
            awkward_dir, f"SELECT {', '.join(truth_cols)} FROM {OUTCOMES[job]}"
        ).fetchall(),
    )
    upper_bound = 1 if result.columns[-1] == "probability" else np.finfo(float).max
    assert all(0 <= row[-1] <= upper_bound for row in result.collect())


@pytest.mark.parametrize(
    ("job", "min_area", "max_bias"),
    [
        (jobs.repeat_purchase_model, 0.75, 0.1),
        (jobs.order_return_model, 0.65, 0.05),
        (jobs.session_conversion_model, 0.65, 0.05),
    ],
)
def test_classifiers_meet_auc_and_calibration_thresholds(
    spark, medium_dir, job, min_area, max_bias
):
    predictions = job(spark, medium_dir).toPandas()
    labels = predictions.iloc[:, 1]
    assert roc_auc(labels, predictions.probability) >= min_area
    assert predictions.probability.mean() == pytest.approx(labels.mean(), abs=max_bias)


def test_customer_value_forecast_approximates_actual_ranking_and_total(
    spark, medium_dir
):
    forecast = jobs.customer_value_forecast(spark, medium_dir).toPandas().astype(float)
    assert forecast.actual_usd.rank().corr(forecast.predicted_usd.rank()) >= 0.4
    assert forecast.predicted_usd.sum() == pytest.approx(
        forecast.actual_usd.sum(), rel=0.35
    )


def test_demand_forecast_outperforms_naive_baseline(spark, medium_dir):
    sql = "SELECT product_id, sum(quantity) FROM order_lines WHERE yearweek(order_date) = 202548 GROUP BY product_id"
    forecast = jobs.demand_forecast(spark, medium_dir).toPandas()
    baseline = forecast.product_id.map(dict(query(medium_dir, sql).fetchall())).fillna(
        0
    )
    assert ((forecast.actual_units - forecast.forecast_units) ** 2).sum() < (
        (forecast.actual_units - baseline) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("job", "other_future", "outcomes"),
    [
        (
            jobs.repeat_purchase_model,
            ORDERS_TO_SEPTEMBER | EVENTS_TO_SEPTEMBER,
            ["ordered_again"],
        ),
        (jobs.customer_value_forecast, ORDERS_TO_SEPTEMBER, ["actual_usd"]),
        (jobs.product_recommendations, ORDERS_TO_SEPTEMBER, []),
        (jobs.demand_forecast, ORDERS_TO_NOVEMBER, ["actual_units"]),
        (jobs.order_return_model, ALL_RETURNED_FROM_OCTOBER, ["was_returned"]),
        (
            jobs.session_conversion_model,
            ONLY_SESSION_STARTS_FROM_OCTOBER,
            ["checked_out"],
        ),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, small_dir, tmp_path, job, other_future, outcomes
):
    queries = {table: f"SELECT * FROM {table}" for table in ALL_TABLES} | other_future
    modified_dir = write_tables(
        tmp_path,
        **{table: query(small_dir, sql).fetchall() for table, sql in queries.items()},
    )
    assert_rows_equal(
        job(spark, modified_dir).drop(*outcomes),
        job(spark, small_dir).drop(*outcomes).collect(),
    )


def test_recommendations_outperform_popularity_baseline(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    train = query(data_dir, "SELECT * FROM purchases_by_cutoff WHERE is_before").df()
    holdout = query(
        data_dir,
        "SELECT customer_id, product_id FROM purchases_by_cutoff WHERE NOT is_before",
    ).fetchall()
    popular_products = (
        train.groupby("product_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index.tolist()
    )
    baseline = set()
    for customer, purchased in train.groupby("customer_id").product_id.agg(set).items():
        baseline.update(
            islice(
                (
                    (customer, product)
                    for product in popular_products
                    if product not in purchased
                ),
                10,
            )
        )

    recommended = set(
        collect_sorted_rows(
            jobs.product_recommendations(spark, data_dir), "customer_id", "product_id"
        )
    )
    assert len(recommended) == len(baseline)
    assert len(recommended.intersection(holdout)) > len(baseline.intersection(holdout))


def test_recommendations_match_brute_force_top_k_of_unpurchased_products(
    spark, awkward_dir
):
    purchases = query(
        awkward_dir, "SELECT * FROM purchases_by_cutoff WHERE is_before"
    ).df()
    category = (
        query(awkward_dir, "SELECT * FROM shop_products ORDER BY 1")
        .df()
        .set_index("product_id")
        .category
    )
    popularity = (
        purchases.product_id.value_counts().reindex(category.index, fill_value=0) + 0.5
    )
    category_share = popularity / popularity.groupby(category).transform("sum")
    global_share = popularity / popularity.sum()
    expected = []
    for customer, history in purchases.groupby("customer_id"):
        affinity = category.map(history.category.value_counts()).fillna(0)
        scores = (
            (affinity * category_share + 6 * global_share) / (len(history) + 6)
        ).drop(history.product_id)
        expected += [
            (customer, rank, *entry)
            for rank, entry in enumerate(scores.nlargest(4).items(), 1)
        ]
    assert_rows_equal(jobs.product_recommendations(spark, awkward_dir, k=4), expected)


def test_segments_form_compact_clusters(spark, medium_dir):
    customers = jobs.customer_segments(spark, medium_dir).toPandas()
    features = np.log1p(customers.iloc[:, 1:4].to_numpy(float).clip(min=0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert sorted(set(customers.segment)) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.98
    assert (
        distances[np.arange(len(features)), customers.segment].sum()
        <= 0.35 * (features**2).sum()
    )


def test_segment_count_is_limited_by_distinct_feature_vectors(spark, tmp_path):
    ts = datetime(2025, 1, 1)
    orders = [
        (order_id, customer_id, ts, "placed", "USD", ts)
        for order_id, customer_id in enumerate([1, 2, 3, 3])
    ]
    segments = jobs.customer_segments(spark, write_tables(tmp_path, shop_orders=orders))
    assert collect_sorted_rows(segments, "customer_id", "segment") == [
        (1, 0),
        (2, 0),
        (3, 1),
    ]


def test_lookalikes_match_exact_cosine_similarity_on_small_input(spark, awkward_dir):
    lines = query(
        awkward_dir, "SELECT * FROM order_lines JOIN shop_products USING (product_id)"
    ).df()
    profiles = lines.groupby(["customer_id", "category"]).size().unstack(fill_value=0)
    unit_vectors = profiles.div(np.linalg.norm(profiles, axis=1), axis=0)
    similarity = unit_vectors @ unit_vectors.T
    expected = [
        (customer, score)
        for customer in similarity
        for score in similarity[customer].drop(customer).nlargest(5)
    ]
    assert_rows_equal(
        jobs.lookalike_customers(spark, awkward_dir).select(
            "customer_id", "similarity"
        ),
        expected,
    )


def test_bot_detection_distinguishes_bots_from_humans(spark, tmp_path):
    rng = Random(1)
    start = datetime(2025, 5, 1, 11, 59, 50)

    def create_session_events(session_id, pages, gaps, event_type="page_view"):
        offsets = np.cumsum([rng.choice(gaps) for _ in pages]).tolist()
        return [
            (
                1,
                session_id,
                None,
                event_type,
                f"/p/{page}",
                (start + timedelta(seconds=offset)).isoformat(),
                start,
            )
            for page, offset in zip(pages, offsets, strict=True)
        ]

    # Synthetic sessions.
    nonconsecutive_pages = range(0, 90, 3)
    human_gaps = [4, 9, 30, 45, 200]
    events = [
        *create_session_events("fast", nonconsecutive_pages, [1, 2, 1, 5]),
        *create_session_events("steady", nonconsecutive_pages, [60]),
        *create_session_events("enumerating", range(30), human_gaps),
        *create_session_events("sweeping", range(0, 900, 3), human_gaps),
        *create_session_events("person, resent", nonconsecutive_pages, human_gaps) * 3,
        *create_session_events(
            "person, shopping a lot", range(0, 900, 3), human_gaps, "add_to_cart"
        ),
        *create_session_events("person, in a hurry", range(4), [1]),
    ]
    predictions = collect_sorted_rows(
        jobs.bot_session_detection(spark, write_tables(tmp_path, web_events=events)),
        "session_id",
        "is_bot",
        "reasons",
    )
    assert len(predictions) == 7
    assert predictions == [
        (name, False, None) if name.startswith("person") else (name, True, name)
        for name, *_ in predictions
    ]


def test_marketing_mix_model_recovers_simulated_effects(spark, tmp_path):
    rng = np.random.default_rng(2)
    days = np.arange(368)
    spend = {
        channel: np.repeat(rng.gamma(2, 250, 92), 4).round()
        for channel in ("lasting", "instant", "useless")
    }
    adstock = np.convolve(
        np.r_[np.full(60, 500), spend["lasting"]], 0.4 * 0.6 ** np.arange(60)
    )[60:428]
    true_effects = {
        "lasting": 6000 * adstock / (adstock + 500),
        "instant": 3000 * spend["instant"] / (spend["instant"] + 1000),
    }
    baseline = (
        20_000
        + 5 * days
        + 3000 * np.sin(2 * np.pi * days / 365.25)
        + 2000 * (days % 7 == 5)
    )
    revenue = baseline + sum(true_effects.values()) + rng.normal(0, 150, len(days))

    timestamps = [
        datetime.fromisoformat(str(CALENDAR.start)) + timedelta(days=day)
        for day in days.tolist()
    ]
    data_dir = write_tables(
        tmp_path,
        shop_orders=[
            (day, 1, ts, "placed", "USD", ts) for day, ts in enumerate(timestamps)
        ],
        shop_order_items=[
            (day, day, 1, 1, f"{revenue[day]:.2f}", ts)
            for day, ts in enumerate(timestamps)
        ],
        marketing_spend=[
            (str(ts.date()), channel, "", f"{amounts[day]:.2f}", 0, 0, ts)
            for channel, amounts in (spend | {"free": 0 * days}).items()
            for day, ts in enumerate(timestamps)
        ],
    )
    results = {
        row.channel: row for row in jobs.marketing_mix_model(spark, data_dir).collect()
    }
    assert sorted(results) == sorted(spend)
    assert (results["lasting"].carry_over, results["instant"].carry_over) == (0.6, 0.0)
    assert results["useless"].return_on_spend < 0.1
    for channel, effect in true_effects.items():
        assert results[channel].attributed_usd == pytest.approx(effect.sum(), rel=0.1)
        assert 0 < results[channel].marginal_return < results[channel].return_on_spend


def test_marketing_mix_model_finds_effective_channel_among_hundreds_and_reports_fit_on_raw_revenue(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    start = datetime.fromisoformat(str(CALENDAR.start))
    spend = rng.gamma(2, 250, (300, 368)).round() + 1
    timestamps = [start + timedelta(days=day) for day in range(368)]
    effect = 9000 * spend[7] / (spend[7] + 500)
    revenue = (
        20_000 + effect + rng.normal(0, 100, 368) + 60_000 * (np.arange(368) == 200)
    )
    data_dir = write_tables(
        tmp_path,
        shop_orders=[
            (day, 1, ts, "placed", "USD", ts) for day, ts in enumerate(timestamps)
        ],
        shop_order_items=[
            (day, day, 1, 1, f"{revenue[day]:.2f}", ts)
            for day, ts in enumerate(timestamps)
        ],
        marketing_spend=[
            (
                str(timestamps[day].date()),
                f"c{channel}",
                "",
                f"{amount:.2f}",
                0,
                0,
                start,
            )
            for (channel, day), amount in np.ndenumerate(spend)
        ],
    )
    results = jobs.marketing_mix_model(spark, data_dir).collect()
    assert len(results) == 300
    assert max(results, key=lambda row: row.attributed_usd).channel == "c7"
    assert results[0].r_squared < 0.5
