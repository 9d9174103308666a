"""Tests for sketches, robust statistics and ML models against brute-force references or holdout data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from random import Random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginbook.cli import discover_jobs
from marginbook.learning import allocation, cost_outliers, fulfillment_cost, refund_risk
from marginbook.learning.order_segments import cluster_orders
from marginbook.learning.shipping_markup import robust_shipping_markup
from marginbook.learning.volume_forecast import forecast_order_volume
from marginbook.plans import estimates
from marginbook.plans.history_sql import LATEST
from marginbook.plans.models_sql import ORDER_REVENUE
from marginbook.sources.warehouse import Warehouse
from tests.comparing import connect_duckdb
from tests.tables import RATES, create_input_df, read_saved_report, write_tables

FULFILLMENT_COSTS_SQL = f"FROM fulfillment_costs JOIN ({LATEST}) USING (order_id) WHERE fulfillment_id NOTNULL"
ESTIMATE_JOBS = [
    job for job in discover_jobs().values() if job.__module__ == estimates.__name__
]


@pytest.fixture(
    params=[("spark", "larger_sample_dir"), ("large_spark", "awkward_dir")],
    ids=["sample", "awkward"],
)
def inputs(request):
    return tuple(map(request.getfixturevalue, request.param))


def build_design_matrix(orders: pd.DataFrame, numeric_columns: list[str]) -> np.ndarray:
    """Build the baseline models' features: an intercept, one-hot encoded categories and unscaled numeric columns."""
    one_hot = pd.get_dummies(orders[["channel", "destination_country"]], dummy_na=True)
    return np.column_stack(
        [np.ones(len(orders)), one_hot, orders[numeric_columns].fillna(0)]
    ).astype(float)


def area_under_roc(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("job", ESTIMATE_JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_taxed_order_counts_are_within_five_percent(inputs):
    exact = connect_duckdb(inputs[1]).sql(
        """
        SELECT grouping(month, destination_country), month, destination_country, count(*), count(DISTINCT order_id)
        FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month FROM tax_transactions)
        WHERE tax_transaction_id NOTNULL AND order_id NOTNULL GROUP BY CUBE (month, destination_country)"""
    )
    results = {
        row[:3]: row for row in estimates.approx_taxed_order_counts(*inputs).collect()
    }
    assert len(results) == len(exact)
    for *group, row_count, order_count in exact.fetchall():
        assert results[tuple(group)].tax_rows == row_count
        assert (
            abs(results[tuple(group)].approx_orders - order_count) <= 0.05 * order_count
        )


def test_margin_quantiles_are_observed_values_within_rank_tolerance(inputs):
    margins = defaultdict(list)
    query = f"SELECT channel, destination_country, margin_percentage AS m FROM ({ORDER_REVENUE}) WHERE m NOTNULL"
    for channel, country, margin in connect_duckdb(inputs[1]).sql(query).fetchall():
        margins[channel, country].append(margin)
    results = estimates.approx_margin_quantiles(*inputs).collect()
    assert Counter(row[:3] for row in results) == {
        (*group, p): 1 for group in margins for p in (5, 25, 50, 75, 95)
    }
    for channel, country, percentile, size, estimate in results:
        values = margins[channel, country]
        assert size == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= size * (percentile + 1) / 100 + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= size * (percentile - 1) / 100 - 1
        )


def test_heavy_keys_include_frequent_values_and_exclude_rare_values(inputs):
    results = estimates.approx_heavy_keys(*inputs).collect()
    for table, column in estimates.MONITORED_COLUMNS:
        exact = connect_duckdb(inputs[1]).sql(
            f"SELECT {column}::TEXT, count(*) FROM {table} WHERE {column} NOTNULL GROUP BY 1"
        )
        counts = dict(exact.fetchall())
        total, reported = sum(counts.values()), {
            row.key_value: row for row in results if row[:2] == (table, column)
        }
        assert {
            value for value, row_count in counts.items() if row_count >= total / 100
        } <= set(reported)
        for value, row in reported.items():
            assert row.total_rows == total and counts[value] >= total / 200
            assert abs(row.approx_rows - counts[value]) <= total / 200


def test_sigma_clipping_matches_exact_arithmetic(inputs):
    records_by_country = defaultdict(list)
    columns = "fulfillment_id, order_id, destination_country, total_fulfillment_cost"
    for record in (
        connect_duckdb(inputs[1])
        .sql(
            f"SELECT {columns} {FULFILLMENT_COSTS_SQL} AND total_fulfillment_cost NOTNULL"
        )
        .fetchall()
    ):
        records_by_country[record[2]].append(record)
    expected = []
    for remaining in records_by_country.values():
        for iteration in range(1, len(remaining) + 1):
            costs = [Fraction(record[3]) for record in remaining]
            mean = sum(costs) / len(costs)
            squared_threshold = (
                9 * sum((cost - mean) ** 2 for cost in costs) / len(costs)
            )
            outlier_mask = [(cost - mean) ** 2 > squared_threshold for cost in costs]
            if not any(outlier_mask):
                break
            expected += [
                (*record, iteration)
                for record, is_outlier in zip(remaining, outlier_mask)
                if is_outlier
            ]
            remaining = [
                record
                for record, is_outlier in zip(remaining, outlier_mask)
                if not is_outlier
            ]
    assert max(row[-1] for row in expected) > 1
    assert Counter(
        map(tuple, estimates.clip_cost_outliers(*inputs).collect())
    ) == Counter(expected)


@pytest.mark.parametrize(("alike", "removed"), [(9, 0), (10, 1)])
def test_cost_at_exactly_three_sigma_is_not_clipped(spark, alike, removed):
    costs = ["0.10"] * alike + ["9999999999999999.99"]
    records = [
        {"fulfillment_id": "F", "order_id": "A", "total_fulfillment_cost": cost}
        for cost in costs
    ]
    orders = create_input_df(spark, "shop_orders", [{"order_id": "A"}])
    assert (
        cost_outliers.clip_cost_outliers(
            orders, create_input_df(spark, "fulfillment_costs", records)
        ).count()
        == removed
    )


def huber_loss(markup: float, pairs: np.ndarray) -> float:
    residuals = np.abs(pairs[:, 1] - markup * pairs[:, 0])
    return np.where(residuals <= 3, residuals**2 / 2, 3 * residuals - 4.5).mean()


def test_shipping_markup_minimizes_huber_loss(inputs):
    pairs_by_country = defaultdict(list)
    query = f"""SELECT destination_country, shipping_fee, shipping_cost
        {FULFILLMENT_COSTS_SQL} AND shipping_cost NOTNULL AND shipping_fee > 0"""
    for country, *pair in connect_duckdb(inputs[1]).sql(query).fetchall():
        pairs_by_country[country].append(pair)
    results = estimates.robust_shipping_markup(*inputs).collect()
    assert results and {row[:2] for row in results} == {
        (name, len(p)) for name, p in pairs_by_country.items() if len(p) >= 30
    }
    for row in results:
        pairs = np.array(pairs_by_country[row.destination_country], float)
        low = -1e12
        high = 1e12
        for _ in range(200):
            mid = (low + high) / 2
            loss_increasing = (
                pairs[:, 0] @ np.clip(pairs[:, 1] - mid * pairs[:, 0], -3, 3) < 0
            )
            low, high = (low, mid) if loss_increasing else (mid, high)
        assert row.markup == pytest.approx(low, rel=1e-8)
        assert row.mean_loss == pytest.approx(huber_loss(low, pairs), rel=1e-9)


def test_shipping_markup_converges_on_flat_loss(spark):
    records = [
        {"order_id": "A", "shipping_cost": cost} for cost in [10] * 15 + [90] * 15
    ]
    orders = create_input_df(
        spark, "shop_orders", [{"order_id": "A", "shipping_fee": 10}]
    )
    (row,) = robust_shipping_markup(
        orders, create_input_df(spark, "fulfillment_costs", records)
    ).collect()
    assert 1.3 - 1e-9 <= row.markup <= 8.7 + 1e-9 and row.mean_loss == pytest.approx(
        115.5
    )


def test_allocation_matches_fixed_point_iteration(inputs):
    connection = connect_duckdb(inputs[1])
    channels = [row[0] for row in connection.table("channel_rates").fetchall()]
    countries = [row[0] for row in connection.table("country_rates").fetchall()]
    cells = [(channel, country) for channel in channels for country in countries]
    mask_counts_by_month = defaultdict(Counter)
    query = f"SELECT date_trunc('month', order_date)::DATE, channel, destination_country FROM ({LATEST})"
    for month, channel, country in connection.sql(query).fetchall():
        candidate_channels = [channel] if channel in channels else channels
        candidate_countries = [country] if country in countries else countries
        mask = tuple(
            cell[0] in candidate_channels and cell[1] in candidate_countries
            for cell in cells
        )
        mask_counts_by_month[month][mask] += 1
    results = {
        row[:3]: row for row in estimates.allocate_unlabelled_orders(*inputs).collect()
    }
    assert len(results) == len(mask_counts_by_month) * len(cells)
    for month, mask_counts in mask_counts_by_month.items():
        mask = np.array(list(mask_counts))
        counts = np.array(list(mask_counts.values()))
        allocated = np.zeros(len(cells))
        for _ in range(3000):
            allocated = (counts / (mask @ (allocated + 1))) @ mask * (allocated + 1)
        assert [
            results[month, *cell].allocated_orders for cell in cells
        ] == pytest.approx(allocated, abs=1e-8)
        assert [results[month, *cell].labelled_orders for cell in cells] == list(
            (counts * (mask.sum(1) == 1)) @ mask
        )


def test_allocation_converges_with_few_labelled_orders(spark):
    orders = spark.range(3_000_000).selectExpr(
        "DATE '2025-01-01' AS order_date",
        "if(id < 4, 'amazon', NULL) AS channel",
        "if(id < 4, 'UK', NULL) AS destination_country",
    )
    rates = (
        create_input_df(spark, name, RATES[name])
        for name in ("channel_rates", "country_rates")
    )
    for row in allocation.allocate_unlabelled_orders(orders, *rates).collect():
        assert row.allocated_orders + 1 == pytest.approx(
            (row.labelled_orders + 1) / 10 * 3_000_006, rel=1e-8
        )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([0, 0, 1, 7, 10**3, 10**6, 10**11]), min_size=12, max_size=12
    )
)
def test_allocation_converges_for_counts_of_any_magnitude(counts):
    row_masks = np.repeat(np.eye(2), 3, axis=1)
    column_masks = np.tile(np.eye(3), 2)
    mask = np.vstack([np.eye(6), row_masks, column_masks, np.ones(6)])
    smoothed_counts = np.array(counts, float) + (mask.sum(axis=1) == 1)
    weights = allocation.solve_allocation_weights(mask, smoothed_counts)
    assert weights == pytest.approx(
        (smoothed_counts / (mask @ weights)) @ mask * weights, rel=1e-10
    )


def test_refund_risk_is_comparable_to_logistic_regression_baseline(
    spark, larger_sample_dir, tmp_path
):
    orders = (
        connect_duckdb(larger_sample_dir)
        .sql(f"FROM ({LATEST}) WHERE order_status IN ('completed', 'refunded')")
        .df()
    )
    features = build_design_matrix(
        orders, ["gross_sale_amount", "discount_amount", "shipping_fee"]
    )
    labels = (orders.order_status == "refunded").to_numpy()
    is_train = (orders.order_date < "2025-10-01").to_numpy()
    weights = np.zeros(features.shape[1])
    train_features = features[is_train]
    for _ in range(30):
        train_probs = 1 / (1 + np.exp(-train_features @ weights))
        hessian = train_features.T * (
            train_probs * (1 - train_probs)
        ) @ train_features + 0.01 * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian,
            train_features.T @ (labels[is_train] - train_probs) - 0.01 * weights,
        )
    baseline_probs = 1 / (1 + np.exp(-features[~is_train] @ weights))

    scored = (
        estimates.predict_refund_risk(spark, larger_sample_dir, str(tmp_path))
        .toPandas()
        .set_index("order_id")
    )
    assert sorted(scored.index) == sorted(orders.order_id[~is_train])
    model_probs = scored.refund_probability[orders.order_id[~is_train]].to_numpy()
    assert (
        area_under_roc(model_probs, labels[~is_train])
        >= area_under_roc(baseline_probs, labels[~is_train]) - 0.015
    )
    assert model_probs.mean() == pytest.approx(baseline_probs.mean(), abs=0.01)
    reported_auc = read_saved_report(tmp_path, "refund_risk")["area_under_roc"]
    assert reported_auc == pytest.approx(
        area_under_roc(model_probs, labels[~is_train]), abs=0.001
    )

    saved_model = Warehouse(spark, str(tmp_path)).load_model(estimates.REFUND_MODEL)
    unseen = create_input_df(
        spark,
        "shop_orders",
        [{}, {"channel": "kiosk", "gross_sale_amount": -5, "discount_amount": 1e12}],
    )
    predictions = refund_risk.score(saved_model, unseen.drop("order_status"))
    assert all(0 <= row.refund_probability <= 1 for row in predictions.collect())


@pytest.mark.parametrize(
    ("past", "probability"), [([], None), (["completed"] * 3, 0), (["refunded"], 1)]
)
def test_refund_risk_with_empty_or_single_class_training_data(
    spark, tmp_path, past, probability
):
    orders = [
        {"order_id": f"P{n}", "order_date": "2025-01-01", "order_status": status}
        for n, status in enumerate(past)
    ]
    folder = write_tables(
        tmp_path,
        {"shop_orders": [*orders, {"order_id": "N", "order_status": "refunded"}]},
    )
    assert estimates.predict_refund_risk(spark, folder).collect() == [
        ("N", True, probability)
    ]


def test_cost_estimates_are_no_worse_than_least_squares_baseline(
    spark, larger_sample_dir, tmp_path
):
    orders = connect_duckdb(larger_sample_dir).sql(f"""
        SELECT *, (SELECT sum(total_fulfillment_cost) FROM fulfillment_costs f
            WHERE f.order_id = o.order_id AND fulfillment_id NOTNULL) AS cost
        FROM ({LATEST}) o WHERE order_status = 'completed'""").df()
    features = build_design_matrix(orders, ["gross_sale_amount", "shipping_fee"])
    has_cost = orders.cost.notna()
    is_train = (orders.order_date < "2025-10-01") & has_cost
    baseline_costs = (
        features @ np.linalg.lstsq(features[is_train], orders.cost[is_train])[0]
    )

    predictions = estimates.estimate_fulfillment_costs(
        spark, larger_sample_dir, str(tmp_path)
    ).toPandas()
    assert (
        sorted(predictions.order_id) == sorted(orders.order_id[~is_train])
        and (predictions.estimated_cost >= 0).all()
    )
    mae = (
        (predictions.estimated_cost - predictions.actual_cost.astype(float))
        .abs()
        .mean()
    )
    assert mae <= (baseline_costs - orders.cost)[~is_train].abs().mean()
    assert read_saved_report(tmp_path, "fulfillment_cost")[
        "mean_absolute_error"
    ] == pytest.approx(mae)


@pytest.mark.parametrize("cost", [0, 12.5])
def test_cost_model_predicts_constant_target(spark, cost):
    unlabelled = create_input_df(
        spark, "shop_orders", [{"channel": "amazon"}, {"shipping_fee": 3}]
    )
    orders = unlabelled.selectExpr("*", f"{cost} AS actual_cost")
    predictions = fulfillment_cost.predict_cost(fulfillment_cost.fit(orders), orders)
    assert [row.estimated_cost for row in predictions.collect()] == pytest.approx(
        [cost, cost]
    )


def test_forecast_outperforms_channel_mean_baseline(spark, larger_sample_dir):
    daily_counts = connect_duckdb(larger_sample_dir).sql(
        """SELECT channel, order_date, count(DISTINCT order_id) FROM shop_orders
        WHERE order_id NOTNULL AND order_date NOTNULL AND channel NOTNULL GROUP BY ALL"""
    )
    volume = {
        (channel, day): order_count
        for channel, day, order_count in daily_counts.fetchall()
    }
    first_day = min(day for _, day in volume)
    last_day = max(day for _, day in volume)
    origin = last_day - timedelta(28)
    means = Counter()
    for (channel, day), order_count in volume.items():
        if day <= origin:
            means[channel] += order_count / ((origin - first_day).days + 1)
    results = estimates.forecast_order_volume(spark, larger_sample_dir).collect()
    days = [origin + timedelta(horizon) for horizon in range(1, 57)]
    assert Counter(row[:2] for row in results) == {
        (channel, day): 1 for channel in means for day in days
    }
    assert all(
        row.actual_orders
        == (volume.get(row[:2], 0) if row.forecast_date <= last_day else None)
        for row in results
    )
    assert all(0 <= row.forecast_orders < np.inf for row in results)
    backtest_rows = [row for row in results if row.actual_orders is not None]
    assert sum(
        abs(row.forecast_orders - row.actual_orders) for row in backtest_rows
    ) < sum(abs(means[row.channel] - row.actual_orders) for row in backtest_rows)


def test_forecast_learns_weekly_seasonality_and_ignores_outlier_and_holdout(spark):
    days = [date(2025, 1, 1) + timedelta(n) for n in range(140)]
    weekday_volume = {weekday: 20 if weekday >= 5 else 10 for weekday in range(7)}
    volume = (
        {day: weekday_volume[day.weekday()] for day in days}
        | {days[105]: 400}
        | dict.fromkeys(days[112:], 1)
    )
    orders = [
        {"order_id": f"{day}-{n}", "order_date": day, "channel": "amazon"}
        for day in days
        for n in range(volume[day])
    ]
    for row in forecast_order_volume(
        create_input_df(spark, "shop_orders", orders)
    ).collect():
        assert row.forecast_orders == pytest.approx(
            weekday_volume[row.forecast_date.weekday()], rel=0.02
        )


def test_clustering_converges_with_low_within_cluster_variance(
    spark, larger_sample_dir
):
    orders = (
        connect_duckdb(larger_sample_dir)
        .sql(
            f"""
        SELECT order_id, ln(gross_sale_amount), discount_amount / gross_sale_amount, ln(1 + shipping_fee)
        FROM ({LATEST})
        WHERE gross_sale_amount > 0 AND discount_amount BETWEEN 0 AND gross_sale_amount AND shipping_fee >= 0"""
        )
        .df()
    )
    features = orders.set_index("order_id")
    features = (features - features.mean()) / features.std()
    segments = (
        estimates.cluster_orders(spark, larger_sample_dir)
        .toPandas()
        .set_index("order_id")
        .segment
    )
    assert sorted(segments.index) == sorted(features.index) and set(segments) == set(
        range(5)
    )
    labels = segments[features.index].to_numpy()
    centroids = features.groupby(segments).mean().to_numpy()
    squared_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= (features**2).sum().sum() / 2
    )


def test_identical_orders_share_one_segment(spark):
    amounts = {"gross_sale_amount": 3, "discount_amount": "0.3", "shipping_fee": 0}
    orders = [{"order_id": str(index), **amounts} for index in range(9)]
    assert {
        row.segment
        for row in cluster_orders(
            create_input_df(spark, "shop_orders", orders)
        ).collect()
    } == {0}


def test_flags_contextual_anomalies(spark, tmp_path):
    rng, tables = Random(1), defaultdict(list)
    anomalies = {
        "fee": {"fee": 60},
        "tax": {"tax": 80},
        "cost": {"cost": 48},
        "refund": {"refund": 65},
    }
    for name in [*anomalies, *map(str, range(300))]:
        sale, shipping = (
            (60, 5)
            if name in anomalies
            else (rng.randrange(50, 500), rng.randrange(5, 25))
        )
        amounts = {
            "fee": sale * 0.15,
            "tax": sale * 0.2,
            "cost": shipping * rng.uniform(1.8, 2.2),
            "refund": 0,
        }
        fee, tax, cost, refund = (
            round(amount, 2) for amount in (amounts | anomalies.get(name, {})).values()
        )
        order = {
            "gross_sale_amount": sale,
            "discount_amount": 0,
            "shipping_fee": shipping,
            "channel_fee": fee,
        }
        tables["shop_orders"].append(
            {"order_id": name, "order_status": "completed", **order}
        )
        tables["tax_transactions"].append(
            {"tax_transaction_id": name, "order_id": name, "tax_amount": tax}
        )
        tables["fulfillment_costs"].append(
            {"fulfillment_id": name, "order_id": name, "total_fulfillment_cost": cost}
        )
        tables["refunds"].append(
            {"refund_id": name, "order_id": name, "refund_amount": refund}
        )
    tables["shop_orders"].append({"order_id": "all null"})
    scored = estimates.score_unusual_orders(
        spark, write_tables(tmp_path, tables)
    ).collect()
    assert len(scored) == 305 and all(np.isfinite(row.score) for row in scored)
    assert {row.order_id: row.main_aspect for row in scored if row.is_unusual} == {
        name: name for name in anomalies
    }


@pytest.mark.parametrize(
    ("job", "figure"),
    [
        (estimates.predict_refund_risk, "refund_probability"),
        (estimates.estimate_fulfillment_costs, "estimated_cost"),
        (estimates.forecast_order_volume, "forecast_orders"),
        (estimates.cluster_orders, "segment"),
        (estimates.score_unusual_orders, "score"),
    ],
)
def test_predictions_are_finite_and_non_negative_on_edge_cases(
    large_spark, awkward_dir, job, figure
):
    predictions = [row[figure] for row in job(large_spark, awkward_dir).collect()]
    assert predictions and all(0 <= value < np.inf for value in predictions)
