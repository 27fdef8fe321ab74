import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, count_if, when

from basisbook.functions.times import timestamp_lit
from basisbook.models import anomalies, segments, transaction_types, volume
from basisbook.models.recommendations import Recommender
from basisbook.plans.models import evaluate_models
from basisbook.queries import models
from basisbook.sources.store import Store
from basisbook.sources.tables import LEDGER, MODEL_SCORES, PRICE_HISTORY
from tests.ledgers import generate_edge_case_ledger
from tests.support import (
    assert_same_rows,
    frame,
    collect_dicts,
    make_transaction,
    collect_sorted_tuples,
)

NEW_YEAR = datetime(2025, 1, 1)


def test_classifier_meets_held_out_accuracy_threshold(spark, data_dir):
    predictions_df = models.classify_transaction_types(spark, str(data_dir / "sf0.01"))
    assert transaction_types.held_out_accuracy(predictions_df).first().accuracy >= 0.93
    assert predictions_df.filter(
        "predicted_type IS NULL OR confidence NOT BETWEEN 0 AND 1"
    ).isEmpty()


@pytest.mark.parametrize("source", ["sample", "odd"])
def test_held_out_labels_do_not_leak_into_predictions(spark, data_dir, source):
    sample_df = Store(spark, str(data_dir / "sf0.1")).read(LEDGER)
    ledger_df = (
        sample_df
        if source == "sample"
        else frame(spark, LEDGER, generate_edge_case_ledger(10))
    )
    rows = collect_dicts(ledger_df.select("date", "type"))
    relabelled_df = ledger_df.withColumn(
        "type",
        when(col("date") < timestamp_lit(NEW_YEAR), col("type")).otherwise("gift"),
    )
    original_predictions, relabelled_predictions = (
        collect_sorted_tuples(
            transaction_types.classify_transactions(df, NEW_YEAR).drop("actual_type")
        )
        for df in (ledger_df, relabelled_df.repartition(3))
    )
    assert original_predictions == relabelled_predictions
    assert len(original_predictions) == sum(
        row["date"] >= NEW_YEAR or not row["type"] for row in rows
    )


@pytest.mark.parametrize(
    ("known", "expected"), [(None, (None, None)), (" Buy", ("buy", 1))]
)
def test_classifier_handles_minimal_training_data(spark, known, expected):
    rows = [make_transaction("2024-01-01", type=known), make_transaction("2025-02-01")]
    ledger_df = frame(spark, LEDGER, rows)
    predictions_df = transaction_types.classify_transactions(ledger_df, NEW_YEAR)
    assert set(
        collect_sorted_tuples(predictions_df, "predicted_type", "confidence")
    ) == {expected}


def test_classifier_learns_rarest_of_many_classes(spark):
    rows = [
        make_transaction(
            "2024-01-01", got=(1, "AAA", 5), account=n, type=f"kind {n % 100}"
        )
        for n in range(300)
    ]
    rows.append(make_transaction("2024-02-01", gave=(1, "AAA", 5), type="burn"))
    rows.append(make_transaction("2025-02-01", gave=(7, "BBB", 900), account=999))
    predictions_df = transaction_types.classify_transactions(
        frame(spark, LEDGER, rows), NEW_YEAR
    )
    assert collect_sorted_tuples(predictions_df, "predicted_type") == [("burn",)]


def find_min_clustering_cost(points, num_clusters, num_restarts=200):
    rng, min_cost = np.random.default_rng(0), np.inf
    for _ in range(num_restarts):
        centroids = rng.choice(points, num_clusters, replace=False)
        for _ in range(20):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        min_cost = min(min_cost, squared_distances.min(axis=1).sum())
    return min_cost


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_segmentation_converges_with_low_clustering_cost(spark, data_dir, size):
    location = str(data_dir / size)
    profiles = collect_sorted_tuples(
        segments.build_account_profiles(Store(spark, location).read(LEDGER))
    )
    points = np.array([row[2:] for row in profiles])
    actual = collect_sorted_tuples(models.segment_accounts(spark, location))
    labels, distances = (np.array([row[n] for row in actual]) for n in (2, 3))
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(5)])
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[labels], axis=1), abs=1e-9
    )
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.98
    )
    assert (distances**2).sum() <= 1.25 * find_min_clustering_cost(points, 5)


def test_equal_profiles_share_a_segment(spark):
    type_names = ["buy", " BUY", "sell", None, "unheard of"]
    ledger = [
        make_transaction("2024-01-01", account=n, type=type_name)
        for n, type_name in enumerate(type_names)
    ]
    actual = collect_sorted_tuples(
        segments.segment_accounts(frame(spark, LEDGER, ledger))
    )
    labels = [segment for _, _, segment, _ in actual]
    assert (labels[0], labels[3], len(set(labels))) == (labels[1], labels[4], 3)
    assert {distance for *_, distance in actual} == {0}


def test_forecast_outperforms_previous_day_baseline(spark, data_dir):
    forecasts_df = models.forecast_trading_volume(spark, str(data_dir / "sf0.01"))
    metrics = volume.held_out_error(forecasts_df).first()
    assert metrics.forecasts > 1000
    assert metrics.model_rmse <= 0.9 * metrics.baseline_rmse


def test_forecast_does_not_use_same_day_or_future_data(spark, data_dir):
    history_df = Store(spark, str(data_dir / "sf0.001")).read(PRICE_HISTORY)
    cutoff_date = date(2025, 5, 10)
    perturbed_df = history_df.withColumns(
        {
            name: when(col("date") >= cutoff_date, col(name) * 7).otherwise(col(name))
            for name in ("price", "market_cap", "total_volume")
        }
    )
    original_forecasts_df, perturbed_forecasts_df = (
        volume.forecast_volume(df, date(2025, 5, 1)).filter(col("date") <= cutoff_date)
        for df in (history_df, perturbed_df)
    )
    assert_same_rows(
        original_forecasts_df.drop("actual_log_volume"),
        collect_dicts(perturbed_forecasts_df.drop("actual_log_volume")),
    )


@pytest.mark.parametrize("first_day", [date(2025, 4, 29), date(2025, 5, 1)])
def test_forecast_handles_minimal_training_data(spark, first_day):
    volumes = [1, 1, 1, 1, 0, 1, None, 1]
    history = [
        ("aaa", first_day + timedelta(n), None, None, v) for n, v in enumerate(volumes)
    ]
    forecasts_df = volume.forecast_volume(
        frame(spark, PRICE_HISTORY, history), date(2025, 5, 1)
    )
    assert set(collect_sorted_tuples(forecasts_df, "predicted_log_volume")) == {(0,)}


def test_recommendations_are_personalized_and_exclude_purchased_coins(spark):
    baskets = ["ab"] * 3 + ["xy"] * 9 + ["a", "abxy"]
    ledger = [
        make_transaction(
            f"2024-01-0{n + 1}",
            got=(1, symbol.upper()),
            gave=(1, "USD"),
            account=account,
        )
        for account, basket in enumerate(baskets)
        for n, symbol in enumerate(basket)
    ]
    ledger.append(make_transaction("2024-02-01", got=(1, "GIFT"), account=0))
    ledger.append(
        make_transaction("2025-02-01", got=(1, "LATE"), gave=(1, "USD"), account=0)
    )
    recommender = Recommender(frame(spark, LEDGER, ledger), NEW_YEAR)
    account_filter = col("account_id") >= 12
    recommendations = collect_sorted_tuples(
        recommender.suggestions().filter(account_filter)
    )
    assert recommendations == [(12, 1, "b"), (12, 2, "x"), (12, 3, "y")]
    baseline = collect_sorted_tuples(recommender.baseline().filter(account_filter))
    assert baseline == [(12, 1, "x"), (12, 2, "y"), (12, 3, "b")]


def test_least_purchased_coin_in_large_basket_affects_recommendations(spark):
    common_purchases = [f"c{n}" for n in range(20)] * 2
    baskets = [
        [*common_purchases, "x"],
        [*common_purchases, "y"],
        *[["x", "near x"], ["y", "near y"]] * 5,
    ]
    ledger = [
        make_transaction(
            NEW_YEAR - timedelta(1 + n),
            got=(1, symbol),
            gave=(1, "USD"),
            account=account,
        )
        for account, basket in enumerate(baskets)
        for n, symbol in enumerate(basket)
    ]
    top_recommendations_df = Recommender(
        frame(spark, LEDGER, ledger), NEW_YEAR
    ).suggestions(1)
    assert collect_sorted_tuples(top_recommendations_df)[:2] == [
        (0, 1, "near x"),
        (1, 1, "near y"),
    ]


def test_recommendations_outperform_popularity_baseline_on_held_out_purchases(
    spark, data_dir
):
    location = data_dir / "sf0.1"
    train_purchases = defaultdict(set)
    held_out_purchases = defaultdict(set)
    for row in pq.read_table(location / "ledger.parquet").to_pylist():
        is_swap = None not in (row["received_currency"], row["sent_currency"])
        is_purchase = is_swap and (row["received_quantity"] or 0) > 0
        if is_purchase and row["received_currency"].lower() != "usd":
            purchases = (
                train_purchases if row["date"] < NEW_YEAR else held_out_purchases
            )
            purchases[row["account_id"]].add(row["received_currency"].lower())
    buyer_counts = Counter(
        symbol for symbols in train_purchases.values() for symbol in symbols
    )
    popular_symbols = sorted(
        buyer_counts, key=lambda symbol: (-buyer_counts[symbol], symbol)
    )

    recommendations = defaultdict(set)
    for account, _, symbol in collect_sorted_tuples(
        models.recommend_coins(spark, str(location))
    ):
        recommendations[account].add(symbol)
    hits = baseline_hits = 0
    for account, purchases in train_purchases.items():
        assert len((recommendations[account] & set(buyer_counts)) - purchases) == 5
        hits += bool(recommendations[account] & held_out_purchases[account])
        baseline = [symbol for symbol in popular_symbols if symbol not in purchases][:5]
        baseline_hits += bool(held_out_purchases[account].intersection(baseline))
    assert hits >= 1.1 * baseline_hits > 100


def test_single_feature_outlier_ranks_first_in_its_account(spark):
    rng = random.Random(11)
    outlier_start = datetime(2024, 6, 1, 0, 30)

    def make_purchase(account, day, hour=10, coin="AAA", dollars=None, fee_rate=0.01):
        dollars = dollars or rng.randint(100, 200)
        timestamp = day + timedelta(hours=hour)
        fee = round(dollars * fee_rate, 2)
        return make_transaction(
            timestamp, got=(1, coin, dollars), account=account, fee_cost_basis=fee
        )

    outlier_overrides = {
        "size": {"dollars": 150_000_000},
        "hour": {"hour": 3},
        "coin": {"coin": "BBB"},
        "fee": {"fee_rate": 0.4},
    }
    days = [datetime(2024, 1, 1) + timedelta(days=n) for n in range(300)]
    ledger = [make_purchase(account, day) for account in range(4) for day in days]
    # The outlier hour and coin are normal for a different account.
    ledger += [make_purchase(4, day, 3, "BBB", 50_000) for day in days]
    ledger += [
        make_purchase(account, outlier_start, **overrides)
        for account, overrides in enumerate(outlier_overrides.values())
    ]
    ledger.append(make_transaction("2024-01-01", account=5))
    ranked = collect_dicts(
        anomalies.rank_for_review(
            anomalies.score_transactions(frame(spark, LEDGER, ledger))
        )
    )
    assert len({(row["account_id"], row["place"]) for row in ranked}) == len(ledger)
    assert all(row["score"] >= 0 for row in ranked)
    top_by_account = {row["account_id"]: row for row in ranked if row["place"] == 1}
    assert [
        (top_by_account[n]["date"].minute, top_by_account[n]["reason"])
        for n in range(4)
    ] == [(30, feature) for feature in outlier_overrides]
    assert top_by_account[0]["flagged"]
    assert {row["date"].minute for row in ranked if row["flagged"]} == {30}


def test_all_sample_transactions_are_ranked_and_few_are_flagged(spark, data_dir):
    location = str(data_dir / "sf0.01")
    ranked_df = models.flag_unusual_transactions(spark, location)
    scored_count, flagged_count = ranked_df.agg(
        count("score"), count_if("flagged")
    ).first()
    assert scored_count == Store(spark, location).read(LEDGER).count()
    assert 0 < flagged_count < 0.03 * scored_count


def test_held_out_scores_are_stored(spark, store, data_dir):
    Store(spark, str(data_dir / "sf0.001")).branch(
        [LEDGER, PRICE_HISTORY], store.folder.uri
    )
    evaluate_models(store, date(2025, 6, 30))
    scores = dict(collect_sorted_tuples(store.read(MODEL_SCORES), "measure", "value"))
    assert {"model_hits", "baseline_hits", "model_rmse", "baseline_rmse"} < set(scores)
    assert 0.8 < scores["accuracy"] <= 1
