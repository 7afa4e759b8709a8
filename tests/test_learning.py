"""Tests for the statistical models, using local brute-force references or holdout accuracy."""

from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from candlemill import defaults
from candlemill.crosscheck import statement
from candlemill.learning import (
    clusters,
    direction,
    factor,
    peers,
    queries,
    suspects,
    volume,
)
from candlemill.models.staging import read_valid_bars, sound_bars
from candlemill.sources.tables import read_table
from tests.builders import day, make_df, series, collect_sorted_tuples
from tests.compare import assert_same_rows, query_duckdb

FIRST_DAY = defaults.FIRST_SCORED_DAY


def load_valid_bars(data_dir):
    """Return valid bars sorted by symbol and date, with clipped log returns and the next bar's values."""
    bars_pdf = (
        query_duckdb(data_dir, statement("sound_bars"))
        .to_pandas()
        .sort_values(["symbol", "date"], ignore_index=True)
    )
    by_symbol = bars_pdf.groupby("symbol")
    next_bars_pdf = by_symbol[["date", "close", "volume"]].shift(-1).add_prefix("next_")
    return bars_pdf.join(next_bars_pdf).assign(
        move=np.log(bars_pdf["close"] / by_symbol["close"].shift()).clip(-0.2, 0.2)
    )


def compute_cosine_similarities(data_dir):
    returns = load_valid_bars(data_dir).pivot(
        index="symbol", columns="date", values="move"
    )
    returns = returns[
        (returns.count(axis=1) >= 20) & (returns.abs().max(axis=1) > 0)
    ].fillna(0)
    unit_vectors = returns.div(np.linalg.norm(returns, axis=1), axis=0)
    return unit_vectors @ unit_vectors.T


def in_order(df, *sort_columns):
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def make_bars_from_returns(spark, returns):
    closes = 100 * np.exp(np.cumsum(np.pad(returns, [(0, 0), (1, 0)]), axis=1))
    rows = [
        row
        for i, price_path in enumerate(closes)
        for row in series(f"S{i:03}", price_path)
    ]
    return sound_bars(make_df(spark, "raw_prices", rows))


def assert_best_peers(actual, similarities, tolerance):
    actual = in_order(actual, "symbol", "peer_rank")
    assert sorted(set(actual["symbol"])) == sorted(similarities.index)
    for symbol, rows in actual.groupby("symbol"):
        candidate_scores = similarities[symbol].drop(symbol)
        top_scores = candidate_scores.nlargest(5).to_numpy()
        assert (
            list(rows["peer_rank"]) == list(range(1, len(top_scores) + 1))
            and rows["peer"].is_unique
        )
        assert rows["similarity"].is_monotonic_decreasing
        assert list(rows["similarity"]) == pytest.approx(
            list(candidate_scores[rows["peer"]]), abs=1e-9
        )
        assert all(rows["similarity"] >= top_scores - tolerance - 1e-9)


def test_peers_match_brute_force_within_tolerance(setting):
    assert_best_peers(
        queries.correlated_peers(*setting),
        compute_cosine_similarities(setting.data_dir),
        peers.TOLERANCE,
    )


@pytest.mark.parametrize("tolerance", [0, peers.TOLERANCE])
def test_finds_peers_across_blocks_when_one_third_of_symbols_are_identical(
    large_spark, tolerance
):
    rng = np.random.default_rng(0)
    returns = 0.01 * (
        rng.normal(size=(6, 25))[np.arange(150) % 6] + 0.4 * rng.normal(size=(150, 25))
    )
    returns[:50] = returns[0]
    unit_vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)
    symbols = [f"S{i:03}" for i in range(150)]
    peers_df = peers.correlated_peers(
        make_bars_from_returns(large_spark, returns), tolerance=tolerance, block_rows=8
    )
    assert_best_peers(
        peers_df,
        pd.DataFrame(unit_vectors @ unit_vectors.T, symbols, symbols),
        tolerance,
    )


def test_peer_search_scales_subquadratically_for_clustered_symbols(spark, monkeypatch):
    original_search = peers._search
    comparisons = Counter()

    def counting_search(members_df, probes_df, cells, *args):
        block_sizes = dict(members_df.groupBy("block").count().collect())
        probe_counts = probes_df.groupBy("block").count().collect()
        num_symbols = sum(block_sizes.values())
        comparisons[num_symbols] += num_symbols * len(cells.pivots) + sum(
            block_sizes[block] * count for block, count in probe_counts
        )
        return original_search(members_df, probes_df, cells, *args)

    monkeypatch.setattr(peers, "_search", counting_search)
    rng = np.random.default_rng(1)
    for num_groups in (30, 60):
        returns = 0.01 * (
            np.tile(rng.normal(size=(num_groups, 60)), (num_groups, 1))
            + rng.normal(0, 0.3, (num_groups**2, 60))
        )
        unit_vectors = returns / np.linalg.norm(returns, axis=1, keepdims=True)
        symbols = [f"S{i:03}" for i in range(num_groups**2)]
        peers_df = peers.correlated_peers(make_bars_from_returns(spark, returns))
        assert_best_peers(
            peers_df,
            pd.DataFrame(unit_vectors @ unit_vectors.T, symbols, symbols),
            peers.TOLERANCE,
        )
    assert comparisons[3_600] < 3_600**2 / 8
    assert comparisons[3_600] / comparisons[900] < 4**1.6


@pytest.mark.parametrize(
    "max_cells", [factor.MAX_CELLS, 3_000], ids=["one pass", "iterated"]
)
def test_market_factor_matches_leading_eigenvector(setting, max_cells):
    factor_pdf = in_order(
        factor.market_factor(read_valid_bars(*setting), max_cells), "symbol"
    )
    similarities = compute_cosine_similarities(setting.data_dir)
    eigenvalues, eigenvectors = np.linalg.eigh(similarities)
    assert list(factor_pdf["symbol"]) == list(similarities.index)
    assert list(factor_pdf["loading"]) == pytest.approx(
        eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum()), abs=1e-6
    )
    assert factor_pdf["explained_share"].to_numpy() == pytest.approx(
        eigenvalues[-1] / len(similarities)
    )


def reference_garch(returns, alpha, beta):
    long_run_variance = variance = np.mean(returns**2)
    cost = 0
    for log_return in returns:
        cost = cost + np.log(variance) + log_return**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * log_return**2
            + beta * variance
        )
    return cost, np.sqrt(variance)


def test_garch_fits_match_reference_and_are_no_worse_than_grid_search(setting):
    returns_by_symbol = {
        symbol: rows.dropna().to_numpy()
        for symbol, rows in load_valid_bars(setting.data_dir).groupby("symbol")["move"]
    }
    fits = queries.fit_volatility_model(*setting).collect()
    assert sorted(fit.symbol for fit in fits) == [
        symbol
        for symbol, returns in returns_by_symbol.items()
        if len(returns) >= 100 and returns.any()
    ]
    param_grid = (
        np.array([pair for pair in product(range(20), repeat=2) if sum(pair) < 20]).T
        / 20
    )
    for fit in fits:
        returns = returns_by_symbol[fit.symbol]
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert (fit.days, fit.mean_square) == (
            len(returns),
            pytest.approx(np.mean(returns**2)),
        )
        assert (fit.cost, fit.next_volatility) == pytest.approx(
            reference_garch(returns, fit.alpha, fit.beta), rel=1e-9
        )
        assert fit.cost <= reference_garch(returns, *param_grid)[0].min() + 1e-6


def spread(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def compute_min_inertia(points, num_restarts=200):
    rng, inertias = np.random.default_rng(1), []
    for _ in range(num_restarts):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(15):
            labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        inertias.append(spread(points, labels))
    return min(inertias)


def test_clusters_have_low_inertia_and_are_independent_of_partitioning(setting):
    clusters_pdf = in_order(queries.cluster_symbols(*setting), "symbol")
    bars_pdf = load_valid_bars(setting.data_dir)
    by_symbol = bars_pdf.assign(
        volume=np.log1p(bars_pdf["volume"]), close=np.log(bars_pdf["close"])
    ).groupby("symbol")
    features = by_symbol.agg({"move": "std", "volume": "mean", "close": "mean"})[
        by_symbol.size() > 20
    ].to_numpy()
    assert clusters_pdf[list(clusters.FEATURES)].to_numpy() == pytest.approx(features)

    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = clusters_pdf["cluster_id"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    assert spread(points, labels) <= 1.1 * compute_min_inertia(points)
    reclustered_df = clusters.cluster_symbols(read_valid_bars(*setting).repartition(5))
    assert list(in_order(reclustered_df, "symbol")["cluster_id"]) == list(labels)


def test_identical_symbols_share_one_cluster(spark):
    clusters_df = clusters.cluster_symbols(
        make_bars_from_returns(spark, np.zeros((5, 25)))
    )
    assert collect_sorted_tuples(clusters_df, "cluster_id") == [(0,)] * 5


def log_loss(labels, probability):
    return -np.log(np.where(labels, probability, 1 - probability)).mean()


def test_direction_model_beats_base_rate_on_holdout(spark, medium_data, warehouse):
    scored_pdf = in_order(
        queries.predict_next_direction(spark, medium_data, location=warehouse.root),
        "symbol",
        "date",
    )
    bars_pdf = load_valid_bars(medium_data)
    bars_pdf["went_up"] = (
        (bars_pdf["next_close"] > bars_pdf["close"])
        .astype("boolean")
        .mask(bars_pdf["next_close"].isna())
    )
    compared_columns = ["symbol", "date", "went_up"]
    holdout_pdf = bars_pdf.loc[
        bars_pdf["date"] >= FIRST_DAY, compared_columns
    ].reset_index(drop=True)
    assert scored_pdf[compared_columns].astype(holdout_pdf.dtypes).equals(holdout_pdf)

    labelled_pdf = scored_pdf.dropna()
    base_rate = bars_pdf.loc[bars_pdf["next_date"] < FIRST_DAY, "went_up"].mean()
    loss, baseline_loss = (
        log_loss(labelled_pdf["went_up"], probability)
        for probability in (labelled_pdf["up_probability"], base_rate)
    )
    assert loss < baseline_loss
    evaluation = warehouse.table(*direction.DIRECTION_EVALUATION).read().first()
    assert evaluation == pytest.approx((len(labelled_pdf), loss, baseline_loss))


def test_direction_model_predicts_equal_probabilities_without_training_data(
    spark, warehouse
):
    scored_df = direction.predict(
        warehouse, make_bars_from_returns(spark, np.ones((1, 3))), day(0)
    )
    assert collect_sorted_tuples(scored_df, "up_probability") == [(0.5,)] * 4


def test_volume_forecast_beats_moving_average_on_holdout(spark, medium_data, warehouse):
    forecast_pdf = in_order(
        queries.forecast_volume(spark, medium_data, location=warehouse.root),
        "symbol",
        "date",
    )
    bars_pdf = load_valid_bars(medium_data)
    bars_pdf["avg_volume_20"] = (
        bars_pdf.groupby("symbol")["volume"]
        .rolling(20, min_periods=1)
        .mean()
        .droplevel(0)
    )
    compared_columns = ["avg_volume_20", "next_volume"]
    assert forecast_pdf[compared_columns].to_numpy() == pytest.approx(
        bars_pdf.loc[bars_pdf["date"] >= FIRST_DAY, compared_columns].to_numpy(),
        nan_ok=True,
    )
    assert forecast_pdf["forecast"].between(0, np.inf, inclusive="left").all()

    log_volumes = np.log1p(
        forecast_pdf.loc[
            forecast_pdf["next_volume"] > 0, ["forecast", *compared_columns]
        ]
    )
    mae, baseline_mae = (
        (log_volumes[column] - log_volumes["next_volume"]).abs().mean()
        for column in ("forecast", "avg_volume_20")
    )
    assert mae <= 0.95 * baseline_mae
    assert warehouse.table(*volume.VOLUME_EVALUATION).read().first() == pytest.approx(
        (len(log_volumes), mae, baseline_mae)
    )


@pytest.mark.parametrize(
    ("model", "prediction"), [(direction, "up_probability"), (volume, "forecast")]
)
def test_predictions_have_no_lookahead_bias_and_need_no_retraining(
    spark, warehouse, awkward_data, model, prediction
):
    bars_df = read_valid_bars(spark, awkward_data)
    is_within_cutoff = col("date") <= day(70)
    point_in_time_df = model.predict(
        warehouse, bars_df.where(is_within_cutoff), FIRST_DAY
    ).select("symbol", "date", prediction)
    no_retrain_df = model.predict(warehouse, bars_df, FIRST_DAY, retrain=False)
    full_history_df = model.predict(warehouse, bars_df, FIRST_DAY)
    assert_same_rows(
        point_in_time_df,
        full_history_df.where(is_within_cutoff).select(*point_in_time_df.columns),
    )
    assert_same_rows(no_retrain_df, full_history_df)


def test_every_valid_bar_has_unique_review_rank(setting):
    queue_pdf = in_order(queries.score_suspect_bars(*setting), "review_rank")
    assert list(queue_pdf["review_rank"]) == list(
        range(1, len(load_valid_bars(setting.data_dir)) + 1)
    )
    assert queue_pdf["revision_probability"].is_monotonic_decreasing
    assert queue_pdf["revision_probability"].between(0, 1, inclusive="neither").all()


def test_revision_model_beats_base_rate_on_holdout(spark, medium_data, warehouse):
    suspects.train(
        warehouse, read_table(spark, medium_data, "price_versions"), defaults.RUN_DATE
    )
    evaluation = warehouse.table(*suspects.REVISION_EVALUATION).read().first()
    assert evaluation.log_loss < evaluation.baseline_log_loss
