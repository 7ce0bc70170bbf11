"""Model tests using held-out dates and synthetic data with known results."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from flightmill.models import anomalies, clusters, delays, queries
from flightmill.models.forecast import forecast_volumes
from flightmill.schema import AIRPORT_SCHEMA, FLIGHT_COLUMNS
from flightmill.sources import dataset
from tests import awkward
from tests.support import NULL_FLIGHT, bag, make_flight, make_df

CUTOFF = date.fromisoformat(queries.DEFAULT_CUTOFF)


def test_delay_model_beats_mean_baseline_on_holdout(spark, medium_dir):
    flights = dataset.flights(spark, medium_dir).toPandas().dropna(subset="flight_date")
    delay_change = (flights.arrival_delay - flights.departure_delay).dropna()
    scored = queries.arrival_delay_model(spark, medium_dir).toPandas()
    baseline = (
        scored.departure_delay + delay_change[flights.flight_date < CUTOFF].mean()
    )
    assert len(scored) == len(delay_change[flights.flight_date >= CUTOFF])
    mae = (scored.predicted_delay - scored.arrival_delay).abs().mean()
    assert mae < 0.9 * (baseline - scored.arrival_delay).abs().mean()


def test_risk_model_ranks_late_flights_higher_on_holdout(spark, medium_dir):
    scored = queries.late_arrival_risk(spark, medium_dir).toPandas()
    late_count = scored.is_late.sum()
    on_time_count = (~scored.is_late).sum()
    roc_auc = (
        scored.risk.rank()[scored.is_late].mean() - (late_count + 1) / 2
    ) / on_time_count
    assert roc_auc > 0.65
    assert scored.risk.mean() == pytest.approx(scored.is_late.mean(), abs=0.03)


@pytest.mark.parametrize(
    "training",
    [awkward.flights(), [make_flight()], []],
    ids=["awkward", "one flight", "no flight"],
)
def test_predictions_are_finite_and_have_no_target_leakage(spark, tmp_path, training):
    delays.train_delay_model(make_df(spark, training), f"{tmp_path}/delay")
    delays.train_risk_model(make_df(spark, training), f"{tmp_path}/risk")
    unseen = [
        make_flight(id=3, airline_code="new"),
        NULL_FLIGHT | {"id": 4, "departure_delay": 5},
    ]
    flights = make_df(
        spark,
        [make_flight(id=1), make_flight(id=2, arrival_delay=500, airtime=9), *unseen],
    )
    scored = delays.predict_delays(flights, f"{tmp_path}/delay")
    scored = delays.predict_risks(scored, f"{tmp_path}/risk").orderBy("id").toPandas()
    assert np.isfinite(scored.predicted_delay).all() and scored.risk.between(0, 1).all()
    assert scored.predicted_delay[0] == scored.predicted_delay[1]
    assert scored.risk[0] == scored.risk[1]


@pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    daily_counts = bag(
        dataset.flights(spark, data_dir).select("airline_code", "flight_date").dropna()
    )
    active_airlines = {
        airline for airline, day in daily_counts if 0 < (CUTOFF - day).days <= 28
    }
    rows = queries.airline_volume_forecast(spark, data_dir).collect()
    days = [CUTOFF + timedelta(offset) for offset in range(14)]
    expected = Counter(
        (code, day, daily_counts[code, day]) for code in active_airlines for day in days
    )
    assert Counter(row[:3] for row in rows) == expected

    def predict_seasonal_naive(row) -> int:
        return daily_counts[
            row.airline_code,
            CUTOFF + timedelta((row.flight_date - CUTOFF).days % 7 - 7),
        ]

    total_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert total_error < 0.9 * sum(
        abs(predict_seasonal_naive(row) - row.actual) for row in rows
    )


def test_forecast_follows_trends_stays_non_negative_and_ignores_future_data(spark):
    def make_flights(airline: str, counts: dict[int, int]) -> list[dict]:
        days = Counter(counts).elements()
        return [
            make_flight(airline_code=airline, flight_date=CUTOFF + timedelta(day))
            for day in days
        ]

    history = make_flights("up", {day: 57 + day for day in range(-56, 0)})
    history += make_flights(
        "down", {day: -day for day in range(-56, 0)}
    ) + make_flights("gone", {-29: 5})
    future = make_flights("up", {0: 500}) + make_flights("new", {3: 5})
    forecasts = []
    for flights in (history, history + future):
        rows = forecast_volumes(make_df(spark, flights), str(CUTOFF)).collect()
        forecasts.append({row[:2]: row.forecast for row in rows})
    assert forecasts[0] == forecasts[1]
    assert len(forecasts[0]) == 28
    assert forecasts[0]["up", CUTOFF + timedelta(13)] == pytest.approx(70, abs=4)
    assert forecasts[0]["down", CUTOFF + timedelta(13)] == 0


def test_forecast_uses_long_term_history(spark):
    def forecast_first_day(days: list[int]) -> float:
        flights = make_df(
            spark, [make_flight(flight_date=CUTOFF + timedelta(day)) for day in days]
        )
        return (
            forecast_volumes(flights, str(CUTOFF), 1, half_life=1000).first().forecast
        )

    baseline = [*range(-200, 0)] * 20
    weekly_spikes = [*range(-196, -70, 7)] * 100
    assert forecast_first_day(baseline + weekly_spikes) > 1.5 * forecast_first_day(
        baseline
    )


def test_fit_raises_when_not_converged(spark, monkeypatch, medium_dir):
    monkeypatch.setattr(delays, "MAX_PASSES", 2)
    monkeypatch.setattr(clusters, "MAX_PASSES", 1)
    model_queries = (
        queries.arrival_delay_model,
        queries.late_arrival_risk,
        queries.airport_profile_clusters,
    )
    for query in model_queries:
        with pytest.raises(RuntimeError, match="passes"):
            query(spark, medium_dir)


def test_forecast_is_robust_to_single_day_outlier(spark):
    days = [*range(-56, 0)] * 20 + [-10] * 2000
    flights = make_df(
        spark, [make_flight(flight_date=CUTOFF + timedelta(day)) for day in days]
    )
    forecasts = [
        row.forecast for row in forecast_volumes(flights, str(CUTOFF)).collect()
    ]
    assert forecasts == pytest.approx([20] * 14, abs=3)


def test_airports_are_assigned_to_nearest_centroid(spark, medium_dir):
    flights = dataset.flights(spark, medium_dir)
    airports = dataset.airports(spark, medium_dir)
    known_airports = {row.airport_code for row in airports.collect()}
    bucket_counts = Counter(
        (airport, time // 300)
        for airport, time in flights.select("source_airport", "departure_time")
        .dropna()
        .collect()
        if airport in known_airports and 0 <= time < 2400 and time % 100 < 60
    )
    histograms = {
        airport: np.array([bucket_counts[airport, i] for i in range(8)])
        for airport in known_airports
    }
    result = queries.airport_profile_clusters(spark, medium_dir).toPandas()
    totals = {
        airport: counts.sum()
        for airport, counts in histograms.items()
        if counts.sum() >= 20
    }
    assert dict(zip(result.source_airport, result.departures)) == totals

    profiles = np.array(
        [histograms[airport] / totals[airport] for airport in result.source_airport]
    )
    centroids = np.array(
        [profiles[result.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == result.cluster).all()
    np.testing.assert_allclose(
        result.centre_distance, distances.min(axis=1), atol=1e-12
    )
    assert (result.centre_distance**2).sum() < 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("different", [0, 1, 3, 5])
def test_cluster_count_matches_distinct_profile_count(spark, different):
    times = {
        f"A{n}": 300 * min(n, different - 1) for n in range(40 if different else 0)
    }
    flights = [
        make_flight(source_airport=code, departure_time=time)
        for code, time in times.items()
    ]
    airports = make_df(
        spark, [{"airport_code": code} for code in times], AIRPORT_SCHEMA
    )
    profiles = clusters.build_departure_profiles(
        make_df(spark, flights), airports, min_departures=1
    )
    rows = clusters.cluster_profiles(profiles).collect()
    assert len(rows) == len(times)
    assert len({row.cluster for row in rows}) == different


def test_empty_kmeans_clusters_are_filled(spark, monkeypatch, medium_dir):
    monkeypatch.setattr(clusters, "KMeans", lambda **kwargs: KMeans(**kwargs).setK(2))
    rows = queries.airport_profile_clusters(spark, medium_dir).collect()
    assert {row.cluster for row in rows} == set(range(5))


def test_injected_anomalies_score_highest_with_correct_reasons(spark):
    rng = random.Random(6)

    def make_normal_flight(destination: str, hours: int) -> dict:
        delay = rng.choice([0, 5, 240])
        delay_change = rng.randint(-6, 6)
        return make_flight(
            id=0,
            destination_airport=destination,
            distance=450 * hours,
            arrival_time=830 + 100 * hours,
            departure_delay=delay,
            arrival_delay=delay + delay_change,
            airtime=60 * hours + delay_change + rng.randint(-4, 4),
        )

    flights = [
        make_normal_flight(f"D{hours}", hours)
        for hours in range(1, 6)
        for _ in range(40)
    ]
    # Each injected value would be normal on another route or for another flight.
    outliers = [
        make_normal_flight("D1", 1) | {"id": 1, "distance": 2250},
        make_normal_flight("D5", 5) | {"id": 2, "airtime": 60, "arrival_time": None},
        make_normal_flight("D2", 2) | {"id": 3, "arrival_time": 1330},
        make_normal_flight("D3", 3)
        | {"id": 4, "departure_delay": 240, "arrival_delay": 0, "airtime": None},
    ]
    df = make_df(
        spark, [*flights, *outliers, make_normal_flight("new route", 3), NULL_FLIGHT]
    )
    scored = anomalies.score_flights(df, anomalies.compute_route_baselines(df))
    ranked = scored.orderBy(F.desc("score")).collect()
    expected_reasons = {
        1: "distance",
        2: "airtime",
        3: "block_minutes",
        4: "minutes_lost",
    }
    assert {row.id: row.reason for row in ranked[:4]} == expected_reasons
    assert ranked[3].score > 5 * ranked[4].score


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_every_record_has_finite_anomaly_score(spark, request, data):
    data_dir = request.getfixturevalue(data)
    scored = queries.unusual_flight_scores(spark, data_dir)
    assert bag(scored.select(*FLIGHT_COLUMNS)) == bag(dataset.flights(spark, data_dir))
    assert all(
        0 <= score < float("inf") for (score,) in scored.select("score").collect()
    )
