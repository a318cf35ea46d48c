"""Tests for sketches and models: error bounds, baseline comparisons and data leakage."""

import math
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokeflow.analytics import sketches
from spokeflow.functions.clock import timestamp_literal
from spokeflow.models import forecasts, imputation, outlook, rhythms, trips
from spokeflow.operators.readings import is_spike
from spokeflow.operators.similarity import find_similar_vectors
from spokeflow.operators.sql import HOURLY_CTE
from spokeflow.operators.stations import get_located_stations
from spokeflow.session import preferring
from spokeflow.sources.tables import dock_readings, station_records
from tests.brute_force import group_by
from tests.support import assert_same_rows, run_sql, read_table_rows, to_tuples

FILL_RATIO_SUBQUERY = (
    "(SELECT *, bikes / (bikes + locks) AS fill FROM samples WHERE bikes + locks > 0)"
)


def select(data_dir, query):
    return to_tuples(run_sql(data_dir, f"WITH {HOURLY_CTE} SELECT {query}"))


def build_hour_offset_join(alias, hours):
    return f"""JOIN hourly {alias} ON {alias}.station_id = now.station_id
               AND {alias}.hour_start = now.hour_start + INTERVAL {hours} HOUR"""


def load_station_profiles(data_dir):
    hourly_fill_subquery = f"(SELECT station_id, hour(updated_at) h, avg(fill) AS fill FROM {FILL_RATIO_SUBQUERY} GROUP BY ALL)"
    query = f"station_id, list(fill ORDER BY h) FROM {hourly_fill_subquery} GROUP BY ALL HAVING count(*) = 24"
    return {station: np.array(profile) for station, profile in select(data_dir, query)}


def validate_and_compute_recall(matches, vectors):
    """Validate ranks and distances, and return recall@5 against the exact nearest neighbours."""
    all_vectors = np.stack(list(vectors.values()))
    hits = 0
    matches_by_query = group_by(sorted(matches), lambda match: match[0])
    assert matches_by_query.keys() == vectors.keys()
    for query_id, rows in matches_by_query.items():
        _, ranks, neighbour_ids, distances = zip(*rows)
        assert ranks == (1, 2, 3, 4, 5) and len({query_id, *neighbour_ids}) == 6
        assert sorted(zip(distances, neighbour_ids)) == list(
            zip(distances, neighbour_ids)
        )
        assert distances == pytest.approx(
            [math.dist(vectors[query_id], vectors[n]) for n in neighbour_ids]
        )
        fifth_nearest_distance = np.sort(
            np.linalg.norm(all_vectors - vectors[query_id], axis=1)
        )[5]
        hits += sum(
            distance <= fifth_nearest_distance + 1e-12 for distance in distances
        )
    return hits / len(matches)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = {
        row[:2]: row[2:]
        for row in to_tuples(sketches.approx_distinct_counts(spark, data_dir))
    }
    exact = select(
        data_dir,
        """grain, date_trunc(grain, fetched_at)::DATE, count(*), count(DISTINCT station_id),
           count(DISTINCT (station_id, updated_at)) FILTER (updated_at IS NOT NULL)
           FROM (SELECT *, unnest(['day', 'week']) AS grain FROM readings) GROUP BY ALL""",
    )
    assert len(estimates) == len(exact)
    for grain, period_start, row_count, *distinct_counts in exact:
        assert estimates[grain, period_start][0] == row_count
        assert estimates[grain, period_start][1:] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_fill_quantiles_have_bounded_rank_error(spark, data_dir):
    estimates = {
        row[:2]: row[2:]
        for row in to_tuples(sketches.approx_fill_quantiles(spark, data_dir))
    }
    exact = select(
        data_dir,
        f"folder, hour(updated_at), list(fill) FROM {FILL_RATIO_SUBQUERY} GROUP BY ALL",
    )
    assert len(estimates) == len(exact)
    for folder, hour, fill_ratios in exact:
        count, *quantiles = estimates[folder, hour]
        assert count == len(fill_ratios)
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles):
            assert (
                sum(ratio < estimate for ratio in fill_ratios)
                <= (probability + 0.01) * count + 1
            )
            assert (
                sum(ratio <= estimate for ratio in fill_ratios)
                >= (probability - 0.01) * count - 1
            )


def test_similar_stations_have_high_recall(spark, sample_dir):
    assert (
        validate_and_compute_recall(
            to_tuples(rhythms.similar_stations(spark, sample_dir)),
            load_station_profiles(sample_dir),
        )
        >= 0.9
    )


def test_similarity_search_widens_for_unclustered_vectors(spark):
    vectors = dict(
        enumerate([*np.random.default_rng(1).random((2000, 24)), *np.zeros((1000, 24))])
    )
    vectors_df = spark.createDataFrame(
        [(n, v.tolist()) for n, v in vectors.items()], ["id", "vector"]
    )
    matches_df = find_similar_vectors(vectors_df, 5).select(
        "id", "place", "other_id", "distance"
    )
    assert validate_and_compute_recall(to_tuples(matches_df), vectors) >= 0.95


def test_clusters_explain_most_of_the_variance(spark, sample_dir, tmp_path):
    profiles = load_station_profiles(sample_dir)
    path = str(tmp_path / "clusters")
    rows = sorted(to_tuples(rhythms.usage_pattern_clusters(spark, sample_dir, path)))
    rows_by_cluster = group_by(rows, lambda row: row[1])
    assert [row[0] for row in rows] == sorted(profiles) and list(rows_by_cluster) == [
        1,
        2,
        3,
        4,
        5,
    ]
    centroids = np.stack(
        [
            np.mean([profiles[r[0]] for r in group], axis=0)
            for group in rows_by_cluster.values()
        ]
    )
    distances = {
        station: np.linalg.norm(centroids - profile, axis=1)
        for station, profile in profiles.items()
    }
    for station, cluster, mean_fill, distance in rows:
        assert (mean_fill, distance) == pytest.approx(
            (profiles[station].mean(), distances[station][cluster - 1])
        )
    assert np.mean([distances[row[0]].argmin() + 1 == row[1] for row in rows]) >= 0.95
    assert (
        np.mean([row[3] ** 2 for row in rows])
        <= np.var(list(profiles.values()), axis=0).sum() / 2
    )
    cluster_sizes_df = spark.read.parquet(path).select("cluster_no", "size")
    assert_same_rows(
        cluster_sizes_df,
        [(cluster, len(group)) for cluster, group in rows_by_cluster.items()],
    )


def test_cluster_count_is_limited_by_distinct_profiles(spark, tmp_path):
    rows = [(station, [station % 2 / 2] * 24) for station in range(1, 9)]
    clusters_df = rhythms.cluster_profiles(
        spark.createDataFrame(rows, ["station_id", "profile"]), f"{tmp_path}/c"
    )
    assert_same_rows(
        clusters_df,
        [(station, 2 - station % 2, station % 2 / 2, 0.0) for station, _ in rows],
    )


def test_outlook_matches_transition_matrix_powers(spark, data_dir):
    build_level_sql = "if({0}.bikes = 0, 0, ceil(4 * {0}.bikes / ({0}.bikes + {0}.locks)))::INT".format
    transitions = select(
        data_dir,
        f"now.station_id, {build_level_sql('now')}, {build_level_sql('a')} FROM hourly now {build_hour_offset_join('a', 1)}",
    )
    expected = []
    for station, station_transitions in group_by(
        transitions, lambda transition: transition[0]
    ).items():
        counts, transition_matrix = np.zeros((5, 5), int), np.eye(5)
        np.add.at(counts, tuple(np.array(station_transitions)[:, 1:].T), 1)
        observed_levels = [level for level in range(1, 5) if counts[level].any()]
        transition_matrix[observed_levels] = counts[observed_levels] / counts[
            observed_levels
        ].sum(axis=1, keepdims=True)
        for level in observed_levels:
            empty_probabilities = [
                float(np.linalg.matrix_power(transition_matrix, n)[level, 0])
                for n in (1, 6, 24)
            ]
            expected.append(
                (station, level, int(counts[level].sum()), *empty_probabilities)
            )
    assert_same_rows(outlook.empty_outlook_by_level(spark, data_dir), expected)


def test_forecast_beats_persistence_baseline(spark, sample_dir, tmp_path):
    forecast_df = forecasts.bikes_forecast(spark, sample_dir, str(tmp_path))
    holdout_query = f"""now.station_id, now.hour_start, now.bikes, a.bikes FROM hourly now {build_hour_offset_join("a", 3)}
                WHERE now.hour_start >= '2024-03-18'"""
    assert_same_rows(
        forecast_df.drop("predicted_bikes"), select(sample_dir, holdout_query)
    )
    current, actual, predicted = np.array([row[2:] for row in to_tuples(forecast_df)]).T
    rmse = np.sqrt(np.mean((predicted - actual) ** 2))
    assert predicted.min() >= 0 and rmse <= 0.9 * np.sqrt(
        np.mean((current - actual) ** 2)
    )
    non_spike_mask = np.maximum(current, actual) < 255
    assert np.linalg.norm((predicted - actual)[non_spike_mask]) <= 0.8 * np.linalg.norm(
        (current - actual)[non_spike_mask]
    )
    assert spark.read.json(f"{tmp_path}/scores").first().rmse == pytest.approx(rmse)


def test_stockout_risk_has_high_auc_and_is_calibrated(spark, sample_dir, tmp_path):
    risks_df = forecasts.stockout_risk(spark, sample_dir, str(tmp_path))
    holdout_query = f"""now.station_id, now.hour_start, now.bikes, a.bikes = 0 OR b.bikes = 0
                FROM hourly now {build_hour_offset_join("a", 1)} {build_hour_offset_join("b", 2)}
                WHERE now.hour_start >= '2024-03-18' AND now.bikes > 0"""
    assert_same_rows(risks_df.drop("risk"), select(sample_dir, holdout_query))
    labels, risk = np.array([row[3:] for row in to_tuples(risks_df)]).T
    auc = (
        np.searchsorted(np.sort(risk[labels == 0]), risk[labels == 1]).mean()
        / (labels == 0).sum()
    )
    assert auc >= 0.85 and np.mean((risk - labels) ** 2) < labels.var()
    assert spark.read.json(
        f"{tmp_path}/scores"
    ).first().area_under_roc == pytest.approx(auc, abs=0.01)


@pytest.mark.parametrize(
    "model", [forecasts.forecast_bikes, forecasts.forecast_stockouts]
)
def test_predictions_do_not_depend_on_future_counts(
    spark, awkward_dir, tmp_path, model
):
    start = datetime(2024, 3, 9)
    cutoff = timestamp_literal(start + timedelta(hours=1))
    readings_df = dock_readings(spark, awkward_dir)
    is_future = (F.col("updated_at") >= cutoff) & (F.col("bikes") >= 0)
    perturbed_df = readings_df.withColumn(
        "bikes", F.when(is_future, 0).otherwise(F.col("bikes"))
    )
    original_predictions_df, perturbed_predictions_df = (
        model(df, f"{tmp_path}/{n}", start)
        .where(F.col("hour_start") < cutoff)
        .drop("actual_bikes", "ran_empty")
        for n, df in enumerate([readings_df, perturbed_df])
    )
    assert not original_predictions_df.isEmpty()
    assert_same_rows(perturbed_predictions_df, to_tuples(original_predictions_df))


def test_imputation_beats_forward_fill_without_holdout_leakage(spark, sample_dir):
    estimates_df = imputation.offline_count_imputation(spark, sample_dir)
    baseline_rows = select(
        sample_dir,
        """station_id, hour_start, if(bikes IS NULL, 'offline', 'hidden'), bikes,
           coalesce(last_value(if(hidden, NULL, bikes) IGNORE NULLS)
                    OVER (PARTITION BY station_id ORDER BY hour_start), 0)
           FROM (SELECT DISTINCT station_id, date_trunc('hour', updated_at) AS hour_start,
                        hour(hour_start) BETWEEN 6 AND 9 AND hour_start >= '2024-03-18' AS hidden
                 FROM settled) LEFT JOIN hourly USING (station_id, hour_start)
           QUALIFY hidden OR bikes IS NULL""",
    )
    assert_same_rows(
        estimates_df.drop("estimated_bikes"), [row[:4] for row in baseline_rows]
    )
    imputed_rows = to_tuples(estimates_df)
    assert all(0 <= row[4] < math.inf for row in imputed_rows)
    imputation_error, baseline_error = (
        sum(abs(r[4] - r[3]) for r in rows if r[2] == "hidden")
        for rows in (imputed_rows, baseline_rows)
    )
    assert imputation_error <= 0.7 * baseline_error

    holdout_condition = "hour(updated_at) BETWEEN 6 AND 9 AND date(updated_at) >= '2024-03-18' AND bikes >= 0"
    perturbed_df = dock_readings(spark, sample_dir).withColumn(
        "bikes", F.expr(f"if({holdout_condition}, 99, bikes)")
    )
    perturbed_estimates_df = imputation.impute_bikes(perturbed_df).select(
        "station_id", "hour_start", "estimated_bikes"
    )
    assert_same_rows(
        perturbed_estimates_df, [(*row[:2], row[4]) for row in imputed_rows]
    )


def test_spike_detection_uses_per_station_baseline(spark):
    counts = {1: [20, 255, 255, 21, 32_767, 0, 22], 2: [250, 255, 300]}
    rows = [
        (station, hour, n)
        for station in counts
        for hour, n in enumerate(counts[station])
    ]
    hourly_df = spark.createDataFrame(rows, ["station_id", "hour_no", "docks"])
    spikes_df = (
        hourly_df.withColumn("spike", is_spike(F.col("docks")))
        .where("spike")
        .drop("spike")
    )
    assert_same_rows(spikes_df, [(1, 1, 255), (1, 2, 255), (1, 4, 32_767)])


def test_rebuilding_daily_sketches_is_idempotent(spark, awkward_dir, tmp_path):
    initial_rows = to_tuples(
        sketches.approx_distinct_counts(spark, awkward_dir, str(tmp_path))
    )
    rerun_df = sketches.approx_distinct_counts(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        rerun_df.select("grain", "period_start", "row_count"),
        [row[:3] for row in initial_rows],
    )


@pytest.fixture(params=["2000", "1"], ids=["whole", "in_strips"])
def any_strips(spark, request):
    with preferring(spark, {"spark.spokeflow.blockRows": request.param}):
        yield


def estimate_meridian_trips(spark, latitudes, taken, returned):
    counts = [
        (n, 8, "net", int(a), int(b)) for n, (a, b) in enumerate(zip(taken, returned))
    ]
    turnover_df = spark.createDataFrame(
        counts, ["station_id", "hour_no", "folder", "taken", "returned"]
    )
    locations_df = spark.createDataFrame(
        [(n, "net", (float(latitude), 10.0)) for n, latitude in enumerate(latitudes)],
        "station_id long, folder string, position struct<latitude: double, longitude: double>",
    )
    return trips.estimate_trips(turnover_df, locations_df).collect()


def test_large_network_trips_match_iterative_proportional_fitting(spark, any_strips):
    rng = np.random.default_rng(0)
    latitudes, (taken, returned) = 50 + rng.random(600) / 4, rng.integers(
        1, 200, (2, 600)
    )
    distances_m = np.radians(abs(latitudes[:, None] - latitudes)) * 6_371_000
    expected = (np.exp(-distances_m / 700) + 0.001) * (1 - np.eye(600))
    for _ in range(300):
        expected *= returned / expected.sum(axis=0)
        expected *= (taken / expected.sum(axis=1))[:, None]

    estimated_trips = estimate_meridian_trips(spark, latitudes, taken, returned)
    rides = np.zeros((600, 600))
    assert sum(row.rides for row in estimated_trips if row.destination_id is None) == 0
    for row in estimated_trips:
        rides[row.origin_id, row.destination_id] = row.rides
        assert (
            abs(row.distance_m - distances_m[row.origin_id, row.destination_id]) < 0.001
        )
    assert (rides.sum(axis=1) == taken).all()
    assert abs(rides - expected).max() < 1.1


@pytest.mark.parametrize(
    "taken, returned, expected",
    [
        ((50, 50, 0), (50, 50, 0), {(0, 1): 50, (1, 0): 50}),
        (
            (8, 1, 1),
            (7, 2, 1),
            {(0, None): 5, (0, 1): 2, (0, 2): 1, (1, 0): 1, (2, 0): 1},
        ),
        (
            (6, 6, 6),
            (6, 6, 6),
            {(a, b): 3 for a in range(3) for b in range(3) if a != b},
        ),
    ],
)
def test_destination_is_null_only_for_departures_exceeding_returns_elsewhere(
    spark, taken, returned, expected
):
    estimated_trips = estimate_meridian_trips(spark, (50, 51, 52), taken, returned)
    assert {
        (row.origin_id, row.destination_id): row.rides for row in estimated_trips
    } == expected


def test_trips_match_both_marginals_at_any_distance_and_prefer_nearby_stations(
    spark, any_strips
):
    counts = {
        1: (300, 0),
        2: (0, 150),
        3: (0, 50),
        28: (0, 200),
        29: (150, 0),
        900: (0, 50),
    }
    rows = [(station, 8, "net", *turnover) for station, turnover in counts.items()]
    rows += [(7, 8, "nowhere", 4, 9), (1, 9, "net", 5, 0), (2, 10, "net", 6, 6)]
    turnover_df = spark.createDataFrame(
        rows, ["station_id", "hour_no", "folder", "taken", "returned"]
    )
    locations_df = spark.createDataFrame(
        [(station, "net", (50 + max(station, 3) / 1000, 10.0)) for station in counts],
        "station_id long, folder string, position struct<latitude: double, longitude: double>",
    )
    estimated_trips = trips.estimate_trips(turnover_df, locations_df).collect()
    rides = Counter(
        {(row.origin_id, row.destination_id): row.rides for row in estimated_trips}
    )
    assert [rides.pop((station, None)) for station in (7, 1, 2)] == [4, 5, 6]
    for station, (taken, returned) in counts.items():
        assert sum(n for (origin, _), n in rides.items() if origin == station) == taken
        assert (
            abs(
                sum(
                    n for (_, destination), n in rides.items() if destination == station
                )
                - returned
            )
            <= 2
        )
    assert max(row.fit_residual or 0 for row in estimated_trips) <= 0.001
    assert rides[1, 2] / 300 > rides[29, 2] / 150


def test_trips_account_for_all_departures_and_approximate_logged_rides(
    spark, sample_dir
):
    turnover_df = trips.hourly_turnover(dock_readings(spark, sample_dir))
    expected_departures = {
        (row[0], datetime.min + timedelta(hours=row[1])): row[3]
        for row in to_tuples(turnover_df)
    }
    estimated_trips = to_tuples(trips.inferred_trip_matrix(spark, sample_dir))
    departures = Counter()
    for _, hour_start, origin, destination, _, rides, _ in estimated_trips:
        assert origin != destination and rides > 0
        departures[origin, hour_start] += rides
    assert departures == +Counter(expected_departures) and len(
        {row[1:4] for row in estimated_trips}
    ) == len(estimated_trips)

    logged_rides = read_table_rows(sample_dir, "logged_rides")
    common_stations = {ride["origin_id"] for ride in logged_rides} & {
        row[3] for row in estimated_trips
    } - {None}

    def compute_trip_distribution(trip_counts):
        pair_counts = Counter()
        for origin_id, destination_id, count in trip_counts:
            pair_counts[origin_id, destination_id] += count * (
                origin_id != destination_id
                and {origin_id, destination_id} <= common_stations
            )
        total = pair_counts.total()
        return Counter({pair: count / total for pair, count in pair_counts.items()})

    def compute_overlap_with_log(rows):
        logged_distribution = compute_trip_distribution(
            (ride["origin_id"], ride["destination_id"], 1) for ride in logged_rides
        )
        return (
            compute_trip_distribution((row[2], row[3], row[5]) for row in rows)
            & logged_distribution
        ).total()

    locations_df = get_located_stations(station_records(spark, sample_dir))
    trips_without_distance_decay = to_tuples(
        trips.estimate_trips(turnover_df, locations_df, typical_ride_m=math.inf)
    )
    assert compute_overlap_with_log(estimated_trips) > max(
        0.55, 1.1 * compute_overlap_with_log(trips_without_distance_decay)
    )
