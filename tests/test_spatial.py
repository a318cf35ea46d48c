"""Test spatial search, connected components and rebalancing against brute-force implementations."""

import math
import random
import unicodedata
from collections import Counter
from datetime import timedelta
from functools import cache
from itertools import accumulate, combinations, pairwise, permutations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokeflow.analytics import areas, neighbours, rebalancing, tours
from spokeflow.operators.components import connected_components
from spokeflow.operators.matching import greedy_matching
from spokeflow.operators.proximity import (
    find_links_within_radius,
    find_nearest_neighbours,
)
from spokeflow.operators.sql import HOURLY_CTE, SITES_CTE
from spokeflow.sources.tables import SCHEMAS
from tests.brute_force import group_by
from tests.support import assert_same_rows, run_sql, to_tuples

POSITION_SCHEMA = "position struct<latitude: double, longitude: double>"
SURPLUS_EXPR = "arg_max(bikes - (bikes + locks) // 2, updated_at)"


def select(data_dir, query):
    return to_tuples(
        run_sql(data_dir, f"WITH {HOURLY_CTE}, {SITES_CTE} SELECT {query}")
    )


def haversine_metres(a, b):
    hav_lat, hav_lon = (math.sin(math.radians(q - p) / 2) ** 2 for p, q in zip(a, b))
    cos_product = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, hav_lat + cos_product * hav_lon)))


def components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(component)
        for component in {id(c): c for c in component_by_node.values()}.values()
    }


@cache
def edits(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


def match_greedily(stocks, pairs):
    remaining = dict(stocks)
    for pair in sorted(pairs):
        _, donor, receiver = pair[:3]
        if quantity := min(remaining[donor], remaining[receiver]):
            remaining[donor] -= quantity
            remaining[receiver] -= quantity
            yield *pair, quantity


def make_station_feed_df(spark, stations):
    """Build a DataFrame that can be used as both readings and metadata records."""
    columns = ["station_id", "latitude", "longitude", "bikes", "locks", "title"]
    time = F.lit("2024-03-04").cast("timestamp_ntz")
    station_id = F.col("station_id")
    df = spark.createDataFrame(stations, columns).withColumn("folder", F.lit("net"))
    return df.withColumns(
        {
            "updated_at": time,
            "fetched_at": time,
            "reading_id": station_id,
            "record_id": station_id,
        }
    )


def make_skewed_positions(rng):
    """Generate co-located points, clusters centimetres to kilometres wide, and global outliers."""
    clusters = [
        (10 + rng.gauss(0, sigma), 20 + rng.gauss(0, sigma))
        for sigma in (1e-7, 1e-3, 1e-2)
        for _ in range(70)
    ]
    outliers = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(20)]
    return [(10.0, 20.0)] * 120 + clusters + outliers


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("size", [1, 3, 350])
def test_nearest_neighbours_are_exact_at_any_density(spark, size):
    sites = list(enumerate(make_skewed_positions(random.Random(2))[-size:]))
    expected = [
        (station, rank, neighbour, distance)
        for station, origin in sites
        for nearest in [
            sorted(
                (haversine_metres(origin, target), n)
                for n, target in sites
                if n != station
            )
        ]
        for rank, (distance, neighbour) in enumerate(nearest[:3], start=1)
    ]
    sites_df = spark.createDataFrame(sites, f"station_id bigint, {POSITION_SCHEMA}")
    assert_same_rows(find_nearest_neighbours(sites_df, 3), expected)


@pytest.mark.usefixtures("at_scale")
def test_radius_links_count_all_pairs_without_enumerating_them(spark):
    points = list(enumerate(make_skewed_positions(random.Random(3))))
    links_df = find_links_within_radius(
        spark.createDataFrame(points, f"node bigint, {POSITION_SCHEMA}"), 400
    )
    expected = [
        (n, sum(haversine_metres(origin, target) <= 400 for _, target in points))
        for n, origin in points
    ]
    assert_same_rows(links_df.groupBy("node").agg(F.sum("in_range")), expected)
    assert links_df.count() < sum(count for _, count in expected) / 10


@pytest.mark.usefixtures("at_scale")
def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [*pairwise(range(-300, 0)), *((2**62, leaf) for leaf in range(1000, 2000))]
    edges += [tuple(rng.sample(range(900), 2)) for _ in range(500)]
    labels = to_tuples(
        connected_components(spark.createDataFrame(edges, "node long, other_node long"))
    )
    actual = {
        frozenset(n for n, _ in group)
        for group in group_by(labels, lambda r: r[1]).values()
    }
    assert actual == components({node for edge in edges for node in edge}, edges)


@pytest.mark.usefixtures("at_scale")
def test_parallel_matching_equals_sequential_greedy_matching(spark):
    rng = random.Random(5)
    stocks = {station: rng.randint(1, 9) for station in range(300)}
    pairs = [
        (rng.randint(0, 20), donor, receiver)
        for donor in range(0, 300, 2)
        for receiver in range(max(donor - 15, 1), min(donor + 15, 300), 2)
    ]
    transfers_df = greedy_matching(
        spark.createDataFrame(
            [(*item, item[0]) for item in stocks.items()],
            ["station_id", "stock", "region"],
        ),
        spark.createDataFrame(pairs, ["rank", "donor_id", "receiver_id"]),
    )
    assert_same_rows(transfers_df, match_greedily(stocks, pairs))


def test_transfers_are_prioritised_by_distance_then_id(spark, data_dir):
    surplus = Counter(
        dict(select(data_dir, f"station_id, {SURPLUS_EXPR} FROM samples GROUP BY ALL"))
    )
    pairs = [
        (math.floor(distance), a, b, distance)
        for a, b, distance in select(
            data_dir, "* FROM distances WHERE distance_m <= 2000"
        )
        if surplus[a] > 0 > surplus[b]
    ]
    transfers = list(
        match_greedily({station: abs(n) for station, n in surplus.items()}, pairs)
    )
    assert transfers
    assert_same_rows(
        rebalancing.rebalancing_transfers(spark, data_dir),
        [(a, b, quantity, distance) for _, a, b, distance, quantity in transfers],
    )


def test_transfers_for_colocated_and_dense_stations_equal_sequential_greedy_matching(
    spark,
):
    rng = random.Random(6)
    positions = (
        [(50.0, 10.0)] * 150
        + [(50.004, 10.0)] * 90
        + [(50.008, 10.0)] * 70
        + [(50.008004, 10.0)]
    )
    positions += [
        (50 + rng.uniform(-0.02, 0.02), 10 + rng.uniform(-0.02, 0.02))
        for _ in range(30)
    ]
    positions += [
        (49.995 + rng.gauss(0, 5e-4), 10 + rng.gauss(0, 5e-4)) for _ in range(250)
    ]
    rng.shuffle(positions)
    surplus = {
        n: rng.randint(-3, 5) if position[0] < 50.006 else rng.randint(-5, 3)
        for n, position in enumerate(positions)
    }
    pairs = [
        (math.floor(distance), a, b, distance)
        for a, b in product(surplus, repeat=2)
        if surplus[a] > 0 > surplus[b]
        and (distance := haversine_metres(positions[a], positions[b])) <= 2000
    ]
    transfers = match_greedily(
        {station: abs(n) for station, n in surplus.items()}, pairs
    )
    feed_df = make_station_feed_df(
        spark,
        [
            (n, *position, 5 + surplus[n], 5 - surplus[n], "")
            for n, position in enumerate(positions)
        ],
    )
    expected = [(a, b, quantity, distance) for _, a, b, distance, quantity in transfers]
    assert_same_rows(rebalancing.plan_transfers(feed_df, feed_df), expected)


def test_finds_all_similar_names_among_colocated_stations(spark):
    rng = random.Random(7)
    names = ["".join(rng.choices("ab🚲", k=rng.randint(1, 9))) for _ in range(250)]
    feed_df = make_station_feed_df(
        spark, [(n, 50.0, 10.0, 0, 0, name) for n, name in enumerate(names)]
    )
    pairs = [
        (a, b, 0.0, edits(names[a], names[b]))
        for a, b in combinations(range(len(names)), 2)
    ]
    assert_same_rows(
        neighbours.find_renumbered_stations(feed_df),
        [pair for pair in pairs if pair[3] <= 2],
    )


def validate_tours_and_get_distance(stops, surplus, get_capacity):
    """Assert that the tours are feasible and balance every station, and return the metres driven."""
    visits_by_station = group_by(
        (s for s in stops if s.station_id is not None), lambda stop: stop.station_id
    )
    assert {
        s: sum(v.bikes_loaded * v.runs for v in visits)
        for s, visits in visits_by_station.items()
    } == surplus
    depots = {(stop.folder, *stop[4:6]) for stop in stops if stop.station_id is None}
    assert len(depots) == len({stop.folder for stop in stops})
    sorted_stops = sorted(stops, key=lambda stop: stop.stop_no)
    for (folder, _), tour in group_by(
        sorted_stops, lambda stop: (stop.folder, stop.tour_no)
    ).items():
        assert [stop.stop_no for stop in tour] == list(range(1, len(tour) + 1))
        assert tour[0].station_id is tour[-1].station_id is None
        assert (tour[0].truck_load, tour[-1].truck_load) == (tour[0].bikes_loaded, 0)
        for prev_stop, stop in pairwise(tour):
            assert stop.truck_load == prev_stop.truck_load + stop.bikes_loaded
            assert 0 <= prev_stop.truck_load <= get_capacity(folder)
            assert stop.leg_m == pytest.approx(
                haversine_metres(prev_stop[4:6], stop[4:6]), abs=0.01
            )
    return sum(stop.leg_m * stop.runs for stop in stops)


def test_tours_balance_every_station_from_one_depot_per_network(spark, data_dir):
    surplus_rows = select(
        data_dir,
        f"""station_id, {SURPLUS_EXPR} AS surplus
            FROM (FROM hourly
                  QUALIFY (bikes + locks > 3 * exp(avg(ln(nullif(bikes + locks, 0))) OVER (
                      PARTITION BY station_id ORDER BY hour_start
                      ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))) IS NOT TRUE)
            JOIN sites USING (station_id) WHERE in_service IS NOT FALSE
            GROUP BY station_id HAVING surplus <> 0""",
    )
    depots = select(
        data_dir,
        """folder, center.latitude, center.longitude, if(truck_capacity > 0, truck_capacity, 25)
           FROM truck_depots WHERE abs(center.latitude) <= 90 AND abs(center.longitude) <= 180
           AND (center.latitude, center.longitude) <> (0, 0) ORDER BY depot_id""",
    )
    depots = {folder: rest for folder, *rest in depots}
    stops = tours.rebalancing_routes(spark, data_dir).collect()
    validate_tours_and_get_distance(
        stops, dict(surplus_rows), lambda folder: depots.get(folder, [25])[-1]
    )
    depot_positions = {
        s.folder: list(s[4:6])
        for s in stops
        if s.station_id is None and s.folder in depots
    }
    assert depot_positions and all(
        position == depots[folder][:2] for folder, position in depot_positions.items()
    )


def test_smaller_districts_increase_distance_and_large_surpluses_need_few_stops(spark):
    rng = random.Random(8)
    surplus = {n: rng.choice([-4, -2, 1, 5]) for n in range(40)}
    positions = [
        (50 + rng.uniform(0, 0.03), 10 + rng.uniform(0, 0.03)) for _ in range(42)
    ]

    def measure_tours(surplus, **kwargs):
        stations = [
            (n, *positions[n], max(2 * s, 0), max(-2 * s, 0), "")
            for n, s in surplus.items()
        ]
        feed_df = make_station_feed_df(spark, stations).withColumn(
            "in_service", F.lit(True)
        )
        empty_depots_df = spark.createDataFrame([], SCHEMAS["truck_depots"])
        stops = tours.plan_tours(feed_df, feed_df, empty_depots_df, **kwargs).collect()
        return validate_tours_and_get_distance(stops, surplus, lambda _: 25), len(stops)

    assert measure_tours(surplus, stations_per_tour=5)[0] > measure_tours(surplus)[0]
    assert measure_tours(surplus | {40: 10**9, 41: -200_003})[1] < 70


def test_small_tours_are_near_optimal():
    def find_optimal_distance(distances, surplus):
        """Return the minimum distance to serve each station in one stop, allowing depot returns."""
        best = math.inf
        for order in permutations(range(6)):
            costs = [0.0] + [math.inf] * 6
            for start, end in combinations(range(7), 2):
                loads = [0, *accumulate(surplus[s] for s in order[start:end])]
                if max(loads) - min(loads) <= 10:
                    trip_distance = sum(
                        distances[leg] for leg in pairwise([6, *order[start:end], 6])
                    )
                    costs[end] = min(costs[end], costs[start] + trip_distance)
            best = min(best, costs[-1])
        return best

    rng, ratios = np.random.default_rng(0), []
    for _ in range(30):
        points, surplus = rng.uniform(0, 3000, (7, 2)), rng.choice(
            [-7, -4, -2, 1, 3, 8], 6
        )
        distances = np.linalg.norm(points[:, None] - points, axis=2)
        route, _ = tours.find_short_tour(distances, surplus, 10, effort=1600)
        ratios.append(
            distances[route[:-1], route[1:]].sum()
            / find_optimal_distance(distances, surplus)
        )
    assert np.mean(ratios) < 1.03 and max(ratios) < 1.2


def test_colocated_stations_with_large_surpluses_are_matched_by_range(spark):
    surplus = {n: (10**9 + n) * (1 if n % 3 else -2) for n in range(60)}
    stations = [
        (n, 50.0, 10.0, max(2 * s, 0), max(-2 * s, 0), "") for n, s in surplus.items()
    ]
    pairs = [
        (0, a, b) for a, b in product(surplus, repeat=2) if surplus[a] > 0 > surplus[b]
    ]
    transfers = match_greedily(
        {station: abs(n) for station, n in surplus.items()}, pairs
    )
    feed_df = make_station_feed_df(spark, stations)
    assert_same_rows(
        rebalancing.plan_transfers(feed_df, feed_df),
        [(*transfer[1:], 0.0) for transfer in transfers],
    )


def test_renumbered_stations_are_matched_by_proximity_and_name_similarity(
    spark, data_dir
):
    titles = select(data_dir, "station_id, coalesce(title, '') FROM sites")
    names = {
        s: " ".join(unicodedata.normalize("NFKC", title).lower().split())
        for s, title in titles
    }
    expected = [
        (a, b, distance, edits(names[a], names[b]))
        for a, b, distance in select(
            data_dir, "* FROM distances WHERE a < b AND distance_m <= 50"
        )
        if names[a] and names[b] and edits(names[a], names[b]) <= 2
    ]
    assert expected
    assert_same_rows(neighbours.duplicate_stations(spark, data_dir), expected)


def test_shortage_zones_are_connected_components_in_space_and_time(spark, data_dir):
    cells = set(
        select(
            data_dir,
            "hour_start, station_id FROM hourly SEMI JOIN sites USING (station_id) WHERE bikes = 0",
        )
    )
    adjacency = group_by(
        select(data_dir, "a, b FROM distances WHERE distance_m <= 400"),
        lambda pair: pair[0],
    )
    edges = [
        ((hour, station), other)
        for hour, station in cells
        for other in [
            (hour + timedelta(hours=1), station),
            *((hour, b) for _, b in adjacency[station]),
        ]
        if other in cells
    ]
    assert_same_rows(
        areas.empty_zones(spark, data_dir),
        [
            (*min(z), max(z)[0], len({s for _, s in z}), len(z))
            for z in components(cells, edges)
        ],
    )
