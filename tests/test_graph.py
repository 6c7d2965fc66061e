import random
from collections import Counter
from itertools import pairwise, permutations
from operator import attrgetter
from statistics import median_low

import numpy as np
import pytest

from ridemart.graph.communities import service_areas
from ridemart.graph.components import connected_components
from ridemart.graph.pagerank import flow_rank
from ridemart.graph.paths import fastest_paths
from ridemart.plans import analytics
from ridemart.schema import ROUTE_KEY
from ridemart.session import create_local_dataframe
from tests.support import (
    assert_same_rows,
    group_by_key,
    noon_plus,
    make_row,
    make_trips_df,
    collect_tuples,
)
from tests.town import ZONES, clean_rows, get_district_index

get_route = attrgetter(*ROUTE_KEY)


def get_known_routes(trips):
    return [route for route in map(get_route, trips) if None not in route]


def make_route_rows(routes, seconds=600):
    return [
        make_row(noon_plus(seconds=i), seconds, *route)
        for i, route in enumerate(routes)
    ]


def assert_stationary_distribution(ranks_df, routes):
    zones = sorted({zone for route in routes for zone in route})
    flows = np.zeros((len(zones), len(zones)))
    for src, dst in routes:
        flows[zones.index(dst), zones.index(src)] += 1
    inbound_trips = flows.sum(axis=1)
    flows[:, flows.sum(axis=0) == 0] = 1
    teleport = np.full(len(zones), 0.15 / len(zones))
    scores = np.linalg.solve(
        np.eye(len(zones)) - 0.85 * flows / flows.sum(axis=0), teleport
    )
    expected = zip(
        zones,
        inbound_trips,
        (pytest.approx(score, abs=1e-9) for score in scores),
        strict=True,
    )
    assert sorted(collect_tuples(ranks_df)) == list(expected)


def reference_shortest_paths(trips):
    edge_minutes = {
        route: median_low(trip.minutes for trip in route_trips)
        for route, route_trips in group_by_key(trips, get_route).items()
        if None not in route and route[0] != route[1] and len(route_trips) >= 3
    }
    costs = {
        route: (round(minutes * 100), 1) for route, minutes in edge_minutes.items()
    }
    for via, src, dst in permutations(
        {zone for route in edge_minutes for zone in route}, 3
    ):
        if (src, via) in costs and (via, dst) in costs:
            candidate = tuple(
                map(sum, zip(costs[src, via], costs[via, dst], strict=True))
            )
            costs[src, dst] = min(candidate, costs.get((src, dst), candidate))
    return [
        (*route, weight / 100, hops, edge_minutes.get(route))
        for route, (weight, hops) in costs.items()
    ]


def modularity(edges, community_by_zone):
    volumes = Counter(community_by_zone[zone] for edge in edges for zone in edge)
    internal_fraction = sum(
        community_by_zone[a] == community_by_zone[b] for a, b in edges
    ) / len(edges)
    return internal_fraction - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def test_flow_rank_matches_stationary_distribution(spark, town):
    assert_stationary_distribution(
        analytics.zone_flow_rank(spark, town.folder), get_known_routes(town.trips)
    )


@pytest.mark.parametrize("routes", [[(1, 2)], [(0, 1), (1, 2), (2, 1), (0, 3), (4, 4)]])
def test_flow_rank_handles_dangling_nodes_and_cycles(spark, routes):
    assert_stationary_distribution(
        flow_rank(make_trips_df(spark, make_route_rows(routes))), routes
    )


def test_fastest_paths_match_python_reference(spark, town):
    paths_df = analytics.zone_fastest_paths(spark, town.folder)
    assert_same_rows(paths_df, reference_shortest_paths(town.trips))


def test_fastest_paths_support_long_paths_and_break_ties_by_hop_count(spark):
    rows = make_route_rows(
        [*pairwise(range(12)), (11, 3), (5, 5), (None, 1)] * 3, seconds=66
    )
    rows += make_route_rows([(0, 3)] * 3, seconds=198) + make_route_rows(
        [(0, 9)] * 4, seconds=3000
    )
    rows += make_route_rows([(11, 0)] * 2)
    assert_same_rows(
        fastest_paths(make_trips_df(spark, rows)),
        reference_shortest_paths(clean_rows(rows)),
    )


def test_community_detection_recovers_town_districts(spark, town):
    actual = analytics.zone_communities(spark, town.folder).collect()
    degrees = Counter(
        zone for a, b in get_known_routes(town.trips) if a != b for zone in (a, b)
    )
    assert {zone.location_id: zone.linked_trips for zone in actual} == degrees
    communities = group_by_key(actual, attrgetter("community"))
    assert len(communities) == 3
    for community, members in communities.items():
        zones = [member.location_id for member in members]
        assert community == min(zones)
        assert len({get_district_index(zone) for zone in zones if zone in ZONES}) == 1


def test_community_modularity_is_near_local_optimum_on_random_graph(spark):
    rng = random.Random(5)
    edges = [tuple(rng.sample(range(20), 2)) for _ in range(60)] + [(30, 31)]
    communities_df = service_areas(make_trips_df(spark, make_route_rows(edges)))
    community_by_zone = dict(collect_tuples(communities_df, "location_id", "community"))
    upper_bound = modularity(edges, community_by_zone) + 0.005
    for target in set(community_by_zone.values()):
        for zone, source in community_by_zone.items():
            merged = {
                member: target
                for member in community_by_zone
                if community_by_zone[member] == source
            }
            assert modularity(edges, community_by_zone | {zone: target}) <= upper_bound
            assert modularity(edges, community_by_zone | merged) <= upper_bound


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path_nodes = random.Random(6).sample(range(100), 100)
    edges = [
        *pairwise(path_nodes),
        *((500, leaf) for leaf in range(200, 300)),
        (900, 900),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in range(201, 300)
    ]
    assert_same_rows(components_df, [*expected, (500, 200)])


@pytest.mark.parametrize("algorithm", [flow_rank, fastest_paths, service_areas])
def test_trips_with_null_zones_produce_empty_graph(spark, algorithm):
    assert algorithm(make_trips_df(spark, [make_row(zone=None)])).isEmpty()
