import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayweave.operators import graphs
from stayweave.operators.guests import count_hotel_transitions
from stayweave.operators.matching import group_duplicate_listings, find_similar_hotels
from stayweave.plans.guests import rank_hotels_by_guest_flow
from stayweave.plans.inputs import Inputs
from tests import brute_force
from tests.comparing import assert_rows_equal


def reference_page_rank(edges, damping=0.85):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition_matrix[nodes.index(source), nodes.index(target)] += weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    teleport_vector = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transition_matrix.T, teleport_vector
            ),
        )
    )


def count_transitions(bookings_df):
    visits = sorted(
        set(bookings_df.select("user_id", "srch_ci", "hotel_id").dropna().collect())
    )
    transitions = [
        (a[2], b[2])
        for a, b in itertools.pairwise(visits)
        if a[0] == b[0] and a[2] != b[2]
    ]
    return [
        (*transition, transitions.count(transition)) for transition in set(transitions)
    ]


def test_connected_components_with_chain_star_and_isolated_nodes(spark):
    chain = random.Random(0).sample(range(-200, 200), 300)
    edges = [
        *itertools.pairwise(chain),
        *((1000, n) for n in range(900, 1000)),
        (7000, 7000),
    ]
    nodes = [*range(-200, 200), *range(900, 1001), 7000]
    members_df = spark.createDataFrame(
        [(node, node) for node in nodes], "key long, node long"
    )
    components_df = graphs.connected_components(
        members_df, spark.createDataFrame(edges * 2, "source long, target long"), "key"
    )
    assert_rows_equal(components_df, brute_force.components(nodes, edges))


def test_page_rank_with_hub_dangling_nodes_and_cycle(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_EDGES_PER_LANE", 7)
    edges = [(0, node, node) for node in range(1, 40)] + [
        (node, 0, 1) for node in range(1, 30)
    ]
    edges += [(node, node + 1, 1) for node in range(39, 50)] + [(50, 49, 1)]
    ranks_df = graphs.page_rank(
        spark.createDataFrame(edges, "source long, target long, weight long")
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        reference_page_rank(edges), rel=1e-3
    )


def test_guest_flow_matches_reference_on_dirty_data(spark, untidy_folder):
    bookings_df = Inputs(spark, untidy_folder).bookings()
    edges = count_transitions(bookings_df)
    assert_rows_equal(count_hotel_transitions(bookings_df), edges)
    scores = dict(rank_hotels_by_guest_flow(spark, untidy_folder).collect())
    assert scores == pytest.approx(reference_page_rank(edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_duplicate_listings_are_grouped_transitively_within_cell(spark):
    hotels_df = spark.createDataFrame(
        [
            (1, "u09t", " INN ", "a"),
            (2, "u09t", "inn", "b"),
            (3, "u09t", "other", "B"),
            (4, "gcpv", "inn", "b"),
            (5, None, "inn", "b"),
            (6, None, "inn", "b"),
            (7, "u09t", "É", " "),
            (8, "u09t", "é", " "),
            (9, "u09t", "a", None),
        ],
        "hotel_id long, Geohash string, Name string, Address string",
    )
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), *((n, n, 1) for n in range(4, 10))]
    assert_rows_equal(group_duplicate_listings(hotels_df), expected)


@pytest.mark.parametrize("heavy_hotels", [0, 4, 1000])
def test_similar_hotels_are_independent_of_hot_key_threshold(spark, heavy_hotels):
    rng = random.Random(heavy_hotels)
    guests_by_hotel = {
        hotel_id: {
            0,
            *(
                int(rng.paretovariate(0.3)) % 500
                for _ in range(rng.choice([3, 5, 9, 40]))
            ),
        }
        for hotel_id in range(70)
    }
    expected = []
    for (hotel_a, guests_a), (hotel_b, guests_b) in itertools.combinations(
        guests_by_hotel.items(), 2
    ):
        jaccard = len(guests_a & guests_b) / len(guests_a | guests_b)
        if min(len(guests_a), len(guests_b)) >= 5 and jaccard >= 0.1:
            expected.append((hotel_a, hotel_b, len(guests_a & guests_b), jaccard))
    rows = [
        (hotel_id, guest_id)
        for hotel_id, guest_ids in guests_by_hotel.items()
        for guest_id in guest_ids
    ]
    dirty_rows = [*rows[:50], (1, None), (None, 1)]
    bookings_df = spark.createDataFrame(
        rows + dirty_rows, "hotel_id long, user_id long"
    )
    assert_rows_equal(
        find_similar_hotels(bookings_df, heavy_hotels=heavy_hotels), expected
    )


def test_guest_shared_by_all_hotels_produces_no_similar_pairs(spark):
    hotels_df = spark.range(20_000).withColumnRenamed("id", "hotel_id")
    exclusive_guest_ids = F.sequence(F.col("hotel_id") * 10, F.col("hotel_id") * 10 + 5)
    bookings_df = hotels_df.withColumn(
        "user_id", F.explode(F.array_append(exclusive_guest_ids, -1))
    )
    assert find_similar_hotels(bookings_df).isEmpty()
