"""Test graph analyses on hubs, cycles and long chains against brute-force references."""

import random
from collections import defaultdict

import numpy as np
import pytest

from ledger_risk.ledger.lockstep import lockstep_links, find_lockstep_pairs
from ledger_risk.network import reach, rings, transfers
from ledger_risk.operators import graph
from ledger_risk.plans.network import operator_rings
from ledger_risk.sources import scratch
from tests.builders import (
    ALICE,
    BOB,
    MARKET,
    make_call,
    event,
    make_events_df,
    make_df,
    make_valid_records_df,
    make_response,
    collect_sorted_rows,
    make_transfer,
    write_data_dir,
)

EDGE_SCHEMA = "sender string, receiver string, first_seconds bigint"
SCORE_SCHEMA = "wallet string, credit_score int"
TRANSFER_SCHEMA = """
    tx_hash string, sender string, receiver string, token_symbol string, seconds bigint
"""


def make_mixed_topology_edges(chain_length):
    """Build edges for a chain, a star, a cycle and a random subgraph, with shuffled node names."""
    rng = random.Random(3)
    names = [f"w{i:04}" for i in rng.sample(range(10_000), chain_length + 90)]
    chain = names[90:]
    star = names[:30]
    cycle = names[30:36]
    random_nodes = names[36:90]
    edges = {pair: step for step, pair in enumerate(zip(chain, chain[1:]))}
    edges |= {(star[0], leaf): 5 for leaf in star[1:]}
    edges |= {pair: step for step, pair in enumerate(zip(cycle, cycle[1:] + cycle[:1]))}
    edges |= {tuple(rng.sample(random_nodes, 2)): rng.randrange(6) for _ in range(60)}
    return [(*pair, seconds) for pair, seconds in edges.items()]


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for sender, receiver, _ in edges:
        adjacency[sender].add(receiver)
        adjacency[receiver].add(sender)
    return dict(sorted(adjacency.items()))


def compute_hop_distances(start, adjacency):
    hops, queue = {start: 0}, [start]
    for wallet in queue:
        for neighbour in adjacency[wallet] - hops.keys():
            hops[neighbour] = hops[wallet] + 1
            queue.append(neighbour)
    return hops


def test_clusters_match_connected_components(spark):
    edges = make_mixed_topology_edges(200)
    adjacency = build_adjacency(edges)
    reachable = {
        wallet: compute_hop_distances(wallet, adjacency) for wallet in adjacency
    }
    clusters_df = reach.find_wallet_clusters(make_df(spark, edges, EDGE_SCHEMA))
    assert collect_sorted_rows(clusters_df) == [
        (wallet, min(nodes), len(nodes)) for wallet, nodes in reachable.items()
    ]


def test_hubs_are_salted_when_broadcast_joins_are_disabled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    spokes = [(200, leaf) for leaf in range(100, 200)]
    chain = [(node, node + 1) for node in range(200, 204)]
    edges_df = graph.symmetrize_edges(make_df(spark, spokes + chain, "a int, b int"))
    assert collect_sorted_rows(graph.connected_components(edges_df)) == [
        (n, 100) for n in range(100, 205)
    ]
    nearest_df = graph.find_nearest_sources(
        edges_df, make_df(spark, [(100,)], "node int"), single_hops=2
    )
    expected_hops = (
        {100: 0}
        | dict.fromkeys(range(101, 200), 2)
        | {n: n - 199 for n in range(200, 205)}
    )
    assert dict(collect_sorted_rows(nearest_df, "node", "hops")) == expected_hops


def test_resolve_pointer_chains_cleans_up_intermediate_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_application_folder", lambda _: str(tmp_path))
    chain_exprs = [
        "id AS node",
        "greatest(id - 1, 0) AS target",
        "1 AS steps",
        "id > 1 AS continues",
    ]
    resolved_df = graph.resolve_pointer_chains(
        spark.range(1, 9).selectExpr(*chain_exprs)
    )
    assert collect_sorted_rows(resolved_df) == [(node, 0, node) for node in range(1, 9)]
    assert len(list(tmp_path.iterdir())) == 1


@pytest.mark.parametrize("chain_length", [15, 600])
def test_liquidation_distance_matches_bfs(spark, chain_length):
    edges = make_mixed_topology_edges(chain_length)
    liquidated = [
        edges[0][0],
        edges[4][0],
        edges[-1][0],
        edges[-2][0],
        "not in the graph",
    ]
    edges += [
        (sender, f"{sender} dead end", 0) for sender, *_ in edges[10:chain_length:2]
    ]
    adjacency = build_adjacency(edges)
    events_df = make_events_df(
        spark, [event(w.upper(), action="LiquidationCall") for w in liquidated]
    )

    def find_nearest_liquidated(wallet):
        hops = compute_hop_distances(wallet, adjacency)
        return min(
            ((hops[w], w) for w in liquidated if w in hops), default=(None, None)
        )

    distances_df = reach.compute_liquidation_distance(
        make_df(spark, edges, EDGE_SCHEMA), events_df
    )
    assert collect_sorted_rows(distances_df) == [
        (wallet, *find_nearest_liquidated(wallet)) for wallet in adjacency
    ]


def test_search_on_ladder_graph_has_low_write_amplification(spark):
    rails = [(node, node + 2) for node in range(22)]
    rungs = [(node, node + 1) for node in range(0, 24, 2)]
    edges_df = graph.symmetrize_edges(make_df(spark, rails + rungs, "a int, b int"))
    nearest_df = graph.find_nearest_sources(
        edges_df, make_df(spark, [(0,)], "node int"), single_hops=4
    )
    assert collect_sorted_rows(nearest_df) == [
        (node, (node + 1) // 2, 0) for node in range(24)
    ]
    assert spark.read.parquet(*nearest_df.inputFiles()).count() <= 26


def test_funding_roots_follow_strictly_earlier_transfers(spark):
    edges = make_mixed_topology_edges(200)
    inflows = sorted(
        ((ts, sender, receiver) for sender, receiver, ts in edges), reverse=True
    )
    first_inflow = {receiver: (ts, sender) for ts, sender, receiver in inflows}

    def trace_funding_root(wallet):
        funder = first_inflow.get(wallet, (None, None))[1]
        depth = 0
        cutoff = float("inf")
        while wallet in first_inflow and first_inflow[wallet][0] < cutoff:
            (cutoff, wallet), depth = first_inflow[wallet], depth + 1
        return funder, wallet, depth

    roots_df = reach.find_funding_roots(make_df(spark, edges, EDGE_SCHEMA))
    assert collect_sorted_rows(roots_df) == [
        (wallet, *trace_funding_root(wallet)) for wallet in build_adjacency(edges)
    ]


def test_propagated_scores_match_closed_form_solution(spark):
    edges = make_mixed_topology_edges(50)
    adjacency = build_adjacency(edges)
    scores = {
        wallet: n * 37 % 1001
        for n, wallet in enumerate([*list(adjacency)[::2], "elsewhere"])
    }
    base_scores = np.array(
        [scores.get(wallet, np.mean(list(scores.values()))) for wallet in adjacency]
    )
    weights = np.array(
        [
            [(w in neighbours) / len(neighbours) for w in adjacency]
            for neighbours in adjacency.values()
        ]
    )
    solution = np.linalg.solve(np.eye(len(adjacency)) - weights / 2, base_scores / 2)
    propagated_df = reach.propagate_scores(
        make_df(spark, edges, EDGE_SCHEMA),
        make_df(spark, scores.items(), SCORE_SCHEMA),
        hub_piece=4,
    )
    assert collect_sorted_rows(propagated_df) == [
        (wallet, scores.get(wallet), pytest.approx(value, abs=1e-6))
        for wallet, value in zip(adjacency, solution)
    ]


def test_transfers_are_deduplicated_across_sender_and_receiver_feeds(spark):
    non_peer_transfers = [
        make_transfer("mint"),
        make_transfer("self", ALICE),
        make_transfer("nobody", "", BOB),
    ]
    valid_df = make_valid_records_df(
        spark,
        make_response(
            "tokentx",
            make_transfer("h", BOB, ALICE, timeStamp="9"),
            address=BOB,
            fetched=1,
        ),
        make_response(
            "tokentx",
            make_transfer("h", BOB.upper(), ALICE, timeStamp="5"),
            *non_peer_transfers,
        ),
        make_response("txlist", make_call("h", "transfer")),
    )
    markets_df = make_df(spark, [(MARKET, "cDAI", "DAI", 18)], "lending_markets")
    assert collect_sorted_rows(
        transfers.extract_peer_transfers(valid_df, markets_df)
    ) == [("h", BOB, ALICE, "cDAI", 9)]


@pytest.mark.usefixtures("many_slices")
def test_round_trip_return_is_strictly_later_and_within_a_day(spark):
    rows = [
        ("out", "a", "b", "cDAI", 0),
        ("at once", "b", "a", "cDAI", 0),
        ("other token", "b", "a", "cETH", 5),
        ("back 2", "b", "a", "cDAI", 86_400),
        ("back 1", "b", "a", "cDAI", 86_400),
        ("too late", "a", "b", "cDAI", 172_801),
    ]
    round_trips_df = transfers.find_round_trips(make_df(spark, rows, TRANSFER_SCHEMA))
    assert collect_sorted_rows(round_trips_df) == [
        ("out", "a", "b", "cDAI", "back 1", 86_400)
    ]


def test_shared_exchange_funder_alone_does_not_form_a_ring(spark):
    ring_members = ["r1", "r2", "r3"]
    customers = [f"c{i}" for i in range(20)]
    ledger = [
        event(w.upper(), block_number=block)
        for w in ring_members
        for block in (1, 2, 3)
    ]
    edges = [("boss", wallet, 0) for wallet in (*ring_members, "r4")]
    edges += [("exchange", wallet, 0) for wallet in customers]
    edges += [("r3", "r4", 10), ("r4", "r3", 20), ("r1", "c0", 10), ("c0", "r1", 20)]
    rows = [
        (f"h{n}", sender, receiver, "cDAI", ts)
        for n, (sender, receiver, ts) in enumerate(edges)
    ]
    links_df = rings.find_suspicious_links(
        make_events_df(spark, ledger), make_df(spark, rows, TRANSFER_SCHEMA)
    )
    scores_df = make_df(spark, [("r1", 900), ("r2", 700), ("c0", 200)], SCORE_SCHEMA)
    rings_df = rings.find_operator_rings(links_df, scores_df)
    assert collect_sorted_rows(rings_df, "wallet") == [
        ("r1",),
        ("r2",),
        ("r3",),
        ("r4",),
    ]
    assert rings_df.drop("wallet", "credit_score").distinct().first().asDict() == {
        "ring_id": "r1",
        "ring_size": 4,
        "score_lift": 200,
        "lockstep_links": 2,
        "round_trip_links": 1,
        "shared_funder_links": 3,
        "evidence_kinds": 3,
    }


def test_lockstep_edges_yield_same_components_as_all_pairs(spark):
    rng = random.Random(5)
    block_patterns = [rng.sample(range(1, 25), rng.randint(2, 7)) for _ in range(25)]
    ledger = [
        event(f"w{i}", **overrides)
        for i in range(90)
        for overrides in [{"block_number": b} for b in rng.choice(block_patterns)]
        + [{}] * (i % 9)
    ]
    events_df = make_events_df(spark, ledger)
    pairs = set(
        collect_sorted_rows(
            find_lockstep_pairs(events_df).where("overlap >= 0.3"),
            "wallet_a",
            "wallet_b",
        )
    )
    edges = set(collect_sorted_rows(lockstep_links(events_df, 0.3)))

    def find_components(wallet_pairs):
        adjacency = build_adjacency((*pair, 0) for pair in wallet_pairs)
        return {
            frozenset(compute_hop_distances(wallet, adjacency)) for wallet in adjacency
        }

    assert edges < pairs and find_components(edges) == find_components(pairs)


def test_large_wallet_farm_forms_one_ring_with_linear_edge_count(spark):
    events_df = spark.range(50_000).selectExpr(
        "string(id) AS wallet",
        "explode(array(1, 2, 3, 10 + id)) AS block_number",
        *(f"'same' AS {name}" for name in ("network", "action", "asset")),
    )
    links_df = rings.find_suspicious_links(
        events_df, make_df(spark, [], TRANSFER_SCHEMA)
    )
    rings_df = rings.find_operator_rings(links_df, make_df(spark, [], SCORE_SCHEMA))
    assert collect_sorted_rows(
        rings_df.select("ring_size", "lockstep_links").distinct()
    ) == [(50_000, 49_999)]


def test_ring_members_join_to_scores_case_insensitively(spark, tmp_path):
    ring_events = [
        event(f"0xA{n}", block_number=block) for n in (1, 2, 3) for block in (1, 2, 3)
    ]
    input_dir = write_data_dir(
        tmp_path, ledger_events=[*ring_events, event("0xb", action="liquidationcall")]
    )
    assert (
        collect_sorted_rows(
            operator_rings(spark, input_dir), "credit_score", "score_lift"
        )
        == [(1000, 250)] * 3
    )


def test_rings_in_sample_data_are_small_and_disjoint(spark, data_dir):
    members = operator_rings(spark, data_dir).toPandas()
    assert members.wallet.is_unique
    assert (
        members.groupby("ring_id").wallet.transform("size") == members.ring_size
    ).all()
    assert members.ring_size.between(3, 30).all()
    assert members.evidence_kinds.max() > 1
