"""Transfer-graph operators against DuckDB and against plain-Python brute force."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from paylake.operators import graph as ops
from paylake.plans import graph_reports as jobs
from tests.conftest import assert_same_rows, data_dir, duckdb_rows, spark_rows

CASES = [
    (jobs.payment_cycles, ops.PAYMENT_CYCLES_SQL),
    (jobs.cycle_participants, ops.CYCLE_PARTICIPANTS_SQL),
    (jobs.reciprocal_transfers, ops.RECIPROCAL_TRANSFERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, scale, query, sql):
    folder = data_dir(scale)
    assert_same_rows(spark_rows(query(spark, folder)), duckdb_rows(sql, folder))


def _edges(scale):
    rows = duckdb_rows("SELECT DISTINCT ON (transfer_id) transfer_id, payer_id, payee_id, amount, ts FROM transfers",
                       data_dir(scale))
    return rows


def _transfers(spark, rows):
    # Made-up transfers given as (id, payer, payee, seconds after a fixed start).
    start = dt.datetime(2025, 1, 1, 12, 0, 0)
    data = [(i, a, b, "10.00", start + dt.timedelta(seconds=s)) for i, a, b, s in rows]
    return (spark.createDataFrame(data, "transfer_id bigint, payer_id bigint, payee_id bigint, amount string, ts timestamp")
            .withColumn("amount", F.col("amount").cast("decimal(18,2)")).withColumn("channel", F.lit("app")))


def test_ring_time_bounds(spark):
    rows = [(1, 1, 2, 0), (2, 2, 3, 60), (3, 3, 1, 299),          # closes inside five minutes
            (11, 11, 12, 0), (12, 12, 13, 60), (13, 13, 11, 300),  # closes at exactly five minutes
            (21, 21, 22, 100), (22, 22, 23, 50), (23, 23, 21, 120),  # legs out of time order
            (31, 31, 31, 0), (32, 31, 32, 10), (33, 32, 31, 20),     # self-transfer and a two-wallet loop
            (3, 3, 1, 299)]                                           # a re-delivered leg
    got = [tuple(r) for r in ops.payment_cycles(_transfers(spark, rows)).select(
        "account_a", "account_b", "account_c", "transfer_1", "transfer_2", "transfer_3").collect()]
    assert got == [(1, 2, 3, 1, 2, 3)]


def test_busy_wallet_is_not_paired_with_itself(spark):
    # Wallet 1 takes 400 transfers and makes 400 within five minutes; all its partners are active too.
    n = 400
    rows = [(k, 1000 + k, 1, k % 200) for k in range(n)] + [(n + k, 1, 3000 + k, k % 200) for k in range(n)]
    rows += [(2 * n + k, 2, 1000 + k, 0) for k in range(n)] + [(3 * n + k, 3000 + k, 2, 200) for k in range(n)]
    rows += [(9001, 3007, 1005, 250), (9002, 1005, 1, 260)]  # 1005 pays 1 before and after
    transfers = _transfers(spark, rows)
    got = ops.payment_cycles(transfers).select("transfer_1", "transfer_2", "transfer_3").collect()
    assert sorted(map(tuple, got)) == [(5, n + 7, 9001), (n + 7, 9001, 9002)]
    corners = ops.ring_corners(ops._by_activity(ops.ring_edges(transfers)), 300_000_000)
    assert corners.count() < 4 * len(rows)


def test_longer_rings_are_found_once(spark):
    rows = [(1, 1, 2, 0), (2, 2, 3, 30), (3, 3, 4, 60), (4, 4, 1, 90),
            (5, 5, 6, 0), (6, 6, 7, 10), (7, 7, 8, 20), (8, 8, 9, 30), (9, 9, 5, 40),
            (10, 1, 2, 400), (11, 2, 3, 410), (12, 3, 1, 420),
            *[(20 + k, 20 + k, 20 + (k + 1) % 7, 500 + k) for k in range(7)]]
    got = sorted((r.ring_size, tuple(r.transfers)) for r in ops.longer_payment_cycles(_transfers(spark, rows)).collect())
    assert got == [(4, (1, 2, 3, 4)), (5, (5, 6, 7, 8, 9)), (7, tuple(range(20, 27)))]


def test_components_match_union_find(spark):
    folder = data_dir("sf0.01")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, a, b, _, _ in _edges("sf0.01"):
        find(a), find(b)
        if a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = [(n, min(m), len(m)) for m in members.values() for n in m]
    assert_same_rows(spark_rows(jobs.transfer_components(spark, folder)), want)


def test_fund_trace_matches_breadth_first_search(spark):
    folder = data_dir("sf0.01")
    seeds = {x for r in duckdb_rows(ops.PAYMENT_CYCLES_SQL, folder) for x in r[:3]}
    out = collections.defaultdict(set)
    for _, a, b, _, _ in _edges("sf0.01"):
        if a != b:
            out[a].add(b)
    best, reach = {}, collections.defaultdict(set)
    for s in seeds:
        frontier, seen = {s}, set()
        for hop in range(1, 4):
            frontier = {n for f in frontier for n in out[f]} - seen
            for n in frontier:
                best[n] = min(best.get(n, hop), hop)
                reach[n].add(s)
            seen |= frontier
    want = [(n, best[n], len(reach[n])) for n in best]
    assert_same_rows(spark_rows(jobs.fund_trace(spark, folder)), want)


def test_pagerank_matches_power_iteration(spark):
    folder = data_dir("sf0.001")
    weights = collections.defaultdict(float)
    nodes = set()
    for _, a, b, amount, _ in _edges("sf0.001"):
        if a != b:
            nodes |= {a, b}
            weights[(a, b)] += float(amount)
    out = collections.defaultdict(float)
    for (a, _), w in weights.items():
        out[a] += w
    n = len(nodes)
    rank = {x: 1.0 / n for x in nodes}
    for _ in range(1000):
        dangling = sum(rank[x] for x in nodes if out[x] == 0)
        new = {x: 0.15 / n + 0.85 * dangling / n for x in nodes}
        for (a, b), w in weights.items():
            new[b] += 0.85 * rank[a] * w / out[a]
        change = max(abs(new[x] - rank[x]) for x in nodes)
        rank = new
        if change <= 1e-12:
            break
    got = {r.account_id: r.score for r in jobs.account_pagerank(spark, folder).collect()}
    assert set(got) == nodes
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for x in nodes:
        assert abs(got[x] - rank[x]) <= 1e-4 * rank[x]


def test_pagerank_sends_scores_to_links_that_stay(spark):
    edges = spark.range(40).selectExpr("id AS transfer_id", "id % 7 AS payer_id", "id % 5 AS payee_id",
                                       "CAST(1 AS DECIMAL(18, 2)) AS amount", "timestamp'2025-01-01' AS ts")
    plan = ops.account_pagerank(edges, max_rounds=1)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan  # sorting and sending the links again would be a sort-merge join


def test_top_payees_cover_heavy_wallets(spark):
    folder = data_dir("sf0.01")
    counts = collections.Counter(r[2] for r in _edges("sf0.01"))
    total = sum(counts.values())
    got = {r.account_id: r.est_transfers for r in jobs.approx_top_payees(spark, folder).collect()}
    heavy = {w for w, c in counts.items() if c > 0.01 * total}
    assert heavy <= set(got) or len(got) == 20
    for w, est in got.items():
        assert counts[w] <= est <= counts[w] + 0.001 * total


def test_components_on_chain_and_shared_leaf(spark):
    # Made-up transfers: a 40-wallet chain, a wallet paid by two otherwise separate wallets,
    # a self-transfer only wallet and a repeated transfer.
    chain = [(i, 100 + i, 101 + i, i) for i in range(39)]
    extra = [(50, 300, 310, 0), (51, 305, 310, 5), (52, 400, 400, 9), (50, 300, 310, 0)]
    got = {r.account_id: (r.component_id, r.component_size)
           for r in ops.transfer_components(_transfers(spark, chain + extra)).collect()}
    assert all(got[100 + i] == (100, 40) for i in range(40))
    assert got[300] == got[305] == got[310] == (300, 3)
    assert got[400] == (400, 1)
