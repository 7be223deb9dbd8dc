"""Money lots, groups of wallets, alerts and paths against DuckDB and plain-Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from paylake.operators import approx, groups, lots, running, sessions, similar_names
from paylake.plans import graph_reports, merchant_jobs, payment_reports
from paylake.sources import tables
from tests.conftest import assert_same_rows, data_dir, duckdb_rows, spark_rows


def test_more_payments_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_TASK", 1_000, raising=False)
    at = F.timestamp_seconds(1_735_700_000 + F.col("id") * 300).alias("ts")
    user = F.concat(F.lit("USR"), F.col("id") % 7).alias("user_id")
    paid = spark.range(20_000).select(F.col("id").cast("string").alias("txn_id"), user, at)
    found = sessions.payments_outside_sessions(paid.union(paid), spark.range(10).select(user, at))
    sizes = [row["count"] for row in found.groupBy(F.spark_partition_id()).count().collect()]
    assert 19_900 < sum(sizes) <= 20_000
    assert max(sizes) <= 1_000


# ------------------------------------------------------------------ money lots

def _queue(transfers, opening):
    """Each wallet's money as a list of lots, spent from the front; debts are paid first."""
    money, debt = collections.defaultdict(collections.deque), collections.defaultdict(int)
    for wallet, amount in opening.items():
        debt[wallet] = max(0, -amount)
        money[wallet].extend([[None, amount]] if amount > 0 else [])
    for number, payer, payee, amount, _ in sorted(transfers, key=lambda t: (t[4], t[0])):
        left = amount
        while left and money[payer]:
            lot = money[payer][0]
            part = min(left, lot[1])
            if lot[0] is not None:
                yield payer, lot[0], number, part
            left, lot[1] = left - part, lot[1] - part
            if not lot[1]:
                money[payer].popleft()
        debt[payer] += left
        paid = min(amount, debt[payee])
        debt[payee] -= paid
        if amount > paid:
            money[payee].append([number, amount - paid])


def test_money_lots_follow_a_queue(spark):
    # Made-up transfers between six wallets, many at the same time; wallet 5 has no opening balance.
    pick, start = random.Random(2), dt.datetime(2025, 1, 1)
    rows = [(k, *pick.sample(range(6), 2), pick.choice([1, 5, 30, 20_000]), start + dt.timedelta(hours=pick.randrange(90))) for k in range(500)]
    opening = {0: 40, 1: -70, 2: 0, 3: 25_000, 4: -30_000}
    transfers = spark.createDataFrame([*rows, rows[3], (900, 1, 1, 9, start), (901, 1, 2, 0, start)],
                                      "transfer_id bigint, payer_id bigint, payee_id bigint, amount int, ts timestamp")
    wallets = spark.createDataFrame(list(opening.items()), "account_id bigint, opening_balance int")
    money = "decimal(18,2)"
    got = lots.money_lots_spent(transfers.withColumn("amount", F.col("amount").cast(money)),
                                wallets.withColumn("opening_balance", F.col("opening_balance").cast(money)))
    assert_same_rows(spark_rows(got), [(*r[:3], decimal.Decimal(r[3])) for r in _queue(rows, opening)])


def test_money_lots_shuffle_equal_rows_once_and_leave_out_odd_ones(spark):
    # Made-up transfers: a copy and rows without a payer, payee or amount; wallet 1 has no known balance, wallet 3 no row.
    at = [dt.datetime(2025, 1, day) for day in range(1, 9)]
    rows = [(1, 9, 1, 10, at[0]), (1, 9, 1, 10, at[0]), (2, None, 1, 5, at[0]), (3, 1, None, 5, at[1]), (4, 1, 2, None, at[1]), (5, 1, 1, 5, at[1]),
            (6, 1, 3, 4, at[2]), (7, 3, 2, 4, at[3]), (8, 1, 2, 9, at[4]), (9, 2, 1, 7, at[5]), (10, 1, 3, 3, at[6])]
    transfers = spark.createDataFrame(rows, "transfer_id bigint, payer_id bigint, payee_id bigint, amount int, ts timestamp").withColumn(
        "amount", F.col("amount").cast("decimal(18,2)"))
    wallets = spark.createDataFrame([(1, None), (2, 3), (9, 0)], "account_id bigint, opening_balance int").withColumn(
        "opening_balance", F.col("opening_balance").cast("decimal(18,2)"))
    whole = [r for r in rows[1:] if None not in r and r[1] != r[2]]
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then names the shuffles that are read again
    try:
        got = lots.money_lots_spent(transfers, wallets)
        plan = got._jdf.queryExecution().executedPlan().toString().splitlines()
        assert_same_rows(spark_rows(got), [(*r[:3], decimal.Decimal(r[3])) for r in _queue(whole, {1: 0, 2: 3, 9: 0})])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    shuffles = [line for line in plan if "- Exchange " in line]
    assert sum("REPARTITION_BY_NUM" in line for line in shuffles) == 3  # all totals, the last ones of each range, and those carried on


# ------------------------------------------------------------------ groups

def _links(folder):
    sql = "SELECT CAST(ts AS DATE), payer_id, payee_id FROM {} WHERE payer_id <> payee_id"
    return {r for t in ("transfers", "instant_transfers") for r in duckdb_rows(sql.format(t), folder)}


def _reached(after, start):
    seen, todo = {start}, [start]
    while todo:
        fresh = after[todo.pop()] - seen
        seen |= fresh
        todo.extend(fresh)
    return seen


def _plain_groups(links):
    after, before = collections.defaultdict(set), collections.defaultdict(set)
    for part, a, b in links:
        after[part, a].add((part, b))
        before[part, b].add((part, a))
    for node in list(after):
        group = {n for _, n in _reached(after, node) & _reached(before, node)}
        if len(group) > 1:
            yield *node, min(group), len(group)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_return_money_groups_match_reachability(spark, scale):
    got = spark_rows(graph_reports.return_money_groups(spark, data_dir(scale)))
    assert got
    assert_same_rows(got, list(_plain_groups(_links(data_dir(scale)))))


def test_groups_of_random_graphs(spark):
    pick = random.Random(8)
    links = {(part, pick.randrange(60), pick.randrange(60)) for part in range(12) for _ in range(10 * part)}
    links |= {(50, k, (k + 1) % 40) for k in range(40)} | {(51, k, k + 1) for k in range(40)} | {(52, 1, 1)}
    found = groups.cyclic_groups(spark.createDataFrame(sorted(links), "part int, src bigint, dst bigint"))
    got = collections.Counter((r.part, r.group_id) for r in found.collect())
    want = collections.Counter((part, least) for part, _, least, _ in _plain_groups({x for x in links if x[1] != x[2]}))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cores_match_peeling(spark, scale):
    partners = collections.defaultdict(set)
    for _, a, b in _links(data_dir(scale)):
        partners[a].add(b)
        partners[b].add(a)
    left, core, k = {a: set(p) for a, p in partners.items()}, {}, 1
    while left:
        loose = [a for a, p in left.items() if len(p) < k + 1]
        for a in loose:
            core[a] = k
            for b in left.pop(a):
                left.get(b, set()).discard(a)
        k += not loose
    got = spark_rows(graph_reports.dense_transfer_groups(spark, data_dir(scale)))
    assert_same_rows(got, [(a, len(p), core[a]) for a, p in partners.items()])


def _few_transfers(spark):
    return spark.range(40).selectExpr("id % 7 AS payer_id", "id % 5 AS payee_id", "timestamp'2025-01-01' AS ts")


def test_return_groups_never_broadcast_the_wallets(spark):
    plan = groups.return_money_groups(_few_transfers(spark))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_cores_never_broadcast_the_wallets(spark):
    plan = groups.dense_transfer_groups(_few_transfers(spark))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


# ------------------------------------------------------------------ alerts


# ------------------------------------------------------------------ periods and names

@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payers_of_every_period_within_five_percent(spark, scale):
    days = collections.defaultdict(set)
    for day, user in duckdb_rows("SELECT DISTINCT CAST(ts AS DATE), user_id FROM payments WHERE status = 'completada' AND amount > 0", data_dir(scale)):
        days[day].add(user)
    got = {(r.first_day, r.last_day): r.est_users for r in payment_reports.payers_of_any_period(spark, data_dir(scale)).collect()}
    assert len(got) == len(days) * (len(days) + 1) // 2
    for first in days:
        users = set()
        for last in sorted(d for d in days if d >= first):
            users |= days[last]
            assert abs(got[first, last] - len(users)) <= 0.05 * len(users)


def test_summaries_of_days_are_small(spark):
    payments = tables.payments(spark, data_dir("sf0.01"))
    assert approx.daily_payer_summaries(payments).agg(F.max(F.length("payers"))).first()[0] < 20_000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_profiles_match_all_pairs(spark, scale):
    rows = duckdb_rows('SELECT _id, tax_id, district, name FROM merchants', data_dir(scale))
    plain = collections.defaultdict(list)
    for doc_id, tax_id, district, name in rows:
        text = similar_names.plain_text(name)
        if text and district is not None:
            plain[similar_names.plain_text(district)].append((doc_id, tax_id, {text[k:k + 3] for k in range(max(1, len(text) - 2))}))
    want = []
    for docs in plain.values():
        for (a, tax_a, x), (b, tax_b, y) in itertools.combinations(sorted(docs, key=lambda d: d[0]), 2):
            if len(x & y) / len(x | y) >= 0.8 and (tax_a != tax_b or tax_a is None):
                want.append((a, b, len(x & y) / len(x | y)))
    assert_same_rows(spark_rows(merchant_jobs.same_merchant_profiles(spark, data_dir(scale))), want, digits=9)


def test_names_are_compared_without_case_accents_and_spaces(spark):
    assert similar_names.plain_text("  Café  DE  Café ") == "cafe de cafe"
    rows = [("a", "1", "Lima", "Ñu"), ("b", "2", "LIMA ", "nu"), ("c", "1", "Lima", "nu"), ("d", None, "Lima", "NU"), ("e", None, "Lima", " "),
            ("f", None, None, "nu"), ("g", None, "Lima", None), ("h", "3", "Lince", "nu")]
    got = similar_names.same_merchant_profiles(spark.createDataFrame(rows, "_id string, tax_id string, district string, name string"))
    assert sorted((r.id_a, r.id_b, r.similarity) for r in got.collect()) == [(a, b, 1.0) for a, b in ["ab", "ad", "bc", "bd", "cd"]]
