"""Estimates lie within their error of the exact figures."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from paylake.operators.payments import valid_transactions
from paylake.plans import payment_reports as reports
from paylake.sources import tables
from tests.conftest import data_dir


def _valid_by(spark, folder, key, value):
    groups = defaultdict(list)
    for k, v in valid_transactions(tables.payments(spark, folder)).select(key, value).collect():
        groups[k].append(v)
    return groups


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_payers_within_five_percent(spark, scale):
    users = _valid_by(spark, data_dir(scale), "district", "user_id")
    got = {r.district: r.est_users for r in reports.approx_distinct_payers_by_district(spark, data_dir(scale)).collect()}
    assert set(got) == set(users)
    for district, estimate in got.items():
        exact = len(set(users[district]) - {None})
        assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_amount_quantiles_within_one_percent_of_rank(spark, scale):
    amounts = _valid_by(spark, data_dir(scale), "txn_type", "amount")
    rows = reports.approx_amount_quantiles_by_type(spark, data_dir(scale)).collect()
    assert {r.txn_type for r in rows} == set(amounts)
    for row in rows:
        ordered = sorted(amounts[row.txn_type])
        slack = 0.01 * len(ordered) + 1
        for share, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            first, last = bisect_left(ordered, value) + 1, bisect_right(ordered, value)
            assert first <= last  # an amount of the group
            assert first - slack <= share * len(ordered) <= last + slack
