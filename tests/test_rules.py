"""Edge cases of the payment rules, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paylake import schemas
from paylake.operators import metrics
from paylake.operators import payments as ops


def _payments(spark, rows):
    base = dict(txn_id="YP1", txn_date="2025-01-01", txn_time="10:00", amount=10.0,
                txn_type="persona_a_persona", district="D1", status="completada", user_id="USR1",
                is_merchant=False, ts=dt.datetime(2025, 1, 1, 15), ingested_at=dt.datetime(2025, 1, 1, 15, 1))
    data = [tuple({**base, **r}[c] for c in schemas.PAYMENT_COLUMNS) for r in rows]
    return spark.createDataFrame(data, schemas.PAYMENTS)


def test_validity(spark):
    rows = [dict(txn_id=t, amount=a, status=s) for t, a, s in [
        ("ok", 5.0, "completada"), ("zero", 0.0, "completada"), ("neg", -1.0, "completada"),
        ("null_amount", None, "completada"), ("pending", 5.0, "pendiente"), ("upper", 5.0, "COMPLETADA"),
        ("spaced", 5.0, " completada"), ("null_status", 5.0, None)]]
    df = _payments(spark, rows)
    assert [r.txn_id for r in ops.valid_transactions(df).collect()] == ["ok"]
    reasons = {r.txn_id: r.reason for r in ops.quarantine(df).collect()}
    assert reasons == {"zero": "non_positive_amount", "neg": "non_positive_amount", "null_amount": "null_amount",
                       "pending": "status_not_completada", "upper": "status_not_completada",
                       "spaced": "status_not_completada", "null_status": "null_status"}
    audit = ops.cleaning_audit(df).first()
    assert (audit.bronze_rows, audit.silver_rows, audit.dropped_rows) == (8, 1, 7)


def test_bands_peak_and_fee(spark):
    amounts = [19.99, 20.00, 99.99, 100.00, -3.0, None]
    bands = {r.amount: r.amount_band for r in ops.with_amount_band(
        _payments(spark, [dict(amount=a) for a in amounts])).collect()}
    assert bands == {19.99: "micro", 20.0: "medio", 99.99: "medio", 100.0: "alto", -3.0: "micro", None: None}
    times = ["12:00", "14:00", "18:00", "22:00", "11:59", "14:01", "17:59", "22:01", None, "14:00:00", "1:30"]
    peak = {r.txn_time: r.is_peak_hour for r in ops.with_peak_flag(
        _payments(spark, [dict(txn_time=t) for t in times])).collect()}
    assert peak == {"12:00": True, "14:00": True, "18:00": True, "22:00": True, "11:59": False,
                    "14:01": False, "17:59": False, "22:01": False, None: False, "14:00:00": False, "1:30": True}
    fees = {r.amount: r.fee for r in ops.with_merchant_fee(_payments(
        spark, [dict(amount=a, txn_type="persona_a_comercio") for a in [0.33, 0.34, 1.00, 11.00, 19.00, 27.00]]
    )).collect()}
    assert fees == {0.33: 0.0, 0.34: 0.01, 1.0: 0.02, 11.0: 0.16, 19.0: 0.29, 27.0: 0.40}
    other = ops.with_merchant_fee(_payments(spark, [dict(txn_type="recarga"), dict(txn_type=None)])).collect()
    assert [r.fee for r in other] == [0.0, 0.0]


def test_merchant_counting_follows_the_flag_and_zero_fees_drop_out(spark):
    rows = [dict(txn_id="a", txn_type="recarga", is_merchant=True, district="D1"),
            dict(txn_id="b", txn_type=None, is_merchant=True, district="D1"),
            dict(txn_id="c", txn_type="persona_a_comercio", amount=0.33, txn_time="09:10", district="D2")]
    df = _payments(spark, rows)
    d1 = [r for r in metrics.district_metrics(df).collect() if r.district == "D1"][0]
    assert d1.merchant_txn_count == 2
    assert metrics.fees_by_hour(df).count() == 0


def test_top_k_ties_break_by_name_with_null_last(spark):
    rows = [dict(txn_id=f"{d}{i}", district=d) for d, n in [("B", 3), ("A", 2), ("C", 2), (None, 2), ("D", 1),
                                                             ("E", 1)] for i in range(n)]
    top = [r.district for r in metrics.top_districts(_payments(spark, rows), 5).collect()]
    assert top == ["B", "A", "C", None, "D"]
    label = metrics.district_volume_series(
        spark.createDataFrame([("X", 12345.67), ("Y", 999.5), ("Z", 0.49)], "district string, total_amount double"))
    assert {r.district: r.volume_label for r in label.collect()} == {"X": "S/12,346", "Y": "S/1,000", "Z": "S/0"}


def test_current_version_prefers_latest_ingestion_then_status(spark):
    t0 = dt.datetime(2025, 1, 1, 15)
    rows = [dict(txn_id="T", status="pendiente", ingested_at=t0), dict(txn_id="T", status="completada",
                                                                        ingested_at=t0 + dt.timedelta(hours=2)),
            dict(txn_id="T", status="completada", ingested_at=t0 + dt.timedelta(hours=2)),
            dict(txn_id="U", status=None, ingested_at=t0), dict(txn_id="U", status="rechazada", ingested_at=t0)]
    got = {r.txn_id: r.status for r in ops.current_versions(_payments(spark, rows)).collect()}
    assert got == {"T": "completada", "U": "rechazada"}


def test_results_do_not_depend_on_partitioning(spark):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    df = spark.read.parquet(f"{folder}/payments.parquet")
    one = sorted(map(tuple, metrics.district_metrics(df.coalesce(1)).collect()), key=str)
    many = sorted(map(tuple, metrics.district_metrics(df.repartition(13)).collect()), key=str)
    assert [r[:2] + r[4:] for r in one] == [r[:2] + r[4:] for r in many]
    for a, b in zip(one, many):
        assert abs(a[2] - b[2]) <= 0.011 and abs(a[3] - b[3]) <= 0.011
