"""Stored layers: bronze, silver, gold, the daily dashboard and late-data merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paylake import schemas
from paylake.operators import metrics
from paylake.operators import payments as ops
from paylake.plans import medallion as m
from tests.conftest import assert_same_rows, data_dir, duckdb_rows, spark_rows


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_batch_run_laws_and_rerun(spark, folder):
    first = {r.layer: r.rows for r in m.medallion_batch_run(spark, folder).collect()}
    layers = m.layers_for(spark, folder)
    silver_before = sorted(spark_rows(m.read_silver(spark, layers)), key=str)
    second = {r.layer: r.rows for r in m.medallion_batch_run(spark, folder).collect()}
    assert first == second
    assert first["bronze"] == first["silver"] + first["dropped"]
    assert first["bronze"] == spark.read.parquet(f"{folder}/payments.parquet").count()
    assert sorted(spark_rows(m.read_silver(spark, layers)), key=str) == silver_before
    assert first["gold_districts"] == 5
    assert_same_rows(spark_rows(m.read_gold_districts(spark, layers)), duckdb_rows(metrics.TOP_DISTRICTS_SQL, folder))
    assert_same_rows(spark_rows(m.read_gold_hours(spark, layers)), duckdb_rows(metrics.FEES_BY_HOUR_SQL, folder))


def test_silver_build_matches_duckdb(spark, folder):
    assert_same_rows(spark_rows(m.silver_build(spark, folder)), duckdb_rows(ops.SILVER_SQL, folder))


def test_refuses_to_overwrite_its_input(spark, folder, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    with pytest.raises(ValueError):
        from paylake.sources import storage
        storage.write_counted(spark.read.parquet(path), path)
    assert spark.read.parquet(path).count() == 3


def test_dashboard_refresh_rewrites_only_given_dates(spark, folder):
    everything = m.daily_dashboard_refresh(spark, folder)
    assert_same_rows(spark_rows(everything), duckdb_rows(metrics.DAILY_TOP_DISTRICTS_SQL, folder))
    path = m.layers_for(spark, folder).daily_dashboard
    before = spark_rows(m.read_daily_dashboard(spark, path).filter("txn_date <> '2025-01-05'"))
    # Refresh one date from an input that only has that date's payments of one district.
    one_district = spark.read.parquet(f"{folder}/payments.parquet").filter(
        (F.col("txn_date") == "2025-01-05") & (F.col("district") == "Cerro Tambo"))
    m.refresh_daily_dashboard(one_district, path, ["2025-01-05"])
    after = m.read_daily_dashboard(spark, path)
    assert after.filter("txn_date = '2025-01-05'").count() == 1
    assert sorted(spark_rows(after.filter("txn_date <> '2025-01-05'")), key=str) == sorted(before, key=str)


def test_silver_upsert_matches_current_valid_versions_and_is_stable(spark, folder):
    got = m.silver_upsert_late(spark, folder)
    assert_same_rows(spark_rows(got), duckdb_rows(m.SILVER_UPSERT_LATE_SQL, folder))
    path = m.layers_for(spark, folder, "merged").silver
    before = sorted(spark_rows(m.read_merged_silver(spark, path)), key=str)
    m.upsert_silver(spark, path, spark.read.parquet(f"{folder}/payments.parquet"))
    after = sorted(spark_rows(m.read_merged_silver(spark, path)), key=str)
    assert before == after


def test_upsert_removes_transactions_that_became_invalid(spark, tmp_path):
    path = str(tmp_path / "silver")
    base = dict(txn_time="12:30", txn_type="persona_a_comercio", district="X", user_id="USR1",
                is_merchant=True)
    # Made-up deliveries: a payment completes, then a later version reverses it; another day
    # keeps a valid payment.
    def rows(*items):
        data = [dict(base, txn_id=t, txn_date=d, amount=a, status=s, ts=f"{d} 17:30:00", ingested_at=i)
                for t, d, a, s, i in items]
        return (spark.createDataFrame(data).withColumn("ts", F.to_timestamp("ts"))
                .withColumn("ingested_at", F.to_timestamp("ingested_at"))
                .select(*[F.col(f.name).cast(f.dataType) for f in schemas.PAYMENTS.fields]))
    m.upsert_silver(spark, path, rows(("T1", "2025-01-01", 10.0, "completada", "2025-01-01 17:31:00"),
                                      ("T2", "2025-01-02", 5.0, "completada", "2025-01-02 17:31:00")))
    m.upsert_silver(spark, path, rows(("T1", "2025-01-01", 10.0, "rechazada", "2025-01-03 09:00:00")))
    got = m.read_merged_silver(spark, path).select("txn_id").collect()
    assert [r.txn_id for r in got] == ["T2"]


def test_upsert_remembers_a_newer_invalid_version(spark, tmp_path):
    path = str(tmp_path / "silver")
    # Made-up deliveries: the rejection (ingested last) arrives before an older valid copy.
    def rows(*items):
        data = [dict(txn_id=t, txn_date="2025-01-01", txn_time="10:00", amount=10.0, txn_type="recarga",
                     district="X", status=s, user_id="USR1", is_merchant=False, ts="2025-01-01 15:00:00",
                     ingested_at=i) for t, s, i in items]
        return (spark.createDataFrame(data).withColumn("ts", F.to_timestamp("ts"))
                .withColumn("ingested_at", F.to_timestamp("ingested_at"))
                .select(*[F.col(f.name).cast(f.dataType) for f in schemas.PAYMENTS.fields]))
    m.upsert_silver(spark, path, rows(("T1", "rechazada", "2025-01-02 09:00:00")))
    m.upsert_silver(spark, path, rows(("T1", "completada", "2025-01-01 15:01:00")))
    assert m.read_merged_silver(spark, path).count() == 0
    m.upsert_silver(spark, path, rows(("T1", "completada", "2025-01-03 09:00:00")))
    assert [r.status for r in m.read_merged_silver(spark, path).collect()] == ["completada"]
    # A made-up delivery that stopped before its dates were switched: nobody reads it.
    stopped = f"{path}/rows/_delivery=4/_valid=true/txn_date=2025-01-01"
    m.read_merged_silver(spark, path).drop("txn_date").withColumn("txn_id", F.lit("lost")).write.parquet(stopped)
    assert [r.txn_id for r in m.read_merged_silver(spark, path).collect()] == ["T1"]
    m.upsert_silver(spark, path, rows(("T2", "completada", "2025-01-03 09:00:00")))
    assert sorted(r.txn_id for r in m.read_merged_silver(spark, path).collect()) == ["T1", "T2"]


def test_a_delivery_is_compared_once_and_gathered_before_it_grows(spark, tmp_path, monkeypatch):
    path, compared = str(tmp_path / "silver"), []
    current_versions = ops.current_versions
    monkeypatch.setattr(ops, "current_versions", lambda rows: compared.append(1) or current_versions(rows))
    # Made-up versions of payments: copies, a date that changes or is missing, ties, missing texts and amounts.
    rows = [("T1", "2025-01-01", "completada", 1.0, 1), ("T1", "2025-01-02", "completada", 2.0, 2), ("T1", "2025-01-02", "completada", 2.0, 2),
            ("T2", None, "completada", 3.0, 1), ("T2", "2025-01-01", None, 3.0, 1), ("T3", "2025-01-01", "completada", None, 1),
            ("T4", "2025-01-03", "completada", 4.0, 1), ("T5", "2025-01-03", "completada", 5.0, 5), ("T5", "", "completada", 6.0, 3)]
    later = [("T4", None, "completada", 7.0, 2), ("T5", "2025-01-04", "completada", 8.0, 4), ("T2", "2025-01-01", "rechazada", 3.0, 2), ("T6", "", "completada", 9.0, 1)]

    def delivery(versions):
        return spark.createDataFrame(versions, "txn_id string, txn_date string, status string, amount double, hour int").selectExpr(
            "txn_id", "txn_date", "null AS txn_time", "amount", "null AS txn_type", "null AS district", "status", "'USR1' AS user_id",
            "null AS is_merchant", "timestamp'2025-01-01' AS ts", "timestampadd(HOUR, hour, timestamp'2025-01-01') AS ingested_at")

    found = []
    for versions in (rows, later, later, rows[:0]):
        m.upsert_silver(spark, path, delivery(versions))
        found.append(sorted((r.txn_id, r.txn_date, r.amount) for r in m.read_merged_silver(spark, path).collect()))
    assert found[0] == [("T1", "2025-01-02", 2.0), ("T2", None, 3.0), ("T4", "2025-01-03", 4.0), ("T5", "2025-01-03", 5.0)]
    assert found[1] == found[2] == found[3] == [("T1", "2025-01-02", 2.0), ("T4", None, 7.0), ("T5", "2025-01-03", 5.0), ("T6", "", 9.0)]
    assert len(compared) == 4
    plan = m._silver_by_date(delivery(rows).withColumn("_valid", F.col("amount") > 0))._jdf.queryExecution().executedPlan().toString()
    assert plan.index(" AS fee") < plan.index("Exchange")


def test_payments_with_an_empty_date_are_kept(spark, tmp_path):
    # Made-up payments whose date is missing, empty or given.
    raw = spark.createDataFrame([("T1", None), ("T2", ""), ("T3", "2025-01-01")], "txn_id string, txn_date string").selectExpr(
        "txn_id", "txn_date", "'10:00' AS txn_time", "10.0D AS amount", "'recarga' AS txn_type", "'X' AS district", "'completada' AS status",
        "'USR1' AS user_id", "false AS is_merchant", "timestamp'2025-01-01' AS ts", "timestamp'2025-01-01' AS ingested_at")
    layers = m.Layers(str(tmp_path / "layers"))
    m.load_bronze(raw, layers)
    m.build_silver(spark, layers)
    merged, dashboard = str(tmp_path / "merged"), str(tmp_path / "dashboard")
    m.upsert_silver(spark, merged, raw)
    m.upsert_silver(spark, merged, raw.filter("txn_id = 'T2'").withColumn("ingested_at", F.expr("ingested_at + INTERVAL 1 HOUR")))
    m.refresh_daily_dashboard(raw, dashboard)
    m.refresh_daily_dashboard(raw, dashboard, ["", "2025-01-01"])
    stored = {"silver": m.read_silver(spark, layers), "merged": m.read_merged_silver(spark, merged), "dashboard": m.read_daily_dashboard(spark, dashboard)}
    dates = {name: sorted((r.txn_date for r in found.select("txn_date").collect()), key=str) for name, found in stored.items()}
    every = ["", "2025-01-01", None]
    assert dates == {"silver": every, "merged": every, "dashboard": every[:2]}  # the dashboard leaves out payments without a date
