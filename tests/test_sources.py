"""Sources: JSON document files, the merchant feed and SQL over a silver view."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from paylake.plans import medallion, merchant_jobs, sql_views
from paylake.sources import collection, feed
from tests.conftest import data_dir

# Made-up merchant documents of three shapes.
DOCS = [
    {"tax_id": "10000000001", "name": "Bodega Uno", "merchant_type": "bodega", "rating": 4.2,
     "categories": ["abarrotes", "bebidas"], "hours": {"opens": "06:00", "closes": "22:00"}},
    {"tax_id": "20000000002", "name": "Cevichería Dos", "merchant_type": "restaurante", "rating": 4.8,
     "menu": [{"dish": "Ceviche", "price": 28}, {"dish": "Tiradito", "price": 32.5}], "table_capacity": 45},
    {"tax_id": "10000000003", "name": "Taxi Tres", "merchant_type": "taxi",
     "vehicle": {"plate": "ABC-123", "model": "Sedan", "seats": 4}, "coverage_zones": ["Callao"]},
]


def test_json_files_of_lines_and_arrays(spark, tmp_path):
    (tmp_path / "docs.jsonl").write_text("\n".join(json.dumps(d, ensure_ascii=False) for d in DOCS))
    # Made-up odd documents: an unknown field, an empty list, a wrong type, and no document at all.
    odd = [{"name": "Cuatro ", "loyalty": 3, "categories": []}, {"name": "Cinco", "rating": "high"}, None]
    (tmp_path / "arrays").mkdir()
    (tmp_path / "arrays" / "docs.json").write_text(json.dumps(DOCS + odd, indent=2, ensure_ascii=False))
    (tmp_path / "arrays" / "broken.json").write_text('[{"name": "Seis"},')
    (tmp_path / "arrays" / "none.json").write_text("[]")
    path, rejected = str(tmp_path / "collection"), str(tmp_path / "rejected")
    merchant_jobs.load_json_files(spark, str(tmp_path / "docs.jsonl"), path, rejected, arrays=False)
    new = merchant_jobs.load_json_files(spark, str(tmp_path / "arrays"), path, rejected)
    assert new.count() == 4
    docs = collection.scan(spark, path)
    assert docs.count() == docs.select("_id").distinct().count() == 7
    assert docs.schema["loyalty"].dataType.simpleString() == "bigint"
    rows = {r.name: r for r in docs.filter("_batch = 2").collect()}
    assert set(rows) == {"Bodega Uno", "Cevichería Dos", "Taxi Tres", "Cuatro "}
    assert rows["Cevichería Dos"].menu[1].price == 32.5 and rows["Taxi Tres"].vehicle.seats == 4
    assert rows["Taxi Tres"].hours is None and rows["Bodega Uno"].categories == ["abarrotes", "bebidas"]
    assert rows["Cuatro "].categories == [] and rows["Cuatro "].loyalty == 3
    reasons = sorted(r.reason for r in spark.read.parquet(rejected).collect())
    assert reasons == ["malformed", "malformed", "type_conflict"]


def test_corrected_batch_leaves_no_old_rejects(spark, tmp_path):
    rejected = str(tmp_path / "rejected")
    merchant_jobs.validate_feed(spark, _feed(spark, ["{"]), rejected)
    merchant_jobs.validate_feed(spark, _feed(spark, [{"name": "A"}]), rejected)
    assert spark.read.schema("doc string").parquet(rejected).isEmpty()


def _feed(spark, docs, batch=1, first=1):
    rows = [(first + n, batch, json.dumps(d, ensure_ascii=False) if isinstance(d, dict) else d) for n, d in enumerate(docs)]
    return spark.createDataFrame(rows, "feed_id bigint, batch_id bigint, doc string").selectExpr(
        "feed_id", "batch_id", "timestamp'2025-04-01 00:00:00' AS received_at", "doc")


def test_feed_keeps_every_field_and_every_stored_document(spark, tmp_path):
    path, rejected = str(tmp_path / "collection"), str(tmp_path / "rejected")
    # Made-up documents with field names that differ in case, script and punctuation.
    first = [{"name": "A", "sitio-web": "a.example", "teléfono": "1", "loyalty": 3}, {"name": "B", "Rating": "high"}]
    merchant_jobs.load_feed(spark, path, merchant_jobs.validate_feed(spark, _feed(spark, first), rejected))
    for _ in range(2):  # a second delivery of the same batch adds to the first; repeating it adds nothing
        more = _feed(spark, [{"name": "C", "loyalty": 4}], first=9)
        merchant_jobs.load_feed(spark, path, merchant_jobs.validate_feed(spark, more, rejected))
    docs = collection.scan(spark, path)
    assert docs.schema["loyalty"].dataType.simpleString() == "bigint"
    rows = {r.name: r.asDict() for r in docs.collect()}
    assert docs.count() == 3 and set(rows) == {"A", "B", "C"}
    assert (rows["A"]["sitio-web"], rows["A"]["teléfono"], rows["A"]["loyalty"], rows["C"]["loyalty"]) == ("a.example", "1", 3, 4)
    assert rows["B"]["Rating_2"] == "high" and rows["B"]["rating"] is None


def test_stopped_reload_keeps_the_collection(spark, tmp_path):
    path = str(tmp_path / "collection")
    docs = spark.createDataFrame([("a", 1, "A"), ("b", 1, "B")], "_id string, _batch bigint, name string")
    collection.reload(spark, path, docs)
    fails = docs.withColumn("name", F.when(F.col("_id") == "b", F.raise_error(F.lit("stopped"))).otherwise("C"))
    with pytest.raises(Exception, match="stopped"):
        collection.reload(spark, path, fails)
    assert sorted(r.name for r in collection.scan(spark, path).collect()) == ["A", "B"]
    collection.reload(spark, path, collection.scan(spark, path).filter("_id = 'b'"))  # from itself
    assert [r.name for r in collection.scan(spark, path).collect()] == ["B"]


def test_text_of_two_objects_is_no_document(spark):
    docs = ['{"name":"x"}],[{"name":"y"}', '{"name":"x"} {"name":"y"}', '{"name":"x"}']
    assert [r.accepted for r in feed.validation_report(_feed(spark, docs)).orderBy("feed_id").collect()] == [False, False, True]


def test_merge_keeps_documents_without_tax_id(spark):
    checked = feed.check(_feed(spark, [{"name": "No id"}, {"name": "New", "tax_id": "1"}]))
    stored = spark.createDataFrame([], merchant_jobs.schemas.MERCHANTS)
    merged = merchant_jobs.upsert_by_tax_id(stored, merchant_jobs.feed_documents(checked))
    assert sorted((r.name, r.source) for r in merged.collect()) == [("New", "feed"), ("No id", "feed")]


def _payments(spark, rows):
    """Payments of (id, date, amount, status, district); other columns are alike."""
    return spark.createDataFrame(rows, "txn_id string, txn_date string, amount double, status string, district string").selectExpr(
        "txn_id", "txn_date", "'10:00' AS txn_time", "amount", "'recarga' AS txn_type", "district", "status", "'USR1' AS user_id",
        "false AS is_merchant", "timestamp'2025-01-01 10:00:00' AS ts", "timestamp'2025-01-01 10:00:00' AS ingested_at")


def test_dashboard_date_without_valid_payments_is_emptied(spark, tmp_path):
    path = str(tmp_path / "dashboard")
    medallion.refresh_daily_dashboard(_payments(spark, [("1", "2025-01-01", 5.0, "completada", "Lima"),
                                                        ("2", "2025-01-02", 5.0, "completada", "Lima")]), path)
    medallion.refresh_daily_dashboard(_payments(spark, [("1", "2025-01-01", 5.0, "rechazada", "Lima")]), path, ["2025-01-01"])
    assert [r.txn_date for r in medallion.read_daily_dashboard(spark, path).collect()] == ["2025-01-02"]


def test_monthly_growth_compares_with_latest_earlier_month(spark, tmp_path):
    rows = [("1", "2025-01-05", 10.0, "completada", "Lima"), ("2", "2025-03-05", 25.0, "completada", "Lima"),
            ("3", None, 7.0, "completada", "Lima"), ("4", "2025-03-06", 1.0, "pendiente", "Lima"), ("5", "2025-03-06", 2.0, "completada", None)]
    _payments(spark, rows).write.parquet(f"{tmp_path}/payments.parquet")
    got = {(r.month, r.district): tuple(r)[2:] for r in sql_views.monthly_district_growth(spark, str(tmp_path)).collect()}
    assert got == {("2025-01", "Lima"): (1, 10.0, None, None), ("2025-03", "Lima"): (1, 25.0, 10.0, 2.5),
                   (None, "Lima"): (1, 7.0, None, None), ("2025-03", None): (1, 2.0, None, None)}


def test_arrays_with_a_document_a_line_are_never_read_whole(spark, tmp_path, monkeypatch):
    docs = [{"name": f"Tienda {k}", "menu": [{"dish": "[a]", "price": 1.5}]} for k in range(500)]
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "a.json").write_text("[\n" + ",\n".join(json.dumps(d) for d in docs) + "\n]\n")
    (tmp_path / "lines" / "b.json").write_text("[" + json.dumps(docs[0]) + "]")
    monkeypatch.setattr(collection, "MAX_WHOLE_FILE", 1000)
    got = collection.read_json_documents(spark, str(tmp_path / "lines"), arrays=True).collect()
    assert sorted(r.doc for r in got) == sorted(json.dumps(d) for d in [*docs, docs[0]])
    (tmp_path / "lines" / "c.json").write_text(json.dumps(docs, indent=1))
    with pytest.raises(Exception, match="too large to read whole"):
        collection.read_json_documents(spark, str(tmp_path / "lines"), arrays=True).collect()
