"""Merchant searches and reports against DuckDB, and the collection/feed jobs' laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paylake.operators import merchants as ops
from paylake.plans import merchant_jobs as jobs
from paylake.sources import collection, feed
from tests.conftest import assert_same_rows, data_dir, duckdb_rows, spark_rows

CASES = [
    (jobs.premium_merchants, ops.PREMIUM_MERCHANTS_SQL),
    (jobs.high_value_delivery, ops.HIGH_VALUE_DELIVERY_SQL),
    (jobs.merchants_of_types, ops.MERCHANTS_OF_TYPES_SQL),
    (jobs.billing_by_type, ops.BILLING_BY_TYPE_SQL),
    (jobs.merchants_by_district, ops.MERCHANTS_BY_DISTRICT_SQL),
    (jobs.count_documents, ops.COUNT_DOCUMENTS_SQL),
    (jobs.merchant_field_profile, ops.MERCHANT_FIELD_PROFILE_SQL),
    (jobs.duplicate_tax_ids, ops.DUPLICATE_TAX_IDS_SQL),
    (jobs.menu_price_summary, ops.MENU_PRICE_SUMMARY_SQL),
    (jobs.coverage_zone_counts, ops.COVERAGE_ZONE_COUNTS_SQL),
    (jobs.district_merchant_payment_overlap, ops.DISTRICT_MERCHANT_PAYMENT_OVERLAP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, scale, query, sql):
    folder = data_dir(scale)
    assert_same_rows(spark_rows(query(spark, folder)), duckdb_rows(sql, folder))


def test_latest_by_tax_id_matches_duckdb(spark):
    folder = data_dir("sf0.01")
    got = jobs.latest_merchant_by_tax_id(spark, folder).select("_id", "tax_id", "_batch", "name")
    want = duckdb_rows(f"SELECT _id, tax_id, _batch, name FROM ({ops.LATEST_MERCHANT_BY_TAX_ID_SQL}) x",
                       folder)
    assert_same_rows(spark_rows(got), want)


def _docs(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_billing_by_type_edge_rows(spark):
    # Made-up merchants: strict bounds, half-to-even rounding and a type without values.
    schema = "merchant_type string, department string, is_active boolean, rating double, " \
             "monthly_amount double, accepts_delivery boolean"
    docs = _docs(spark, [("bodega", "Lima", True, 4.0, 100.0, True),
                         ("bodega", "Lima", True, 4.5, None, False),
                         ("taxi", "Lima", True, None, None, None),
                         ("taxi", "lima", True, 5.0, 50.0, True),
                         ("farmacia", "Lima", False, 5.0, 50.0, True)], schema)
    rows = {r.merchant_type: r for r in ops.billing_by_type(docs).collect()}
    assert set(rows) == {"bodega", "taxi"}
    assert (rows["bodega"].merchant_count, rows["bodega"].total_billing, rows["bodega"].avg_rating,
            rows["bodega"].with_delivery) == (2, 100.0, 4.2, 1)
    assert (rows["taxi"].total_billing, rows["taxi"].avg_rating, rows["taxi"].with_delivery) == (0.0, None, 0)


def test_feed_check_reasons(spark):
    # Made-up feed documents: blank, truncated, text where numbers are stored, nested types.
    rows = [(1, 1, ""), (2, 1, "   "), (3, 1, '{"name": "x"'), (4, 1, '[{"name": "x"}]'),
            (5, 1, '{"name": "x", "rating": "4.5"}'), (6, 1, '{"name": "x", "rating": 4}'),
            (7, 1, '{\n "name": "x",\n "website": "w"\n}'), (8, 1, '{"menu": [{"dish": "a", "price": "2"}]}'),
            (9, 1, '{"vehicle": {"plate": "A", "seats": 4.5}}'), (10, 1, '{"categories": [], "hours": null}'),
            (11, 1, '{"table_capacity": 12, "is_active": "true"}'), (12, 1, '{"name": "x"} {"name": "y"}'),
            (13, 1, '{"name": "x"}]'), (14, 1, ' \n\t '), (15, 1, '{"name": "x"} trailing'),
            (16, 1, '\n{"name": "x"}\n')]
    df = spark.createDataFrame(rows, "feed_id bigint, batch_id bigint, doc string")
    got = {r.feed_id: r.reason for r in feed.validation_report(df.withColumn("received_at", F.current_timestamp())).collect()}
    assert got == {1: "empty", 2: "empty", 3: "malformed", 4: "malformed", 5: "type_conflict", 6: None,
                   7: None, 8: "type_conflict", 9: "type_conflict", 10: None, 11: "type_conflict",
                   12: "malformed", 13: "malformed", 14: "empty", 15: "malformed", 16: None}


def test_collection_round_trip_keeps_nested_values_and_widens(spark, tmp_path):
    path = str(tmp_path / "collection")
    assert collection.scan(spark, path).count() == 0
    # Made-up documents of two shapes, loaded in two batches with different field sets.
    first = spark.createDataFrame(
        [("a1", 1, "Bodega Uno", "bodega", ["x", "y"], {"opens": "06:00", "closes": "22:00"})],
        "_id string, _batch bigint, name string, merchant_type string, categories array<string>, "
        "hours struct<opens:string,closes:string>")
    second = spark.createDataFrame(
        [("b1", 2, "Resto", "restaurante", [{"dish": "ceviche", "price": 28.0}], "https://example.test")],
        "_id string, _batch bigint, name string, merchant_type string, "
        "menu array<struct<dish:string,price:double>>, website string")
    collection.append(path, first)
    collection.append(path, second)
    collection.append(path, second)  # a retried load rewrites its batch instead of adding copies
    rows = {r["_id"]: r for r in collection.scan(spark, path).collect()}
    assert set(rows) == {"a1", "b1"}
    assert rows["a1"]["categories"] == ["x", "y"] and rows["a1"]["hours"]["closes"] == "22:00"
    assert rows["b1"]["menu"][0]["dish"] == "ceviche" and rows["b1"]["website"] == "https://example.test"
    assert rows["a1"]["website"] is None and rows["b1"]["hours"] is None
    collection.reset(spark, path)
    assert collection.scan(spark, path).count() == 0


def test_merchant_jobs_laws(spark):
    folder = data_dir("sf0.01")
    stored = spark.read.parquet(f"{folder}/merchants.parquet").count()
    assert jobs.merchant_reload(spark, folder).first().merchant_count == stored
    assert jobs.merchant_reload(spark, folder).first().merchant_count == stored
    round_trip = jobs.merchant_insert_lookup_count(spark, folder).collect()
    assert [tuple(r) for r in round_trip] == [("Bodega de Prueba", "bodega", "docker", stored + 1)]
    path = jobs.collection_path(spark, folder)
    again = jobs.insert_lookup_count(spark, path, jobs.SPARSE_DOCUMENT).first()
    assert again.document_count == stored + 2
    report = jobs.feed_validation(spark, folder)
    accepted = report.filter("accepted").count()
    loaded = jobs.merchant_collection_load(spark, folder)
    assert loaded.count() == accepted and loaded.select("_id").distinct().count() == accepted
    upsert = jobs.merchant_feed_upsert(spark, folder)
    assert upsert.count() == upsert.select("tax_id").distinct().count()


def test_feed_upsert_and_load_laws(spark):
    folder = data_dir("sf0.01")
    path = jobs.collection_path(spark, folder)
    jobs.merchant_feed_upsert(spark, folder)
    once = sorted(spark_rows(collection.scan(spark, path).drop("_batch")), key=str)
    checked = jobs.validate_feed(spark, spark.read.parquet(f"{folder}/merchant_feed.parquet"),
                                 jobs.quarantine_path(spark, folder))
    merged = jobs.upsert_by_tax_id(collection.scan(spark, path), jobs.feed_documents(checked)).checkpoint()
    collection.reload(spark, path, merged.drop("source"))
    twice = sorted(spark_rows(collection.scan(spark, path).drop("_batch")), key=str)
    assert once == twice
    tax_ids = collection.scan(spark, path).filter(F.col("tax_id").isNotNull())
    assert tax_ids.count() == tax_ids.select("tax_id").distinct().count()

    stored = spark.read.parquet(f"{folder}/merchants.parquet")
    jobs.merchant_collection_load(spark, folder)
    after = collection.scan(spark, jobs.collection_path(spark, folder))
    kept = after.join(stored.select("_id"), "_id", "left_semi")
    assert sorted(spark_rows(kept.select(*stored.columns)), key=str) == \
        sorted(spark_rows(collection.conform(stored).select(*stored.columns)), key=str)


def _documents(spark, rows):
    """Made-up stored documents of (id, batch, tax id, name)."""
    return collection.conform(spark.createDataFrame(rows, "_id string, _batch bigint, tax_id string, name string"))


def test_find_first_takes_the_lowest_batch_and_id(spark):
    docs = _documents(spark, [("c", 1, "1", "Luz"), ("b", 1, "2", "Luz"), ("a", 2, "3", "Luz"), ("0", 1, "4", "luz"), ("1", 1, "5", "Luz ")])
    assert [r["_id"] for r in ops.find_first(docs, "Luz").collect()] == ["b"]
    assert ops.find_first(docs, "LUZ").isEmpty()


def test_upsert_takes_the_last_feed_document_then_the_last_stored_one(spark):
    stored = _documents(spark, [("a", 1, "1", "old"), ("b", 2, "1", "new"), ("c", 2, "2", "stored"), ("d", 1, None, "no id")])
    docs = [(7, 10, "early"), (3, 11, "late"), (9, 11, "last")]  # made-up feed rows: feed id, batch, name
    rows = [(i, b, f'{{"tax_id": "2", "name": "{n}"}}') for i, b, n in docs] + [(99, 12, '{"tax_id": "2", "name": 5}')]
    incoming = spark.createDataFrame(rows, "feed_id bigint, batch_id bigint, doc string")
    merged = jobs.upsert_by_tax_id(stored, jobs.feed_documents(feed.check(incoming)))
    got = sorted((str(r.tax_id), r.source, r.name) for r in merged.collect())
    assert got == [("1", "collection", "new"), ("2", "feed", "last"), ("None", "collection", "no id")]


def test_fields_of_a_widened_collection(spark, tmp_path):
    path = str(tmp_path / "collection")
    collection.append(path, _documents(spark, [("a", 1, "1", "A"), ("b", 1, None, "B")]))
    incoming = spark.createDataFrame([(1, 2, '{"name": "C", "loyalty": 3, "tags": ["x"]}')], "feed_id bigint, batch_id bigint, doc string")
    jobs.load_feed(spark, path, feed.check(incoming))  # a made-up document with two new fields
    got = {r.field_name: (r.data_type, r.non_null) for r in jobs.describe_fields(collection.scan(spark, path)).collect()}
    assert (got["name"], got["tax_id"], got["rating"]) == (("string", 3), ("string", 1), ("double", 0))
    assert (got["loyalty"], got["tags"]) == (("bigint", 1), ("array<string>", 1))
