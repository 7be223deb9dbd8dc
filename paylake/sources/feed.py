"""Validation and parsing of the raw JSON merchant feed.

Each feed row carries one document as JSON text.  A row is *accepted* when the text parses as
one JSON object and every known merchant field it names holds a value of the stored type
(JSON integers are accepted where doubles are stored; null is accepted anywhere).  Unknown
fields and missing fields are not errors.

The check runs inside Spark on the VARIANT form of each document: ``schema_of_variant`` tells
the JSON type of every field, nested values and array elements included, so a rating sent as
text or a menu price sent as text is caught without a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake import schemas

REASON_EMPTY = "empty"
REASON_MALFORMED = "malformed"
REASON_TYPE = "type_conflict"

_INTEGER = r"(BIGINT|INT|SMALLINT|TINYINT)"
_NUMBER = r"(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))"


def _scalar_pattern(dt: T.DataType) -> str:
    if isinstance(dt, T.StringType):
        return "STRING"
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return _NUMBER
    if isinstance(dt, (T.LongType, T.IntegerType)):
        return _INTEGER
    if isinstance(dt, T.BooleanType):
        return "BOOLEAN"
    raise TypeError(f"no JSON form for {dt}")


def _child(value: Column, name: str) -> Column:
    return F.variant_get(value, f"$['{name}']", "variant")


def conforms(value: Column, dt: T.DataType) -> Column:
    """True when the variant ``value`` is absent, JSON null or a JSON value of type ``dt``."""
    kind = F.schema_of_variant(value)
    if isinstance(dt, T.StructType):
        ok = kind.startswith("OBJECT")
        for field in dt.fields:
            ok = ok & conforms(_child(value, field.name), field.dataType)
    elif isinstance(dt, T.ArrayType):
        elements = value.cast(T.ArrayType(T.VariantType()))
        ok = kind.startswith("ARRAY") & F.forall(elements, lambda e: conforms(e, dt.elementType))
    else:
        ok = kind.rlike("^" + _scalar_pattern(dt) + "$")
    return value.isNull() | (kind == "VOID") | F.coalesce(ok, F.lit(False))


def check(feed: DataFrame, fields: T.StructType = schemas.MERCHANT_FIELDS) -> DataFrame:
    """Add ``_doc`` (the parsed VARIANT), ``accepted`` and ``reason`` to every feed row.

    The reason is the first that applies: ``empty`` (blank text), ``malformed`` (not one JSON
    object) or ``type_conflict`` (a known field holds another type).
    """
    # The text is parsed inside a JSON array: a parser stops after the first complete value,
    # but inside brackets a second object or stray text makes the whole array invalid.
    stripped = F.regexp_replace(F.col("doc"), r"^\s+|\s+$", "")
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("doc"), F.lit("]")))
    parsed = feed.withColumn("_wrapped", wrapped).withColumn(
        "_doc", F.variant_get(F.col("_wrapped"), "$[0]", "variant"))
    # A text such as ``{..}],[{..}`` passes inside brackets but not as the value of a field.
    as_field = F.try_parse_json(F.concat(F.lit('{"d":'), F.col("doc"), F.lit("}")))
    one_object = F.coalesce(
        F.schema_of_variant(F.col("_wrapped")).startswith("ARRAY<OBJECT")
        & F.variant_get(F.col("_wrapped"), "$[1]", "variant").isNull() & as_field.isNotNull()
        & stripped.startswith("{") & stripped.endswith("}"), F.lit(False))
    reason = (F.when(F.col("doc").isNull() | (stripped == ""), F.lit(REASON_EMPTY))
              .when(~one_object, F.lit(REASON_MALFORMED))
              .when(~conforms(F.col("_doc"), fields), F.lit(REASON_TYPE)))
    return (parsed.withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .drop("_wrapped"))


def validation_report(feed: DataFrame) -> DataFrame:
    """One row per feed row: feed_id, batch_id, accepted and the reason of a rejection."""
    return check(feed).select("feed_id", "batch_id", "accepted", "reason")


def _path(name: str) -> str:
    """JSON path of a top-level field, whatever characters its name has."""
    return f"$['{name}']" if "'" not in name else f'$["{name}"]'


def _stored_type(kind: str | None) -> str:
    """Spark type that keeps values of a JSON type; values of mixed types are kept as text."""
    if kind is None or "VARIANT" in kind or "VOID" in kind:
        return "string"
    return re.sub(r"DECIMAL\(\d+,\d+\)|FLOAT", "double", kind.replace("OBJECT<", "STRUCT<")).lower()


def unknown_fields(checked: DataFrame, fields: T.StructType = schemas.MERCHANT_FIELDS) -> dict[str, tuple[str, str]]:
    """Top-level fields, not in ``fields``, of accepted documents: name -> (column name, Spark type).

    The column is called as the field is.  Only a name that Spark could not tell from another column
    changes: one that differs from another in case alone gets the suffix ``_2`` (``_3``, ...), and
    dots and backquotes become ``_``.  The result is schema, not data, and is small by nature.
    """
    accepted = checked.filter("accepted")
    found = accepted.select(F.explode(F.json_object_keys(F.col("doc"))).alias("k")).distinct().collect()
    known = {*fields.fieldNames(), "_id", "_batch"}
    names = sorted({r.k for r in found} - known)
    if not names:
        return {}
    kinds = accepted.agg(*[F.schema_of_variant_agg(F.variant_get("_doc", _path(n), "variant")) for n in names]).first()
    taken, out = {n.lower() for n in known} | {c.lower() for c in checked.columns}, {}
    for name, kind in zip(names, kinds):
        column = plain = name.replace(".", "_").replace("`", "_") or "_"
        number = 2
        while column.lower() in taken:
            column, number = f"{plain}_{number}", number + 1
        taken.add(column.lower())
        out[name] = (column, _stored_type(kind))
    return out


def documents(checked: DataFrame, extra_fields: dict[str, tuple[str, str]] | None = None,
              fields: T.StructType = schemas.MERCHANT_FIELDS) -> DataFrame:
    """Typed documents of the accepted rows: the known fields cast to their stored types, then each
    extra field under its column name and type.  Feed columns other than ``doc`` are kept in front."""
    keep = [c for c in checked.columns if c not in ("doc", "_doc", "_wrapped", "accepted", "reason")]
    typed = F.variant_get(F.col("_doc"), "$", fields.simpleString())
    out = checked.filter("accepted").select(*keep, typed.alias("_typed"), "_doc")
    return out.select(*keep, *[F.col(f"_typed.{f}").alias(f) for f in fields.fieldNames()],
                      *[F.try_variant_get(F.col("_doc"), _path(name), kind).alias(column)
                        for name, (column, kind) in (extra_fields or {}).items()])
