"""Find credentials in texts and tell live ones from widely copied examples.

Three kinds of candidate are found by pattern alone.  A fourth kind, ``owned``, needs the whole
corpus: a long random-looking string counts as a credential when only few owners hold it.  The same
counts label every candidate: what many owners hold is an example copied from documentation; what
one owner holds may be live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.corpus import table, text_rows
from paylake.session import checkpoint_dir

#: kind, pattern, group that holds the credential, least length of that group.
KINDS = [
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("owned", r"[A-Za-z0-9+/_=-]{20,}", 0, 20),
]
BASE_KINDS = ("assign", "access", "hex")
#: A credential held by more owners than this is a copied example.
MAX_OWNERS = 3
#: Pairs of letters that make up most of the words of English, Spanish, German and French.
WORD_PAIRS = """ab ac ad ag ai al am an ap ar as at ay be ca ce ch ck co ct da de di do ea ec ed ee ei el em en er es et ev ew ey
fi fo ge gh ha he hi ho ic id ie il im in io ir is it iv ke la ld le li ll lo ma me mi mo na nc nd ne ng ni no ns nt of ol om on
oo op or os ot ou ow pa pe pl po pr qu ra re ri ro rs rt ry sa sc se sh si so sp ss st su ta te th ti to tr ty ue ui ul un ur us ut
ve vi wa wh""".split()
#: Names, paths and file names are made of words: this share of their pairs of letters is listed above.  Of the
#: pairs of a random string, a fifth are.
WORDLIKE = 0.65
#: Random strings have letters all along, unlike dates and numbers with a few.
LEAST_LETTERS = 0.25
UUID = "(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
#: A random string of 20 or more characters has many different ones, and either digits or places where
#: small letters, capitals and digits meet.  A capital that starts a word is no such place.
LEAST_DISTINCT = 8
LEAST_DIGITS = 4
LEAST_CHANGES = 2
CHANGE = "(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"

SPAN = "array<struct<start: int, rank: int, kind: string, stop: int, value: string>>"


def _spans(rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches of one kind; starts and stops count code points.

    The text between matches and the matches themselves alternate, so their lengths add up to every
    match's place.
    """
    text = F.col("text")
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        stop = start + F.length(part["whole"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        stop.alias("stop"), part["value"].alias("value"))
        kept = F.when(F.length(part["value"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(F.coalesce(stop, state["at"]).alias("at"), kept.cast(SPAN).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    found = F.aggregate(parts, start, add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def _word_pairs() -> str:
    """Pattern of a letter that a listed pair starts with; a capital after a small letter starts a new word."""
    after: dict[str, str] = {}
    for first, second in WORD_PAIRS:
        after[first] = after.get(first, "") + second
    return "|".join(f"{a}(?=[{b}])|{a.upper()}(?=[{b}{b.upper()}])" for a, b in after.items())


def _looks_random(value: Column) -> Column:
    """True for strings that are no words, names, paths, dates or UUIDs."""
    rest = F.regexp_replace(value, UUID, "")
    letters = F.split(rest, "")
    mixed = ((F.length(F.regexp_replace(rest, "[^0-9]", "")) >= LEAST_DIGITS)
             | (F.regexp_count(rest, F.lit(CHANGE)) >= LEAST_CHANGES))
    pairs = F.regexp_count(rest, F.lit("[a-z](?=[a-z])|[A-Z](?=[A-Za-z])"))
    return (mixed & (F.length(rest) >= KINDS[-1][3]) & (F.size(F.array_distinct(letters)) >= LEAST_DISTINCT)
            & (F.regexp_count(rest, F.lit("[A-Za-z]")) >= LEAST_LETTERS * F.length(rest))
            & (F.regexp_count(rest, F.lit(_word_pairs())) < WORDLIKE * F.greatest(pairs, F.lit(1))))


def _candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """One row per candidate span (and one without a span for a text that has none)."""
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.col(repository).alias("repository"), F.col(owner).alias("owner"))
    spans = rows.select("doc_id", "repository", "owner", F.monotonically_increasing_id().alias("row"),
                        F.xxhash64("text").alias("text_hash"),
                        *[_spans(n, *kind).alias(kind[0]) for n, kind in enumerate(KINDS)])
    base = F.concat(*BASE_KINDS)
    # A random string inside a span found by pattern adds nothing.
    added = F.filter("owned", lambda x: _looks_random(x["value"]) & ~F.exists(
        F.col("base"), lambda y: (x["start"] < y["stop"]) & (y["start"] < x["stop"])))
    return (spans.withColumn("base", base)
            .select("row", "doc_id", "text_hash", "repository", "owner",
                    F.explode_outer(F.concat("base", added)).alias("span"))
            .select("row", "doc_id", "text_hash", "repository", "owner", "span.start", "span.rank", "span.kind",
                    "span.stop", F.xxhash64("span.value").alias("secret")))


def find_secrets(docs: DataFrame, repository: str = "source", owner: str = "source",
                 max_owners: int = MAX_OWNERS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, text_hash, spans``.

    ``spans`` is an array of ``start, rank, kind, stop, repositories, owners, live`` in order of start
    and kind.  ``repositories`` and ``owners`` count who holds the same credential anywhere in the
    corpus; ``live`` is true for at most ``max_owners`` owners.  A row whose owner is missing counts as
    one unknown owner.  Missing and empty texts have no spans; repeated rows each get a row.

    Copies of one credential are first reduced to distinct (credential, repository, owner) rows, so a
    string that a third of the corpus repeats is counted from a handful of rows.
    """
    checkpoint_dir(docs.sparkSession)
    found = _candidates(docs, repository, owner).checkpoint()
    holders = (found.filter("kind is not null").groupBy("secret", "repository", "owner").agg(F.lit(1).alias("one"))
               .groupBy("secret").agg(
                   F.count_distinct(F.struct("repository")).alias("repositories"),
                   F.count_distinct(F.struct("owner")).alias("owners")))
    span = F.struct("start", "rank", "kind", "stop", "repositories", "owners",
                    (F.col("owners") <= max_owners).alias("live"))
    is_span = F.col("kind").isin(*BASE_KINDS) | (F.col("owners") <= max_owners)
    # Rows without a span carry a secret of their own, so that they spread over the join.
    keyed = found.withColumn("secret", F.when(F.col("kind").isNull(), F.xxhash64("row")).otherwise(F.col("secret")))
    return (keyed.join(holders, "secret", "left")
            .groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("text_hash").alias("text_hash"),
                                F.array_sort(F.collect_list(F.when(is_span, span))).alias("spans"))
            .drop("row"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials of every document: counts by kind, all spans, and how many look live."""
    found = find_secrets(table(spark, tables_dir, "documents"))
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))

    def count(keep) -> Column:
        return F.size(F.filter(spans, keep)).cast("bigint")

    def of_kind(kind: str) -> Column:
        return count(lambda s: s["kind"] == kind).alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(of_kind, BASE_KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"), count(lambda s: ~s["live"]).alias("n_copied"))


def mask_secrets(docs: DataFrame, repository: str = "source", owner: str = "source") -> DataFrame:
    """``docs`` with each credential replaced by ``<credential>``, or ``<example>`` if widely copied.

    Overlapping spans become one mask.  All columns and rows stay.
    """
    spans = (find_secrets(docs, repository, owner).filter(F.size("spans") > 0)
             .groupBy("doc_id", "text_hash").agg(F.first("spans").alias("_spans")))
    text = F.col("text")

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        mask = F.when(span["live"], "<credential>").otherwise("<example>")
        more = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), mask)
        return F.struct(F.greatest(span["stop"], state["at"]).alias("at"),
                        F.when(fresh, more).otherwise(state["out"]).alias("out"))

    masked = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                         lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    same = docs["doc_id"].eqNullSafe(spans["doc_id"]) & (F.xxhash64(docs["text"]) == spans["text_hash"])
    joined = docs.join(spans, same, "left").drop(spans["doc_id"], spans["text_hash"])
    return (joined.withColumn("text", F.when(F.col("_spans").isNull(), text).otherwise(masked))
            .select(*docs.columns))
