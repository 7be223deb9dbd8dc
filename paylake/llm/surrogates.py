"""Replace personal data with surrogates of the same kind, format, script and gender.

Emails, phone, card and bank account numbers, social security numbers, IP addresses and full names are
found by pattern.  Each character of a value is moved within its own alphabet (digits, Latin or Cyrillic vowels
and consonants, by case), as far as a keyed hash of the characters before it says.  Two different
values of one format first differ at some character, and there they are moved equally far, so their
surrogates differ too; the same value always gets the same surrogate, in capitals if it is in capitals.  Distinctness and coreference
therefore hold for the whole corpus without a table of values, and no text is shuffled.  First names
are moved within the names of their gender and script.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.corpus import table

#: First names by gender and script.
FIRST_NAMES = [
    "Alice Anna Charlotte Claire Elena Emma Hannah Julia Laura Lucía Maria Olivia Sarah Sofia".split(),
    "Alexander Carlos Daniel David Felix James John José Louis Lukas Michael Paul Pierre Thomas".split(),
    "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "Алексей Андрей Дмитрий Иван Михаил Николай Сергей Юрий".split(),
]
#: Characters change places only within one of these.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
             "áàâäãåéèêëíìîïóòôöõúùûü", "ÁÀÂÄÃÅÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜ", "ñçß", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщъь",
             "АЕЁИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩЪЬ"]

KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "phone": r"\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?[ -]?[0-9]{3,4}[ -]?[0-9]{3,4}(?![0-9])",
    "national phone": r"(?<![0-9-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}-)[0-9]{3}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9A-Za-z])(?:(?:[0-9]{4}[ -]?){3}[0-9]{4}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})(?![0-9A-Za-z])",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4} ?(?:[0-9]{4} ?){2,6}[0-9]{1,4}(?![0-9A-Za-z])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])",
    "name": r"(?=[A-ZА-Я])(?<!\p{L})(?:" + "|".join(n for group in FIRST_NAMES for n in group) + r") \p{Lu}\p{Ll}+",
}
ANY = "|".join(f"(?:{pattern})" for pattern in KINDS.values())
#: A text without any of these holds no value; most texts end here, after one cheap pass.
HINT = "[0-9@]|" + KINDS["name"]
#: The session setting that holds the key.  Who knows the key can undo every surrogate.
KEY_SETTING = "paylake.surrogates.secret"


#: All alphabets in a row, and for each place where its alphabet starts and how long it is.
LETTERS = "".join(ALPHABETS)
STARTS = [LETTERS.index(a) for a in ALPHABETS for _ in a]
SIZES = [len(a) for a in ALPHABETS for _ in a]


def _far(key: str, before: Column, size: Column | int) -> Column:
    """How far to move what follows ``before``: 0 to ``size - 1``, and never 0 at the start of a value."""
    digest = F.conv(F.substring(F.sha2(F.concat(F.lit(key), F.lower(before)), 256), 1, 12), 16, 10).cast("bigint")
    return F.when(before == "", 1 + digest % (size - 1)).otherwise(digest % size)


def _moved(key: str, value: Column) -> Column:
    """``value`` with every letter and digit moved within its alphabet."""
    starts, sizes = F.array(*map(F.lit, STARTS)), F.array(*map(F.lit, SIZES))

    def move(char: Column, i: Column) -> Column:
        at = F.instr(F.lit(LETTERS), char)
        start, size = F.get(starts, at - 1), F.get(sizes, at - 1)
        to = start + (at - 1 - start + _far(key, F.substring(value, F.lit(1), i), size)) % size + 1
        return F.when(at > 0, F.substring(F.lit(LETTERS), to.cast("int"), F.lit(1))).otherwise(char)
    return F.array_join(F.transform(F.split(value, ""), move), "")


def _ip(key: str, value: Column) -> Column:
    """Each number moves within 0 to 255; one beyond that, which no address has, stays beyond."""
    parts = F.split(value, r"\.")

    def move(part: Column, i: Column) -> Column:
        number = part.cast("int")
        moved = (number + _far(key, F.array_join(F.slice(parts, F.lit(1), i), "."), 256)) % 256
        return F.when(number < 256, moved).otherwise(number).cast("string")
    return F.array_join(F.transform(parts, move), ".")


def _name(key: str, value: Column) -> Column:
    """Another first name of the same gender and script, and a surname of the same shape."""
    import hashlib

    pairs: list[Column] = []
    for group in FIRST_NAMES:
        ring = sorted(group, key=lambda n: hashlib.sha256((key + n).encode()).hexdigest())
        pairs += [F.lit(n) for pair in zip(ring, ring[1:] + ring[:1]) for n in pair]
    first = F.substring_index(value, " ", 1)
    return F.concat_ws(" ", F.create_map(*pairs)[first], _moved(key, F.substring_index(value, " ", -1)))


def personal_data(text: Column) -> Column:
    """All detected values of a text, in order."""
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))


def surrogate(value: Column, key: str) -> Column:
    """The surrogate of one detected value.

    An email keeps its last label, a phone or account number its country.
    """
    tail = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    country = F.regexp_extract(value, r"^(?:\+[0-9]{1,3}(?=[ (-])|[A-Z]{2}(?=[0-9]))", 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))
    return (F.when(value.contains("@"), F.concat(_moved(key, F.substring(value, F.lit(1), F.length(value) - F.length(tail))), tail))
            .when(value.rlike(r"^\p{L}+ "), _name(key, value))
            .when(value.rlike(r"^[0-9]+\.[0-9]"), _ip(key, value))
            .otherwise(F.concat(country, _moved(key, rest))))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and the detected values' count in ``n_replaced``.

    A missing text stays missing with a count of 0; rows and other columns stay as they are, but a column
    that is called ``n_replaced`` is replaced.
    """
    values = F.col("_values")
    new = F.concat(F.transform(values, lambda v: surrogate(v, key)), F.array(F.lit("")))
    parts = F.zip_with(F.split("text", ANY, -1), new, lambda gap, value: F.concat(gap, value))
    text = F.when(F.size(values) > 0, F.array_join(parts, "")).otherwise(F.col("text")).alias("text")
    kept = [c for c in docs.columns if c != "n_replaced"]
    return (docs.select(*kept, personal_data(F.col("text")).alias("_values"))
            .select(*[text if c == "text" else F.col(c) for c in kept],
                    F.size(values).cast("bigint").alias("n_replaced")))


def surrogate_collisions(docs: DataFrame, key: str) -> DataFrame:
    """Surrogates that stand for more than one value: ``surrogate, originals``.  Empty if all is well."""
    values = docs.select(F.explode(personal_data(F.col("text"))).alias("value")).distinct()
    return (values.groupBy(surrogate(F.col("value"), key).alias("surrogate")).agg(F.count("*").alias("originals"))
            .filter("originals > 1"))


def session_key(spark: SparkSession) -> str:
    """The key of the session's setting; if that is unset, a random one that holds for this session only."""
    key = spark.conf.get(KEY_SETTING, "")
    if not key:
        key = token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def surrogate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, once no two values share a surrogate."""
    docs = table(spark, tables_dir, "documents")
    key = session_key(spark)
    shared = surrogate_collisions(docs, key).limit(1).count()
    if shared:
        raise ValueError("two values share a surrogate: use another key")
    return replace_personal_data(docs, key).select("doc_id", "text", "n_replaced")
