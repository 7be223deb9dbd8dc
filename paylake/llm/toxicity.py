"""Score documents for toxicity: boosted trees over dense features of insults and shouting.

The lexicon starts from common insults and learns word stems from the labelled sample: a stem that
many more toxic documents hold than others.  Trees never see the words, only how dense lexicon words
are, how near they stand to "you", how much is in capitals or punctuation and how many words are
disguised (``st*pid``, ``1diot``); isotonic regression on rows that the trees have not seen turns
their output into probabilities.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.boosting import BoostedTrees, Isotonic
from paylake.llm.corpus import labelled_sample, map_batches, remainder, small_parts, table, text_rows

#: Common insults in English.
INSULTS = ("clown disgusting dumb fool garbage idiot imbecile jerk loser moron pathetic scum stupid trash ugly "
           "vermin worthless").split()
#: "You" and "your" in English, French, German and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself tu toi te ton ta tes vous votre vos du dich dir dein deine deiner ihr euch euer "
    "tú ti tus usted ustedes vosotros".split())
#: Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!|", "oieastasil")
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»„“”‘’…"
INNER_MARKS = str.maketrans("", "", MARKS)

STEM_LENGTHS = range(3, 11)
#: A stem is learnt from at least this many toxic documents, and when the logarithm of its odds is this high.
LEAST_DOCS = 3
LEAST_ODDS = 2.0
#: Share of the toxic documents, and odds, that make a stem a common one.
COMMON = 0.02
COMMON_ODDS = 4.0
#: Words around a lexicon word in which a "you" counts as near.
NEAR = 5
#: The model is fitted on at most this many labelled documents.
MAX_LABELLED = 20_000
THRESHOLD = 0.7
FOLDS, HELD_OUT = 3, 1
REMEMBERED = 300_000


def stems(word: str) -> list[str]:
    """Beginnings of a word, and the word itself marked by a closing space."""
    return [word[:n] for n in STEM_LENGTHS if n <= len(word)] + [word + " "]


def plain(token: str) -> str:
    """A word without the marks around it, in lower case."""
    return token.strip(MARKS).lower()


class Lexicon(dict):
    """Looks up words: 0 for other words, 1 for rare and 2 for common toxic stems, 3 for disguised
    insults, 4 for "you", 5 for other words with digits or marks inside."""

    def __init__(self, weights: dict[str, int]):
        super().__init__()
        self.weights = weights

    def __missing__(self, token: str) -> int:
        word = plain(token)
        found = max((self.weights.get(s, 0) for s in stems(word)), default=0)
        if not found and word in SECOND_PERSON:
            found = 4
        if not found and not word.isalpha() and any(map(str.isalpha, word)):
            bare = [word.translate(DISGUISES).translate(INNER_MARKS), word.translate(INNER_MARKS)]
            found = 3 if any(self.weights.get(b + " ") == 2 or b in INSULTS for b in bare) or _hidden(word) else 5
        self[token] = found
        return found

    def read(self, tokens: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), dtype=np.int8, count=len(tokens))


def _hidden(word: str) -> bool:
    """One mark in place of one letter of an insult, as in ``st*pid``."""
    return any(len(word) == len(insult) and sum(a != b for a, b in zip(word, insult)) == 1
               and all(a == b or not a.isalnum() for a, b in zip(word, insult)) for insult in INSULTS)


def count_stems(sample: DataFrame) -> list[tuple[str, int, int, int, int]]:
    """``stem, toxic, other`` document counts in either half of the sample, for stems worth a look.

    Tasks count their own documents first; what reaches the driver is bounded by the sample.
    """
    def count(batches):
        seen = Counter()
        for part in (part for batch in batches for part in small_parts(batch)):
            for text, target, half in zip(*(c.to_pylist() for c in part.columns)):
                words = set(map(plain, text.split()))
                seen.update((s, half * 2 + 1 - target) for s in set(chain.from_iterable(map(stems, words))))
        table_ = pa.table({"stem": pa.array([s for s, _ in seen], pa.string()),
                           "what": pa.array([w for _, w in seen], pa.int32()),
                           "docs": pa.array(list(seen.values()), pa.int64())})
        yield from table_.to_batches()

    counted = sample.select("text", "target", "half").mapInArrow(count, "stem string, what int, docs bigint")
    sums = [F.coalesce(F.sum(F.when(F.col("what") == w, F.col("docs"))), F.lit(0)).alias(f"n{w}") for w in range(4)]
    found = counted.groupBy("stem").agg(*sums).filter(
        (F.col("n0") + F.col("n2") >= LEAST_DOCS) & (F.col("n0") + F.col("n2") > F.col("n1") + F.col("n3")))
    return [tuple(r) for r in found.collect()]


def learn_lexicon(counts: list[tuple[str, int, int]], toxic: int, other: int) -> dict[str, int]:
    """Weights of stems from the documents that hold them, beside the known insults."""
    weights = {}
    for stem, bad, good in counts:
        odds = log((bad + 0.5) / (toxic + 1)) - log((good + 0.5) / (other + 1))
        if bad >= LEAST_DOCS and odds >= LEAST_ODDS:
            common = bad >= max(LEAST_DOCS + 2, COMMON * toxic) and odds >= COMMON_ODDS
            weights[stem] = 2 if common else 1
    return weights | {insult + " ": 2 for insult in INSULTS}


def features(texts: list[str], lexicon: Lexicon) -> np.ndarray:
    """One row of dense features per text; all zero for a text without words."""
    if len(lexicon) > REMEMBERED:
        lexicon.clear()
    out = np.zeros((len(texts), 14))
    for row, text in zip(out, texts):
        tokens = text.split()
        n = len(tokens)
        if not n:
            continue
        kinds = lexicon.read(tokens)
        common, rare, hidden = (np.flatnonzero(kinds == k) for k in (2, 1, 3))
        insults = np.flatnonzero((kinds == 2) | (kinds == 3))
        you = np.flatnonzero(kinds == 4)
        near = 0
        if len(you) and len(insults):
            after = np.searchsorted(you, insults)
            gap = np.minimum(np.abs(you[np.minimum(after, len(you) - 1)] - insults),
                             np.abs(you[np.maximum(after - 1, 0)] - insults))
            near = (gap <= NEAR).sum()
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        capitals = ((codes >= 65) & (codes <= 90)).mean()
        marks = ((codes > 32) & (codes < 48) | (codes > 57) & (codes < 65)).mean()
        row[:] = (len(common) / n, len(rare) / n, len(hidden) / n, len(insults), len(rare), len(insults) / n,
                  (len(insults) + len(rare)) / n, near / n, near, len(you) / n, capitals, marks,
                  (codes == 33).mean(), (kinds == 5).mean())
    return out


class ToxicityModel:
    """Trees on dense features, calibrated on halves that the trees have not seen."""

    def fit(self, sample: DataFrame) -> ToxicityModel:
        """``sample`` has the columns ``text`` and ``target``.

        Each half's features come from the lexicon learnt on the other half, so words that happen to
        occur only in the toxic texts of the sample gain no false trust.
        """
        halved = sample.select("text", "target", (F.pmod(F.xxhash64("text"), F.lit(2))).cast("int").alias("half"))
        counts = count_stems(halved)
        sizes = {(r["half"], r["target"]): r["count"] for r in halved.groupBy("half", "target").count().collect()}
        toxic, other = ([sizes.get((half, target), 0) for half in (0, 1)] for target in (1, 0))
        learnt = [learn_lexicon([(c[0], c[1 + 2 * h], c[2 + 2 * h]) for c in counts], toxic[h], other[h]) for h in (0, 1)]

        def make():
            lexicons = [Lexicon(learnt[1]), Lexicon(learnt[0])]

            def handle(batch: pa.RecordBatch) -> pa.RecordBatch:
                texts, target, half = (c.to_pylist() for c in batch.columns)
                rows = [features([t], lexicons[h])[0] for t, h in zip(texts, half)]
                return pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(rows, pa.list_(pa.float64()))],
                                                  names=["target", "half", "x"])
            return handle

        rows = map_batches(halved, make, "target int, half int, x array<double>").collect()
        x = np.array([r.x for r in rows]).reshape(len(rows), 14)
        y, half = (np.array([r[k] for r in rows], dtype=float) for k in ("target", "half"))
        unseen = np.zeros(len(y))
        for h in (0, 1):
            unseen[half == h] = BoostedTrees().fit(x[half != h], y[half != h]).predict(x[half == h])
        self.calibration = Isotonic().fit(unseen, y)
        self.trees = BoostedTrees().fit(x, y)
        self.weights = learn_lexicon([(c[0], c[1] + c[3], c[2] + c[4]) for c in counts], sum(toxic), sum(other))
        return self

    def scorer(self):
        lexicon = Lexicon(self.weights)
        return lambda texts: self.calibration.predict(self.trees.predict(features(texts, lexicon)))


def score_toxicity(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: how likely its text is toxic, 0 to 1.

    ``sample`` has the labelled texts (``text, target``).  Missing and empty texts are scored as texts
    without words; repeated rows each get a row.  Without labels the known insults still count, but
    every text gets the same score.
    """
    model = ToxicityModel().fit(sample)

    def make():
        score = model.scorer()

        def handle(batch: pa.RecordBatch) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(batch.column(1).to_pylist()), pa.float64())],
                                              names=["doc_id", "score"])
        return handle
    return map_batches(text_rows(docs, F.col("doc_id").cast("bigint").alias("doc_id")), make,
                       "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document of the corpus; a third of the ids, by their crc32, is held out:
    their labels are never learnt from."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    sample = labelled_sample(docs, labels, "toxic", remainder("doc_id", FOLDS) != HELD_OUT, MAX_LABELLED)
    return score_toxicity(docs, sample).select(
        "doc_id", (remainder("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
