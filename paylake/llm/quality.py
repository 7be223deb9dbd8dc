"""Score documents for quality: random-indexing word vectors and a small neural network.

Random indexing (Sahlgren, "An Introduction to Random Indexing", 2005) gives every word, whatever the
size of the vocabulary, a sparse vector of random signs that follows from the word itself.  What a word
is like shows in the words beside it: the vector of a common word is the sum of its neighbours' sparse
vectors over the whole corpus.  A rare word takes those of its neighbours where it stands, which is the
same sum if it stands nowhere else, so no table of rare words has to reach the texts.

A document is the mean of its words' vectors beside the mean vector of their forms (case, digits and marks
of the whole word, and whether it repeats the word before it).  A two-layer network turns it into a
probability whose temperature is fitted on rows that the network has not seen.
"""

from __future__ import annotations

from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.corpus import labelled_sample, map_batches, remainder, small_parts, table, text_rows

FORMS = 512
DIMS = 64
SIGNS = 8  # random signs in a sparse vector: one for each byte of a word's hash
#: A word is common if it occurs at least once in so many characters of the corpus.  An occurrence takes
#: two characters or more, so at most half as many words are common, however large the corpus is.
COMMON_EVERY = 500_000
HIDDEN = 32
#: The network is fitted on at most this many labelled documents.
MAX_LABELLED = 20_000
#: Scores of at least this much count as good.
THRESHOLD = 0.3
FOLDS = 5
#: Words, and rows of vectors, that are worked on at a time.
CHUNK = 1 << 16


@cache
def characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every code point: whether it is white space, its lower case if it is a letter (else 0), and its shape."""
    every = np.arange(0x110000, dtype=np.uint32)
    as_text = every.view("U1")
    letter = np.char.isalpha(as_text)
    lower = np.where(letter, np.char.lower(as_text).view(np.uint32), 0)
    shape = np.where(letter, np.where(np.char.isupper(as_text), ord("X"), ord("x")),
                     np.where(np.char.isdigit(as_text), ord("9"), every))
    return np.char.isspace(as_text), lower.astype(np.uint32), shape.astype(np.uint32)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all their bits."""
    numbers = (numbers + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ (numbers >> np.uint64(32))


def _hashed(codes: np.ndarray, word: np.ndarray, words: int) -> np.ndarray:
    """A 64-bit hash of each word's characters, where ``word`` says whose each is; 0 for words without any."""
    out = np.zeros(words, dtype=np.uint64)
    if len(codes):
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        lengths = np.diff(np.append(first, len(word)))
        place = np.arange(len(word)) - np.repeat(first, lengths)
        factors = np.cumprod(np.full(lengths.max(), 0x5851F42D4C957F2D, dtype=np.uint64))
        out[word[first]] = _mixed(np.add.reduceat(_mixed(codes.astype(np.uint64)) * factors[place], first))
    return out


def read_words(texts: list[str], with_forms: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word's letters, one after the other, which text each word stands in, and its form.

    The upper half of the forms is for words that repeat the word before them.
    """
    space, lower, shape = characters()
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), dtype=np.uint32)
    edges = np.flatnonzero(np.diff(space[codes], prepend=True))
    starts, stops = edges[::2], edges[1::2]
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    hashes, forms = np.zeros(len(starts), dtype=np.uint64), np.zeros(len(starts), dtype=np.int64)
    for k in range(0, len(starts), CHUNK):
        part = slice(k, k + CHUNK)
        count = len(starts[part])
        here = codes[starts[k]:stops[part][-1]]
        inside = ~space[here]
        word = (np.cumsum(np.diff(inside, prepend=False) & inside) - 1)[inside]
        here = here[inside]
        letters = lower[here]
        hashes[part] = _hashed(letters[letters > 0], word[letters > 0], count)
        if with_forms:
            shapes = shape[here]
            new = np.append(True, (shapes[1:] != shapes[:-1]) | (word[1:] != word[:-1]))
            forms[part] = _hashed(shapes[new], word[new], count) % np.uint64(FORMS // 2)
    if with_forms and len(hashes):
        forms[1:] += (hashes[1:] == hashes[:-1]) * (text[1:] == text[:-1]) * (FORMS // 2)
    return hashes, text, forms


def form_vectors() -> np.ndarray:
    """The fixed random vector of every form."""
    return np.random.default_rng(7).choice([-1, 1], (FORMS, DIMS)).astype(np.float32) / np.float32(DIMS ** 0.5)


def find_common(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The row of each word among the sorted ``common`` ones; the row after the last for rare words."""
    if not len(common):
        return np.zeros(len(hashes), dtype=np.int64)
    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
    return np.where(common[at] == hashes, at, len(common))


def add_sparse(out: np.ndarray, rows: np.ndarray, hashes: np.ndarray) -> None:
    """Add each word's sparse vector to its row of ``out``: every byte of a hash holds a place and a sign."""
    for start in range(0, len(rows), CHUNK):
        bits = hashes[start:start + CHUNK, None].view(np.uint8)
        np.add.at(out.reshape(-1), (rows[start:start + CHUNK, None] * DIMS + bits % DIMS).ravel(),
                  np.where(bits < 128, np.float32(1), np.float32(-1)).ravel())


def add_vectors(out: np.ndarray, text: np.ndarray, vectors: np.ndarray, rows: np.ndarray) -> None:
    """Add the vector of each word's row to its text's row of ``out``."""
    for start in range(0, len(rows), CHUNK):
        part = text[start:start + CHUNK]
        found = vectors[rows[start:start + CHUNK]]
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
        for first, stop in zip(edges, edges[1:]):
            out[part[first]] += found[first:stop].sum(axis=0)


def common_words(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the common words, from all documents."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, n = np.unique(read_words(batch.column(0).to_pylist())[0], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    texts = text_rows(docs)
    total = texts.agg(F.sum(F.length("text").cast("bigint"))).first()[0] or 0
    words = (map_batches(texts, lambda: count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
             .filter(F.col("n") * COMMON_EVERY >= total))
    return np.sort(np.array([r.word for r in words.select("word").collect()], dtype=np.int64).view(np.uint64))


def word_vectors(docs: DataFrame, common: np.ndarray) -> np.ndarray:
    """The vector of every common word, from all documents, and a last row of zeros for rare ones.

    Each task adds up its own texts; the sums of all tasks meet by word.  What all words have beside them
    alike is taken out, as it tells nothing of any.
    """
    columns = [f"v{k}" for k in range(DIMS)]

    def sums(batches):
        beside = np.zeros((len(common), DIMS), dtype=np.float32)
        for part in (part for batch in batches for part in small_parts(batch)):
            hashes, text, _ = read_words(part.column(0).to_pylist())
            rows = find_common(hashes, common)
            near = text[1:] == text[:-1]
            for word, other in ((rows[:-1], hashes[1:]), (rows[1:], hashes[:-1])):
                used = near & (word < len(common))
                add_sparse(beside, word[used], other[used])
        used = np.flatnonzero(np.abs(beside).sum(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), *[pa.array(beside[used, k].astype(np.float64)) for k in range(DIMS)]],
            names=["word", *columns])

    parts = text_rows(docs).mapInArrow(sums, "word int, " + ", ".join(f"{c} double" for c in columns))
    out = np.zeros((len(common) + 1, DIMS), dtype=np.float32)
    for row in parts.groupBy("word").agg(*[F.sum(c).alias(c) for c in columns]).collect():
        out[row[0]] = row[1:]
    shared = out.sum(axis=0, dtype=np.float64)
    shared /= np.linalg.norm(shared) or 1
    out -= np.outer(out @ shared, shared).astype(np.float32)
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, length, out=np.zeros_like(out), where=length > 0)


def pool(texts: list[str], common: np.ndarray, vectors: np.ndarray, forms: np.ndarray) -> np.ndarray:
    """Means over each text's words: form, neighbourhood and own sparse vector; and the logarithm of their count."""
    hashes, text, seen = read_words(texts, with_forms=True)
    rows = find_common(hashes, common)
    form = np.bincount(text * FORMS + seen, minlength=len(texts) * FORMS).reshape(-1, FORMS).astype(np.float32) @ forms
    beside, sparse, own = np.zeros((3, len(texts), DIMS), dtype=np.float32)
    add_vectors(beside, text, vectors, rows)
    add_sparse(own, text, hashes)
    near = text[1:] == text[:-1]
    for word, other in ((rows[:-1], hashes[1:]), (rows[1:], hashes[:-1])):
        rare = near & (word == len(common))
        add_sparse(sparse, text[1:][rare], other[rare])
    counts = np.bincount(text, minlength=len(texts))[:, None]
    means = np.hstack([form, beside + sparse / (2 * SIGNS) ** 0.5, own / SIGNS ** 0.5]) / np.maximum(counts, 1)
    return np.hstack([means, np.log1p(counts) / 10]).astype(np.float32)


class Network:
    """Two dense layers with a calibrated temperature."""

    def __init__(self, inputs: int):
        rng = np.random.default_rng(11)
        self.shift, self.scale = np.zeros(inputs), np.ones(inputs)
        self.weights = [rng.normal(0, inputs ** -0.5, (inputs, HIDDEN)), np.zeros(HIDDEN),
                        rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        self.temperature = 1.0

    def _layers(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.weights
        hidden = np.maximum(x @ w1 + b1, 0)
        return hidden, hidden @ w2 + b2[0]

    def predict(self, x: np.ndarray) -> np.ndarray:
        logits = self._layers((x - self.shift) / self.scale)[1] / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 2800, batch: int = 128, rate: float = 0.005,
            decay: float = 1e-4) -> Network:
        """Adam on nine tenths of the rows, as many steps for few as for many; the rest calibrate the temperature."""
        if not len(y) or y.min() == y.max():  # nothing to tell apart: always the one label seen
            self.weights[2][:], self.weights[3][:] = 0, 4 * (2 * y.mean() - 1) if len(y) else 0
            return self
        self.shift, self.scale = x.mean(axis=0), x.std(axis=0) + 0.01
        x = (x - self.shift) / self.scale
        rng = np.random.default_rng(5)
        order = rng.permutation(len(y))
        rest, order = order[:len(y) // 10], order[len(y) // 10:]
        first, second = [[np.zeros_like(w) for w in self.weights] for _ in repeat(None, 2)]
        batches = iter(())
        for step in range(1, steps + 1):
            rows = next(batches, None)
            if rows is None:
                rng.shuffle(order)
                batches = iter(np.array_split(order, max(1, len(order) // batch)))
                rows = next(batches)
            hidden, logits = self._layers(x[rows])
            error = (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - y[rows]) / len(rows)
            back = np.outer(error, self.weights[2]) * (hidden > 0)
            slopes = [x[rows].T @ back, back.sum(axis=0), hidden.T @ error, np.array([error.sum()])]
            for w, g, m, v in zip(self.weights, slopes, first, second):
                g = g + decay * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        if len(rest):
            self.temperature = self._fit_temperature(self._layers(x[rest])[1], y[rest])
        return self

    @staticmethod
    def _fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
        """The temperature of the least log loss; the search range keeps it sane on few rows."""
        tried = np.geomspace(0.5, 5, 40)
        sign = np.where(y > 0, 1, -1)
        return float(min(tried, key=lambda t: np.logaddexp(0, -sign * logits / t).mean()))


def score_quality(docs: DataFrame, corpus: DataFrame, sample: DataFrame) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: how likely its text is a good one, 0 to 1.

    Word vectors come from all of ``corpus``; ``sample`` has the labelled texts (``text, target``) to
    fit the network on.  Missing and empty texts are scored as texts without words; repeated rows
    each get a row.  With labels of one kind only, every score says that kind; without labels it
    is one half.
    """
    common = common_words(corpus)
    vectors, forms = word_vectors(corpus, common), form_vectors()

    def pooled(make_out, names):
        def handle(batch: pa.RecordBatch) -> pa.RecordBatch:
            out = make_out(pool(batch.column(1).to_pylist(), common, vectors, forms))
            return pa.RecordBatch.from_arrays([batch.column(0), out], names=names)
        return lambda: handle

    features = map_batches(sample.select("target", "text"),
                           pooled(lambda x: pa.array(list(x), pa.list_(pa.float32())), ["target", "x"]),
                           "target int, x array<float>").collect()
    x = np.array([r.x for r in features], dtype=np.float64).reshape(len(features), 3 * DIMS + 1)
    network = Network(x.shape[1]).fit(x, np.array([r.target for r in features], dtype=np.float64))
    rows = text_rows(docs, F.col("doc_id").cast("bigint").alias("doc_id"))
    return map_batches(rows, pooled(lambda x: pa.array(network.predict(x)), ["doc_id", "score"]),
                       "doc_id bigint, score double")


def training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, target`` of the labelled documents to learn from, those held out excepted."""
    return labelled_sample(docs, labels, "quality", remainder("doc_id", FOLDS) != 0, MAX_LABELLED)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    A fifth of the ids, by their crc32, is held out: their labels are never learnt from.
    """
    scored = score_quality(docs, docs, training_texts(docs, labels))
    return scored.select("doc_id", (remainder("doc_id", FOLDS) == 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document of the corpus."""
    return quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
