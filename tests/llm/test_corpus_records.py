"""Manifest, token counts and hard negatives, compared with plain-Python versions on made-up rows."""

from __future__ import annotations

import random
from hashlib import sha256
from uuid import uuid4

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylake.llm import hard_negatives, manifest, token_counts

# ------------------------------------------------------------------ manifest


def _digest(text):
    return sha256(text.encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _plain_tree(leaves):
    """Root of a tree and, for each leaf, the siblings on every level."""
    proofs, groups, nodes = [[] for _ in leaves], [[k] for k in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        for start in range(0, len(nodes), 16):
            for at in range(start, min(start + 16, len(nodes))):
                for leaf in groups[at]:
                    proofs[leaf].append((nodes[start:at], nodes[at + 1:start + 16]))
        groups = [sum(groups[k:k + 16], []) for k in range(0, len(groups), 16)]
        nodes = [_digest("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], proofs


def _manifest_rows():
    rows = [(k, "busy", "en", k, f"Text {k}") for k in range(4400)]
    rows += [(k, f"s{k % 20}", None, None, "Más" * (k % 3)) for k in range(5000, 5100)]
    rows += [(7000 + k, None, "en", 1, None) for k in range(17)]
    return rows + [(None, "alone", None, None, None), (9000, "Ünder", "", 0, ""), (8000, "twice", "en", 3, "Same"), (8000, "twice", "en", 3, "Same")]


def test_manifest_equals_a_tree_built_in_memory(spark):
    rows = _manifest_rows()
    random.Random(3).shuffle(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, source string, lang string, n_chars int, text string, root string")
    got = manifest.document_proofs(docs.repartition(7), F.when(F.col("doc_id") == 70, "text 70").otherwise(F.col("text"))).collect()
    trees = {}
    for row in rows:
        leaf = _digest("".join(map(_field, row)))
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf))
    sources = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = {s: _plain_tree([leaf for *_, leaf in sorted(trees[s])]) for s in sources}
    root, above = _plain_tree([subtrees[s][0] for s in sources])
    expected = []
    for source, upper in zip(sources, above):
        subroot, proofs = subtrees[source]
        for (known, doc_id, leaf), proof in zip(sorted(trees[source]), proofs):
            expected.append((doc_id if known else None, leaf, subroot, root,
                             tuple(("".join(left), "".join(right)) for left, right in proof + upper)))
    found = [(r.doc_id, r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.proof)) for r in got]
    assert sorted(found, key=str) == sorted(expected, key=str)
    changed = [r for r in got if r.presented != r.leaf]
    assert [r.doc_id for r in changed] == [70]
    assert changed[0].presented == _digest("".join(map(_field, (70, "busy", "en", 70, "text 70"))))


def test_only_the_right_row_leads_to_the_root(spark):
    docs = spark.createDataFrame([(k, "s", "en", 1, f"Text {k}") for k in range(40)], "doc_id int, source string, lang string, n_chars int, text string")
    changed = F.when(F.col("doc_id") < 5, F.upper("text")).otherwise(F.col("text"))
    rows = (manifest.document_proofs(docs, changed)
            .select("doc_id", (manifest.folded_root(F.col("presented"), F.col("proof")) == F.col("root")).alias("ok")).collect())
    assert {r.doc_id for r in rows if not r.ok} == set(range(5)) and len(rows) == 40
    single = manifest.document_proofs(docs.limit(1), F.col("text")).first()
    assert single.leaf == single.subroot == single.root and single.proof == []
    assert manifest.document_proofs(docs.limit(0), F.col("text")).count() == 0


# ------------------------------------------------------------------ token counts

def test_token_counts_equal_the_library_and_are_reused(spark, scratch, monkeypatch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(token_counts.default_tokenizer())
    texts = ["", "Hello, world", "a<|endoftext|>b", "á世 \U0001F600", " \n\t ", "x" * 70_000, "word " * 30_000]
    rows = [(k, t) for k, t in enumerate(texts)] + [(50, None), (None, "Hello, world"), (1, "Hello, world")] + [(k, "hot") for k in range(100, 3000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, n_tokens string").repartition(5)
    cache = f"{scratch}/counts-{uuid4().hex}"
    expected = sorted(((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows), key=str)

    def counted(rows):
        found = token_counts.count_tokens(rows, cache, token_counts.default_tokenizer()).collect()
        return sorted(map(tuple, found), key=str)

    assert counted(docs) == expected
    stored = spark.read.parquet(cache)
    assert stored.count() == len(texts) + 1 and stored.select("content").distinct().count() == stored.count()
    monkeypatch.setattr(token_counts, "_encoded", lambda missing, *_: pytest.fail("counts are stored already"))
    assert counted(docs) == expected
    assert counted(docs.limit(0)) == []


def test_another_tokenizer_has_counts_of_its_own(spark, scratch):
    import os

    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, "Some words"), (2, "SOME words")], "doc_id bigint, text string")
    cache = f"{scratch}/counts-{uuid4().hex}"
    token_counts.count_tokens(docs, cache, token_counts.default_tokenizer()).collect()
    got = token_counts.count_tokens(docs, cache, model).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == [len(SentencePieceProcessor(model_file=model).encode(t)) for t in ("Some words", "SOME words")]
    assert len(os.listdir(cache)) == 2
    lower = token_counts.count_tokens(docs, cache, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), F.lower)
    assert lower.select("n_tokens").distinct().count() == 1
    assert spark.read.parquet(cache).count() == 5


@pytest.mark.parametrize("name,apart", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_counts_by_word_equal_those_of_whole_texts(name, apart):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as file:
        model = file.read()
    # Made-up texts of words, marks and every kind of space in any order.
    parts = [" ", " ", " ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", "\u2003", "\u200b", "\u2028", "\u3000", "a", "The", "é", "e\u0301", "世界", "'s", "'",
             "12", "½", "!?", "<|endoftext|>", "<|endof", "\U0001F600", "x" * 70, "\x00"]
    pick = random.Random(5)
    texts = ["", *("".join(pick.choices(parts, k=pick.randrange(1, 30))) for _ in range(5000))]
    library = Tokenizer.from_file(path)
    assert token_counts.words_stand_apart(model) == apart
    assert token_counts.counter(".json", model)(texts) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_a_word_is_encoded_once(monkeypatch):
    encoded = []
    count = token_counts.word_by_word(lambda words: encoded.extend(words) or [len(w) for w in words])
    assert count(["to be or not to be", "", "  to be"]) == [18, 0, 7]
    assert count(["or not to be"]) == [12]
    assert sorted(encoded) == sorted(["", " be", " not", " or", " to", "  to", "or", "to"])
    monkeypatch.setattr(token_counts, "REMEMBERED", 0)
    assert count(["not to be", "y" * 100]) == [9, 100]


# ------------------------------------------------------------------ hard negatives

@pytest.mark.parametrize("dims,largest", [(1, 3), (64, 300), (64, 1 << 20), (384, 5000), (3, 1 << 30)])
def test_residue_products_are_exact(dims, largest):
    rng = np.random.default_rng(dims)
    left, right = (rng.integers(-largest, largest + 1, size=(n, dims)) for n in (7, 50))
    right[0], right[1] = left[0], -left[0]
    bound = dims * largest * largest
    got = hard_negatives.ResidueProduct(right, bound).of(left)
    assert (got.astype(object) == left.astype(object) @ right.astype(object).T).all()


def _plain_negatives(rows):
    found = []
    vectors = {i: ([int(np.floor(256 * float(x))) for x in v], label) for i, v, label in rows}
    for anchor in (i for i in vectors if i % 100 == 0):
        own, label = vectors[anchor]
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i, at) for i, (v, at) in vectors.items() if i != anchor and len(v) == len(own))
        for positive_score, positive, _ in [s for s in scores if s[2] == label][:5]:
            inside = [(s, i) for s, i, at in scores if at != label and 80 * -positive_score <= 100 * -s <= 100 * -positive_score]
            found += [(anchor, positive, rank, i, -positive_score, -s) for rank, (s, i) in enumerate(inside[:5], 1)]
    return sorted(found)


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 300)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 4)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    points = (centres[rng.integers(0, 6, 1200)] + 0.3 * rng.normal(size=(1200, 8))).astype(np.float32)
    points[300:700] = points[300]  # a large group of copies
    labels = rng.integers(0, 3, 1200)
    rows = [(k, p.tolist(), int(label)) for k, (p, label) in enumerate(zip(points, labels))]
    rows += [(2000, [1.0, 2.0], 1), (2001, [1.0, 2.5], 1), (2002, [1.0, 2.2], 2)]
    odd = [(3000, None, 1), (3100, [1.0] * 8, None), (3200, [None] + [1.0] * 7, 1), (3300, [float("nan")] * 8, 1), (None, [1.0] * 8, 1),
           (3400, [float("inf")] * 8, 1), (3500, [1e30] * 8, 1), (3600, [], 1), rows[100], rows[5]]
    df = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id bigint, embedding array<float>, label int, rank int")
    got = hard_negatives.hard_negatives(df, F.col("label"), F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, got.collect())) == _plain_negatives(rows)
    assert hard_negatives.hard_negatives(df.limit(0), F.col("label"), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(df, F.col("label"), F.lit(False)).count() == 0
