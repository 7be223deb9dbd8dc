"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A BPE model merges, again and again, the best-scored pair of neighbouring symbols, the leftmost
among equals.  Here many stretches of text are merged at once: their symbols lie in one flat numpy
array; every round looks up the rank of each neighbouring pair, takes the best pair of each stretch,
merges all of these and compacts the array, until no pair is left.

A text is first cut wherever no piece of the vocabulary holds the two characters side by side.  No
merge can cross such a cut, so the stretches (mostly words) are independent, and each distinct one
is merged only once while its ids are remembered.
"""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.corpus import map_batches, table, text_rows

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Stretches whose ids are remembered by a task, and the longest one worth remembering.
REMEMBERED = 300_000
REMEMBER_CHARS = 64
#: Bits of the table of neighbouring characters.  Two pairs that share a place only make a
#: stretch longer than need be.
PAIR_BITS = 22
NO_RANK = np.iinfo(np.int64).max


def default_model() -> str:
    """The public 32k-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _places(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.uint64) * np.uint64(0x9E3779B1) + right.astype(np.uint64)) & np.uint64((1 << PAIR_BITS) - 1)


class PieceModel:
    """Encoder and decoder for a BPE model with byte fallback, given as the model file's bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.vocab_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        scores = [self.library.get_score(i) for i in range(size)]
        special = [self.library.is_control(i) or self.library.is_unknown(i) for i in range(size)]
        is_byte = [self.library.is_byte(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(pieces) if not (special[i] or is_byte[i])}
        self.byte_ids = np.array([self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.byte_of = {int(i): b for b, i in enumerate(self.byte_ids)}
        self.unknown = self.library.unk_id()
        self.shown = [b"" if special[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.shown[self.unknown] = " ⁇ ".encode()
        self._build_merges(scores)
        self._build_neighbours()
        self._build_space_runs()
        self.memory: dict[str, tuple[int, ...]] = {}

    # -- tables from the vocabulary

    def _build_merges(self, scores: list[float]) -> None:
        """Symbols are the pieces plus single characters that only occur inside pieces."""
        symbols = dict(self.ids)
        for char in sorted(set(chain.from_iterable(self.ids))):
            symbols.setdefault(char, len(scores) + len(symbols))
        self.width = max(symbols.values()) + 2  # the last one stands for characters of no piece
        self.symbol_of = np.full(0x110000, self.width - 1, dtype=np.int32)
        for symbol, i in symbols.items():
            if len(symbol) == 1:
                self.symbol_of[ord(symbol)] = i
        order = {s: rank for rank, s in enumerate(sorted({scores[i] for i in self.ids.values()}, reverse=True))}
        holders = defaultdict(int)
        for i in self.ids.values():
            holders[scores[i]] += 1
        keys, made, ranks = [], [], []
        alone = {i for i in self.ids.values() if holders[scores[i]] > 1}
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is None or right is None:
                    continue
                keys.append(left * self.width + right)
                made.append(i)
                ranks.append(order[scores[i]])
                for part in (left, right):
                    if part < len(scores) and scores[i] >= scores[part]:
                        alone.add(part)
        by_key = np.argsort(np.array(keys, dtype=np.int64))
        self.keys = np.array(keys, dtype=np.int64)[by_key]
        self.made = np.array(made, dtype=np.int64)[by_key]
        self.ranks = np.array(ranks, dtype=np.int64)[by_key]
        # Pieces after whose making a better pair can appear: merged once a round, not everywhere.
        self.one_by_one = np.zeros(self.width, dtype=bool)
        self.one_by_one[list(alone)] = True

    def _build_neighbours(self) -> None:
        self.together = np.zeros(1 << PAIR_BITS, dtype=bool)
        codes = [np.frombuffer(p.encode("utf-32-le"), dtype=np.uint32) for p in self.ids if len(p) > 1]
        self.together[_places(np.concatenate([c[:-1] for c in codes]), np.concatenate([c[1:] for c in codes]))] = True

    def _build_space_runs(self) -> None:
        """Whether a long run of spaces starts with the longest piece of spaces, whatever follows.

        Such runs merge one pair a round; taking their leading pieces at once keeps a text of a
        million spaces fast.
        """
        self.run = 0
        longest = max((len(p) for p in self.ids if not p.strip(SPACE)), default=0)
        whole = self.ids.get(SPACE * longest)
        if longest > 1 and all(self.merge([SPACE * n])[0][0] == whole for n in range(longest, 3 * longest)):
            self.run = longest

    # -- encoding

    def merge(self, stretches: list[str]) -> list[tuple[int, ...]]:
        """Ids of each stretch, all merged together round by round."""
        chars = "".join(stretches)
        flat = self.symbol_of[np.frombuffer(chars.encode("utf-32-le"), dtype=np.uint32)].astype(np.int64)
        word = np.repeat(np.arange(len(stretches)), [len(s) for s in stretches])
        place = np.arange(len(chars))  # of a symbol's first character
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(flat):
            key = flat[:-1] * self.width + flat[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = (self.keys[at] == key) & (word[:-1] == word[1:])
            rank = np.append(np.where(hit, self.ranks[at], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(rank, first)
            lengths = np.diff(np.append(first, len(flat)))
            best_here = np.repeat(best, lengths)
            going = best_here != NO_RANK
            chosen = np.flatnonzero((rank == best_here) & going)
            if len(chosen):
                # Leftmost first: of neighbouring candidates, which share a symbol, every other one.
                new_run = np.append(True, np.diff(chosen) != 1) | np.append(True, word[chosen[1:]] != word[chosen[:-1]])
                run_start = np.maximum.accumulate(np.where(new_run, chosen, 0))
                chosen = chosen[(chosen - run_start) % 2 == 0]
                single = self.one_by_one[self.made[at[chosen]]]
                leading = np.append(True, word[chosen[1:]] != word[chosen[:-1]])
                chosen = chosen[~single | leading]
                # A stretch whose leading merge must stay alone makes no other merge this round.
                alone = np.zeros(len(first), dtype=bool)
                index = np.repeat(np.arange(len(first)), lengths)
                alone[index[chosen[self.one_by_one[self.made[at[chosen]]]]]] = True
                leading = np.append(True, word[chosen[1:]] != word[chosen[:-1]])
                chosen = chosen[~alone[index[chosen]] | leading]
                flat[chosen] = self.made[at[chosen]]
            keep = np.ones(len(flat), dtype=bool)
            keep[chosen + 1] = False
            ended = ~going
            done.append((word[ended], place[ended], flat[ended]))
            keep &= going
            flat, word, place = flat[keep], word[keep], place[keep]
        if not done:
            return [() for _ in stretches]
        word, place, flat = (np.concatenate(x) for x in zip(*done))
        by_place = np.argsort(place, kind="stable")
        word, place, flat = word[by_place], place[by_place], flat[by_place]
        if (flat >= len(self.shown)).any():
            flat, word = self._as_bytes(flat, word, place, chars)
        cuts = np.searchsorted(word, np.arange(len(stretches) + 1)).tolist()
        ids = tuple(flat.tolist())
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _as_bytes(self, flat: np.ndarray, word: np.ndarray, place: np.ndarray, chars: str):
        """Characters that are no piece become the ids of their UTF-8 bytes."""
        strange = np.flatnonzero(flat >= len(self.shown))
        encoded = [chars[p].encode() for p in place[strange].tolist()]
        times = np.ones(len(flat), dtype=np.int64)
        times[strange] = [len(b) for b in encoded]
        ids = np.repeat(flat, times)
        ids[ids >= len(self.shown)] = self.byte_ids[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
        return ids, np.repeat(word, times)

    def stretches(self, text: str) -> list[str]:
        """Cut a normalised text where no merge can cross."""
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        apart = ~self.together[_places(codes[:-1], codes[1:])]
        if self.run and SPACE * (self.run + 1) in text:
            apart |= self._space_cuts(codes)
        cuts = [0, *(np.flatnonzero(apart) + 1).tolist(), len(text)]
        return [text[a:b] for a, b in zip(cuts, cuts[1:])]

    def _space_cuts(self, codes: np.ndarray) -> np.ndarray:
        """Cuts after each leading full piece of a run of spaces that goes on after it."""
        space = codes == ord(SPACE)
        at = np.arange(len(codes))
        start = np.maximum.accumulate(np.where(space, 0, at + 1))
        full = space & ((at - start + 1) % self.run == 0)
        return full[:-1] & space[1:]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of every text, without begin or end ids."""
        cut = [self.stretches(t) if t else [] for t in map(self.library.normalize, texts)]
        known = self.memory
        if len(known) > REMEMBERED:
            known.clear()
        new = list({s for parts in cut for s in parts if s not in known})
        local = dict(zip(new, self.merge(new))) if new else {}
        known.update((s, ids) for s, ids in local.items() if len(s) <= REMEMBER_CHARS)
        return [list(chain.from_iterable([known[s] if s in known else local[s] for s in parts])) for parts in cut]

    # -- decoding

    def decode(self, ids: list[int]) -> str:
        """Text of a list of ids: the added leading space goes, byte pieces join into characters."""
        shown, byte_of = self.shown, self.byte_of
        first = next((k for k, i in enumerate(ids) if shown[i] or i in byte_of), None)
        parts = [shown[i] if i not in byte_of else bytes((byte_of[i],)) for i in ids]
        if first is not None and ids[first] not in byte_of and ids[first] != self.unknown:
            parts[first] = parts[first].removeprefix(b" ")
        return b"".join(parts).decode("utf-8", errors="replace")


def encode_decode(docs: DataFrame, model: bytes, id_col: str = "doc_id") -> DataFrame:
    """``doc_id, ids array<int>, decoded string`` for every row of ``docs``.

    Missing texts count as empty and give no ids; repeated rows each get a row; an empty table gives
    an empty result.  Texts that the model's normaliser leaves alone decode to themselves.
    """
    def make():
        pieces = PieceModel(model)

        def handle(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = pieces.encode(batch.column(1).to_pylist())
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(pieces.decode, ids), pa.string())],
                names=["doc_id", "ids", "decoded"])
        return handle
    rows = text_rows(docs, F.col(id_col).cast("bigint").alias("doc_id"))
    return map_batches(rows, make, "doc_id bigint, ids array<int>, decoded string")


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file that the driver can open; they travel to the tasks with the job."""
    with open(path or default_model(), "rb") as file:
        return file.read()


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many ids its text has, and digests of the ids and of the decoded text."""
    tokens = encode_decode(table(spark, tables_dir, "documents"), read_model())
    return tokens.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
