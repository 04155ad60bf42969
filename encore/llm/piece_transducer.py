"""SentencePiece encoding and decoding as the shortest path through a weighted transducer.

The normaliser turns white space into the sign U+2581 and sets one before the
text. The vocabulary is a transducer from bytes to pieces: an arc for each
piece, and arcs that turn any single byte into its fallback piece at a much
higher weight. Composed with a text, it has a path for every way to cut it;
the encoding is the path of least weight, weights being added (the tropical
semiring). As no piece has the sign inside, paths meet before each word, and
the shortest path of a text is that of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from encore.llm.bytetext import KnownLists, Rolling, chunks, examples

SPACE = "▁"
SIGN = SPACE.encode()
BYTE_WEIGHT = 100.0

Batches = Iterator[pa.RecordBatch]


class PieceTransducer:
    """Pieces of a SentencePiece model with byte fallback, as arcs keyed by the fingerprint of their bytes."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        self.pieces = [b""] * n
        self.byte_ids = np.zeros(256, np.int64)
        usual = []
        for k in range(n):
            if model.is_byte(k):
                self.byte_ids[int(model.id_to_piece(k)[3:5], 16)] = k
                self.pieces[k] = bytes([int(model.id_to_piece(k)[3:5], 16)])
            elif not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k)):
                piece = model.id_to_piece(k)
                self.pieces[k] = piece.encode()
                if SPACE not in piece.lstrip(SPACE):
                    usual.append(k)
        if not self.byte_ids.any():
            raise ValueError("the model has no byte fallback")
        scores = np.array([model.get_score(k) for k in usual])
        weights = 1 + (scores.max() - scores) / max(scores.max() - scores.min(), 1)  # fewest pieces first, then the likeliest
        data = np.frombuffer(b"".join(self.pieces[k] for k in usual), np.uint8)
        sizes = np.array([len(self.pieces[k]) for k in usual])
        keys = Rolling(data).of(np.cumsum(sizes) - sizes, np.cumsum(sizes))
        order = np.argsort(keys)
        self.keys, self.arc_ids, self.arc_weights = keys[order], np.array(usual)[order], weights[order]
        self.some = np.zeros(1 << 20, bool)
        self.some[self.keys >> np.uint64(44)] = True
        self.arc_sizes = np.unique(sizes)
        self.known = KnownLists()

    def _arcs(self, data: np.ndarray) -> np.ndarray:
        """For each piece size and each place where a piece ends, its arc or -1."""
        arcs, rolling = np.full((len(self.arc_sizes), len(data) + 1), -1, np.int32), Rolling(data)
        for row, size in zip(arcs, self.arc_sizes.tolist()):
            keys = rolling.of(np.arange(max(0, len(data) + 1 - size)), np.arange(size, max(size, len(data) + 1)))
            at = np.flatnonzero(self.some[keys >> np.uint64(44)])
            arc = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
            hit = self.keys[arc] == keys[at]
            row[at[hit] + size] = arc[hit]
        return arcs

    def shortest_paths(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the best path of each word one after another, and the number of each word's ids."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")  # so that the words that reach a place come first
        data, size = np.frombuffer(b"".join([words[k] for k in order]), np.uint8), sizes[order]
        first = np.cumsum(size) - size
        arcs = self._arcs(data)
        weight = np.full(len(data) + len(words), np.inf)  # of the best path to each place between bytes
        step, piece = np.zeros((2, len(weight)), np.int64)
        node = first + np.arange(len(words))
        weight[node] = 0
        for end in range(1, int(size.max(initial=0)) + 1):
            n = int(np.searchsorted(-size, -end, "right"))
            here, place = node[:n] + end, first[:n] + end
            weight[here] = weight[here - 1] + BYTE_WEIGHT
            step[here], piece[here] = 1, self.byte_ids[data[place - 1]]
            rows = range(int(np.searchsorted(self.arc_sizes, end, "right"))) if n > 8 else np.flatnonzero((arcs[:, place] >= 0).any(1))
            for row in rows:
                length = self.arc_sizes[row]
                if length > end:
                    break
                arc = arcs[row, place]
                use = np.flatnonzero(arc >= 0)
                to, arc = here[use], arc[use]
                cost = weight[to - length] + self.arc_weights[arc]
                less = cost < weight[to]
                to = to[less]
                weight[to], step[to], piece[to] = cost[less], length, self.arc_ids[arc[less]]
        back, owner, at, own = [], [], node + size, np.arange(len(words))
        while len(own := own[at[own] > node[own]]):  # from the ends of all words at once
            back.append(piece[at[own]])
            owner.append(own)
            at[own] -= step[at[own]]
        if not back:
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        ids, word = np.concatenate(back[::-1]), order[np.concatenate(owner[::-1])]
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text in order; none for null and empty texts."""
        for _, data, offsets in chunks(texts):
            space = data == 32
            start = space.copy()  # a word begins with the first of its spaces
            start[1:] &= ~space[:-1]
            some = np.diff(offsets) > 0
            start[offsets[:-1][some]] = True
            starts = np.flatnonzero(start)
            firsts = np.searchsorted(starts, offsets)
            ends = np.append(starts[1:], len(data))
            keys = Rolling(data).of(starts, ends)
            opener = np.zeros(len(starts), bool)
            opener[firsts[:-1][some]] = True
            keys[opener] = ~keys[opener]  # the sign that is set before a text belongs to its first word
            codes, keys = pd.factorize(keys)
            if len(new := self.known.missing(keys)):
                opens = np.zeros(len(keys), bool)
                opens[codes[opener]] = True
                words = [w.replace(b" ", SIGN) for w in examples(data, starts, ends, codes, new)]
                self.known.add(keys[new], *self.shortest_paths([SIGN + w if o else w for w, o in zip(words, opens[new])]))
            out, total = self.known.join(keys, codes)
            yield from (out[a:b] for a, b in zip(total[firsts[:-1]], total[firsts[1:]]))

    def decode(self, ids: np.ndarray) -> str:
        """The text of a path; inverse of encoding but for a literal U+2581, which becomes a space."""
        text = b"".join([self.pieces[k] for k in ids]).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text[:1] == " " else text


@lru_cache(maxsize=1)
def _transducer(model_file: str) -> PieceTransducer:
    return PieceTransducer(model_file)


def encode_pieces(docs: DataFrame, model_file: str, *keep: Column | str) -> DataFrame:
    """The columns ``keep`` of every row, with ``piece_ids``, ``n_pieces`` and ``round_trip``.

    ``round_trip`` tells whether the decoded ids give the text again; it is false
    only for texts with a literal U+2581. Null and empty texts have no pieces.
    ``model_file`` is a SentencePiece model with byte fallback that every executor
    can read.
    """

    def encode(batches: Batches) -> Batches:
        transducer = _transducer(model_file)
        for batch in batches:
            ids = list(transducer.encode(batch["_text"]))
            same = [transducer.decode(i) == (t or "") for i, t in zip(ids, batch["_text"].to_pylist())]
            ends = np.concatenate(([0], np.cumsum([len(i) for i in ids], dtype=np.int32))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))
            out = batch.drop_columns(["_text"])
            yield pa.RecordBatch.from_arrays([*out.columns, lists, pa.array(np.diff(ends)), pa.array(same, pa.bool_())], [*out.schema.names, "piece_ids", "n_pieces", "round_trip"])
        transducer.known.clear()

    rows = docs.select(*keep, F.col("text").alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(encode, f"{fields}, piece_ids array<int>, n_pieces int, round_trip boolean")
