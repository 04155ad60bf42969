"""Benchmark passages in a corpus, found with the q-gram lemma and confirmed by alignment.

A passage of ``n`` bytes with ``k`` edits still has ``n + 1 - q - k * q`` of its
q-grams, and they lie near one diagonal: their places in text and passage
differ by nearly the same amount. So shared q-grams are counted in bands of
diagonals that overlap by half. A passage may start at any byte of an item: it
slides along each band, and wherever it has enough of them it is aligned with
the text there.

Texts are searched in stretches that overlap by the length of a passage with its
edits. Equal stretches of a text are searched once, so long runs of one
character or phrase cost no more than a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.bytetext import Rolling, chunks

Q = 12
#: Items are looked for in passages of so many bytes, one starting at each byte.
PASSAGE = 100
EDIT_RATE = 0.05
#: Benchmark bytes that tasks hold at once; a larger benchmark takes several passes over the corpus.
BLOCK_BYTES = 1_000_000
_PLACES = 24
#: Bytes from one stretch to the next (a multiple of many short periods), and those that neighbours share.
STRETCH, SHARED = 840, 120
#: Pairs of equal q-grams that are held at once, but for those of one stretch.
_PAIRS = 1_000_000
#: Passages aligned at once.
_ALIGNED = 4096

Batches = Iterator[pa.RecordBatch]


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different stretches of each text: their bytes, offsets, and the text of each."""
    parts, texts = [], []
    for text, (begin, end) in enumerate(pairwise(offsets.tolist())):
        seen = set()
        for at in range(begin, max(end - SHARED, begin + 1), STRETCH):
            part = data[at : min(at + STRETCH + SHARED, end)]
            mark = blake2b(part, digest_size=16).digest()
            if mark not in seen:
                seen.add(mark)
                parts.append(part)
                texts.append(text)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.concatenate([*parts, data[:0]]), np.concatenate(([0], np.cumsum(lengths))), np.array(texts, np.int64)


class PassageIndex:
    """The q-grams of benchmark items, with their places."""

    def __init__(self, item_ids: list[int], texts: list[str]):
        self.item = item_ids
        self.texts = [t.encode() for t in texts]
        self.length = np.fromiter(map(len, self.texts), np.int64, len(texts))
        self.first_byte = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(self.texts), np.uint8)
        self.size = np.minimum(self.length, PASSAGE)
        self.budget = np.minimum((self.size * EDIT_RATE).astype(np.int64), (self.size - Q) // Q)
        self.least = self.size + 1 - Q - self.budget * Q
        grams = [Rolling(np.frombuffer(t, np.uint8)).windows(Q) for t in self.texts]
        counts = np.fromiter(map(len, grams), np.int64, len(grams))
        gram = np.concatenate([*grams, np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(grams)), counts)
        place = np.arange(len(gram)) - np.repeat(np.cumsum(counts) - counts, counts)
        order = np.argsort(gram, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.grams, self.first, self.times = np.unique(gram[order], return_index=True, return_counts=True)
        self.some = np.zeros(1 << _PLACES, bool)
        self.some[self.grams >> np.uint64(64 - _PLACES)] = True

    def candidates(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows of text, item, band, and first and last start in the item of the passages with enough q-grams in the band."""
        grams = Rolling(data).windows(Q)
        at = np.flatnonzero(self.some[grams >> np.uint64(64 - _PLACES)])
        nothing = np.zeros((0, 5), np.int64)
        if not len(at) or not len(self.grams):
            return nothing
        key = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        hit = self.grams[key] == grams[at]
        at, key = at[hit], key[hit]
        text = np.searchsorted(offsets, at, "right") - 1
        hit = at + Q <= offsets[text + 1]
        at, key, text = at[hit], key[hit], text[hit]
        if not len(at):
            return nothing
        # No band spans two texts, so they can be taken in groups.
        group = np.cumsum(self.times[key])[np.searchsorted(text, text, "right") - 1] // _PAIRS
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(at)]
        return np.concatenate([self._passages(at[a:b], key[a:b], text[a:b]) for a, b in pairwise(cuts)])

    def _passages(self, at: np.ndarray, key: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The candidates from q-grams ``key`` at the places ``at`` of texts."""
        times = self.times[key]
        entry = np.arange(times.sum()) + np.repeat(self.first[key] - np.cumsum(times) + times, times)
        at, text, item, place = np.repeat(at, times), np.repeat(text, times), self.owner[entry], self.place[entry]
        band = (at - place) // (self.budget[item] + 1)
        rows = np.concatenate([np.stack([text, item, b, place], 1) for b in (band, band - 1)])
        rows = rows[np.lexsort(rows.T[::-1])]
        rows = rows[np.concatenate(([True], (rows[1:] != rows[:-1]).any(1)))]
        # A passage has enough q-grams if it spans a row and the one that completes the least number.
        last = np.arange(len(rows)) + self.least[rows[:, 1]] - 1
        one = np.flatnonzero(last < len(rows))
        last = last[one]
        near = rows[last, 3] - rows[one, 3] <= self.size[rows[one, 1]] - Q
        enough = near & (rows[last, :3] == rows[one, :3]).all(1)
        one, last = one[enough], last[enough]
        item = rows[one, 1]
        low = np.maximum(rows[last, 3] + Q - self.size[item], 0)
        high = np.minimum(rows[one, 3], self.length[item] - self.size[item])
        same = (rows[one[1:], :3] == rows[one[:-1], :3]).all(1)
        low[1:] = np.where(same, np.maximum(low[1:], high[:-1] + 1), low[1:])  # each start once
        return np.column_stack([rows[one, :3], low, high])[low <= high]

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Text, item, number of the item's passages that the text holds, and edits of the nearest one."""
        data, offsets, text_of = stretches(data, offsets)
        rows = self.candidates(data, offsets)
        count = rows[:, 4] - rows[:, 3] + 1
        ends = np.cumsum(count)
        found = []
        for first in range(0, int(count.sum()), _ALIGNED):
            flat = np.arange(first, min(first + _ALIGNED, ends[-1]))
            row = np.searchsorted(ends, flat, "right")
            text, item, band = rows[row, :3].T
            start = flat - ends[row] + count[row] + rows[row, 3]
            edits = np.empty(len(flat), np.int64)
            long = self.size[item] == PASSAGE
            edits[long] = self._edits_in_band(data, offsets, text[long], item[long], band[long], start[long])
            for k in np.flatnonzero(~long):
                width = self.budget[item[k]] + 1
                begin = max((band[k] - 1) * width, offsets[text[k]])
                end = min((band[k] + 3) * width + self.size[item[k]], offsets[text[k] + 1])
                edits[k] = fewest_edits(self.texts[item[k]], data[begin:end].tobytes())
            good = edits <= self.budget[item]
            found.append(np.unique(np.stack([text_of[text], item, start, edits], 1)[good], axis=0))
        if not sum(map(len, found)):
            return []
        each = pd.DataFrame(np.concatenate(found), columns=["text", "item", "start", "edits"]).groupby(["text", "item"])
        return list(each.agg(n=("start", "nunique"), edits=("edits", "min")).reset_index().itertuples(index=False, name=None))

    def _edits_in_band(self, data: np.ndarray, offsets: np.ndarray, text: np.ndarray, item: np.ndarray, band: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Edit distance of each passage of ``PASSAGE`` bytes to the nearest part of its text on the diagonals that the edits can reach."""
        budget = int(PASSAGE * EDIT_RATE)
        diagonals = 2 * (budget + 1) + 2 * budget
        own = self.bytes[self.first_byte[item] + start + np.arange(PASSAGE)[:, None]]
        at = start + band * (budget + 1) - budget + np.arange(PASSAGE + diagonals - 1)[:, None]
        inside = (at >= offsets[text]) & (at < offsets[text + 1])
        other = np.where(inside, data[np.clip(at, 0, len(data) - 1)], np.uint8(255))  # a byte that no text has
        step = np.arange(diagonals, dtype=np.int8)[:, None]
        row = np.zeros((diagonals + 1, len(text)), np.int8)
        row[-1] = PASSAGE
        for k in range(PASSAGE):
            new = np.minimum(row[:-1] + (other[k : k + diagonals] != own[k]), row[1:] + np.int8(1)) - step
            row[:-1] = np.minimum.accumulate(new, axis=0) + step
        return row.min(0)


def fewest_edits(passage: bytes, stretch: bytes) -> int:
    """Edit distance of the passage to the nearest part of the stretch."""
    if passage in stretch:
        return 0
    own, other = np.frombuffer(passage, np.uint8), np.frombuffer(stretch, np.uint8)
    step = np.arange(len(other) + 1)
    row = np.zeros(len(other) + 1, np.int64)
    for k, byte in enumerate(own, 1):
        new = np.empty_like(row)
        new[0] = k
        new[1:] = np.minimum(row[1:] + 1, row[:-1] + (other != byte))
        row = np.minimum.accumulate(new - step) + step
    return int(row.min())


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items of which a text holds a passage: ``doc_id``, ``item_id``, ``n_passages``, ``edits`` (of the nearest one).

    A text holds an item if it has any ``PASSAGE`` bytes in a row of the item
    (or the whole, if shorter) with at most ``EDIT_RATE`` edits a byte. Letter
    case doesn't count. Null and empty texts have none; items that are null or
    shorter than ``Q`` bytes are too short to tell and never match. ``docs`` has
    ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other columns are
    ignored. The benchmark goes to the tasks in blocks of bounded size.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).where(F.octet_length("text") >= Q)
    blocks = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    rows = docs.select("doc_id", F.lower("text").alias("text"))

    def search(index) -> DataFrame:
        def run(batches: Batches) -> Batches:
            known = index.value
            for batch in batches:
                found = []
                for part, data, offsets in chunks(batch["text"]):
                    found += [(part.start + text, known.item[item], n, edits) for text, item, n, edits in known.find(data, offsets)]
                row, *rest = list(zip(*found)) or [()] * 4
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row, pa.int64())), *(pa.array(c, pa.int64()) for c in rest)], ["doc_id", "item_id", "n_passages", "edits"])

        return rows.mapInArrow(run, "doc_id long, item_id long, n_passages long, edits long")

    found = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        index = PassageIndex(block["item_id"].to_pylist(), block["text"].to_pylist())
        found.append(search(docs.sparkSession.sparkContext.broadcast(index)))
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(
        F.max("n_passages").alias("n_passages"), F.min("edits").alias("edits"))
