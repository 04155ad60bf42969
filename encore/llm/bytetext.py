"""Whole texts as flat byte arrays: chunks of rows, rolling fingerprints, word and shingle fingerprints.

Texts of one Arrow batch lie one after another in a single byte array with
offsets, so numpy works on all of them at once. A fingerprint of any stretch
costs one subtraction and one multiplication once the prefix sums are there.
All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text worked on at once; a longer text is a chunk of its own.
CHUNK_BYTES = 500_000
#: Rows of text that Spark hands to a Python task at once.
TEXTS_PER_BATCH = 2000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20_240_501).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with Arrow batches of the session bounded for rows as long as texts.

    Each running task holds a batch on both sides, in Spark's memory and in Python's.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    return docs


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Split texts (nulls count as empty) into runs of rows of about ``limit`` bytes.

    Yields the rows' slice, their bytes and their offsets (one more than rows).
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield slice(first, last), data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    up, down = np.full(n, _BASE), np.full(n, inverse)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class Rolling:
    """Fingerprints of stretches of a byte array."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(20, int(len(data)).bit_length())
        self.up, down = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * down[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprint of each stretch from start to before end."""
        return mix((self.sums[ends] - self.sums[starts]) * self.up[starts])

    def windows(self, length: int) -> np.ndarray:
        """Fingerprint of the ``length`` bytes from each position that has as many."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.up[:n]) if n > 0 else np.zeros(0, np.uint64)


def word_fingerprints(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of each word, A-Z lower-cased, and the number of words before each text's end.

    Words are runs of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    letters = np.arange(256, dtype=np.uint8)
    letters[65:91] += 32
    data = letters[data]
    inside = np.ones(256, bool)
    inside[[32, 9, 10, 11, 12, 13]] = False
    word = inside[data]
    start = word.copy()
    start[1:] &= ~word[:-1]
    stop = word.copy()
    stop[:-1] &= ~word[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]  # texts touch: a word ends with its text
    start[inner] = word[inner]
    stop[inner - 1] = word[inner - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(stop) + 1
    return Rolling(data).of(starts, ends), np.searchsorted(starts, offsets)


def shingle_fingerprints(words: np.ndarray, counts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each text's runs of ``size`` words, in text order, and the offsets of the texts.

    A text with fewer words has its whole sequence as its one shingle, a text
    without words has none.
    """
    each = np.diff(counts)
    n = len(words)
    powers = [np.uint64(pow(int(_BASE), k + 1, 2**64)) for k in range(size)]
    rolled = np.zeros(n, np.uint64)
    for k, p in enumerate(powers):
        rolled[: n - k if k < n else 0] += words[k:] * p
    rolled = mix(rolled)
    keep = np.ones(n, bool)
    for back in range(1, size):  # no run begins in the last words of a text
        at = counts[1:] - back
        keep[at[(each >= back)]] = False
    short = np.flatnonzero((each > 0) & (each < size))
    for i in short:
        own = words[counts[i] : counts[i + 1]]
        keep[counts[i]] = True
        rolled[counts[i]] = _whole(own, powers)
    kept = np.concatenate(([0], np.cumsum(keep)))
    return rolled[keep], kept[counts]


def _whole(own: np.ndarray, powers: list[np.uint64]) -> np.uint64:
    return mix(np.sum(own * np.array(powers[: len(own)], np.uint64), dtype=np.uint64, keepdims=True) + np.uint64(len(own)))[0]


def split_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of runs of the bytes marked in ``inside``, and each text's first run; runs never cross texts."""
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = inside[data]
    change = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = change[::2], change[1::2]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    cut = np.unique(inner[word[inner] & word[inner + 1]])
    if len(cut):
        starts, ends = np.sort(np.concatenate((starts, cut))), np.sort(np.concatenate((ends, cut)))
    return starts, ends, np.searchsorted(starts, offsets)


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Number of each word among the distinct ones, and these in order of appearance."""
    codes, keys = pd.factorize(Rolling(data).of(starts, ends))
    return codes, examples(data, starts, ends, codes, np.arange(len(keys)))


def examples(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray, wanted: np.ndarray) -> list[bytes]:
    """The words that have the wanted codes."""
    first = np.zeros(codes.max(initial=-1) + 1, np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    first, text = first[wanted], data.tobytes()
    return [text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]


class KnownLists:
    """Lists of ids by 64-bit key, for what a worker process has worked out before.

    They take up to about ``most`` bytes. The process outlives its tasks, so a
    task calls :meth:`clear` when it ends, unless the next one needs the same lists.
    """

    def __init__(self, most: int = 48_000_000):
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.keys, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Which of the keys aren't known yet. Forgets everything first when full."""
        if 32 * len(self.keys) + 4 * len(self.ids) > self.most:
            self.clear()
        if not len(self.keys):
            return np.arange(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.flatnonzero(self.keys[at] != keys)

    def add(self, keys: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Lists of new keys, one after another."""
        places = np.arange(len(self.starts), len(self.starts) + len(keys))
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys, self.places = np.insert(self.keys, at, keys[order]), np.insert(self.places, at, places[order])

    def join(self, keys: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists of ``keys[codes]`` one after another, and the end of each after a zero."""
        places = self.places[np.searchsorted(self.keys, keys)][codes]
        lengths = self.lengths[places]
        total = np.concatenate(([0], np.cumsum(lengths)))
        return self.ids[np.arange(total[-1]) + np.repeat(self.starts[places] - total[:-1], lengths)], total
