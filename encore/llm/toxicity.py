"""Toxic texts by a support vector machine on gappy subsequences of words.

The string kernel compares words by all subsequences of four characters within
a span of six, word edges included, each gap halving the weight. So a word with
a letter put in or left out stays near the plain insult; signs and spaces
between the letters don't count at all. The
machine sees words only through their similarity to some landmark words
(Nyström). As every landmark is a sum of subsequences, the trained machine
folds into one table of subsequence weights, and scoring is a table look-up.

Labels belong to whole texts. Every toxic text is taken to hold a word that
makes it so, and other texts only where their label is wrong; which word it is,
training finds in turns with the machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.bytetext import chunks, distinct_words, mix, split_words

SPAN, GAP_WEIGHT = 6, 0.5
TABLE = 1 << 20
LANDMARKS = 128
#: Labelled texts that training reads at most, toxic and other ones.
TOXIC_ROWS, OTHER_ROWS = 2000, 4000
#: Words of other texts that the machine is trained on at most.
OTHER_WORDS = 20_000
ROUNDS = 3
#: Words and texts that numpy works on together.
WORDS_AT_ONCE, TEXTS_AT_ONCE = 30_000, 200
THRESHOLD = 0.7

_SIGNS = bytes(k for k in range(1, 128) if not chr(k).isalnum())
_WORD = np.ones(256, bool)
_WORD[[32, 9, 10, 11, 12, 13]] = False

Batches = Iterator[pa.RecordBatch]


def words_of(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, list[bytes]]]:
    """For each run of rows: the row and the number of each word, and the distinct words in lower case.

    Signs are left out. Three or more single letters in a row also count as one word.
    """
    for rows, data, offsets in chunks(pc.utf8_lower(pc.fill_null(texts, ""))):
        starts, ends, firsts = split_words(data, offsets, _WORD)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
        single = (ends - starts == 1) & (data[starts] >= 97) & (data[starts] <= 122)
        if single.any():
            new = np.flatnonzero(single & ~np.concatenate(([False], single[:-1] & (text[1:] == text[:-1]))))
            other = np.flatnonzero(~single)
            stop = np.minimum(np.append(other, len(single))[np.searchsorted(other, new)], firsts[text[new] + 1])
            new, stop = new[stop - new >= 3], stop[stop - new >= 3]
            starts, ends, text = np.concatenate((starts, starts[new])), np.concatenate((ends, ends[stop - 1])), np.concatenate((text, text[new]))
        codes, words = distinct_words(data, starts, ends)
        yield rows, text, codes, [w.translate(None, _SIGNS) for w in words]


def subsequences(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Word, table place and weight of all subsequences, in one part for each pattern of gaps."""
    chars = np.frombuffer((b"\0" + b"\0".join(words) + b"\0").decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    edge = chars == 0
    word = np.cumsum(edge) - 1
    hashed = [mix(chars.astype(np.uint64) + np.uint64(k << 40)) for k in range(4)]
    n = len(chars)
    for inner in combinations(range(1, SPAN), 3):
        at = np.arange(n - inner[2]) if n > inner[2] else np.zeros(0, np.int64)
        # Only the first and the last character may be a word's edge.
        at = at[word[at + inner[2] - 1] == word[at]]
        place = sum((h[at + k] for h, k in zip(hashed, (0, *inner))), np.zeros(len(at), np.uint64)) >> np.uint64(44)
        yield word[at], place.astype(np.int64), GAP_WEIGHT ** (inner[2] - 3)


def _sizes(words: list[bytes]) -> np.ndarray:
    """Length of each word in the space of subsequences."""
    size = np.zeros(len(words))
    for word, _, weight in subsequences(words):
        size += weight**2 * np.bincount(word, minlength=len(words))
    return np.sqrt(np.maximum(size, 1e-9))


def word_scores(words: list[bytes], table: np.ndarray) -> np.ndarray:
    """Inner product of each word, scaled to length one, with a table of subsequence weights."""
    if len(words) > WORDS_AT_ONCE:
        return np.concatenate([word_scores(words[k : k + WORDS_AT_ONCE], table) for k in range(0, len(words), WORDS_AT_ONCE)])
    total, size = np.zeros((2, len(words)))
    for word, place, weight in subsequences(words):
        total += weight * np.bincount(word, table[place], len(words))
        size += weight**2 * np.bincount(word, minlength=len(words))
    return total / np.sqrt(np.maximum(size, 1e-9))


def _table(words: list[bytes], factors: np.ndarray) -> np.ndarray:
    """Sum of the words' subsequences, each word scaled to its factor."""
    table, factors = np.zeros(TABLE), factors / _sizes(words)
    for word, place, weight in subsequences(words):
        table += weight * np.bincount(place, factors[word], TABLE)
    return table


def _support_vector_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps; the last column of ``x`` is constant."""
    v = np.zeros(x.shape[1])
    ridge = np.eye(len(v))
    ridge[-1, -1] = 1e-3
    for _ in range(30):
        active = y * (x @ v) < 1
        scaled = x[active] * (cost * weight[active])[:, None]
        new = np.linalg.solve(ridge + scaled.T @ x[active], scaled.T @ y[active])
        if np.abs(new - v).max() < 1e-6:
            break
        v = new
    return v


def _surprise(n: np.ndarray, rate: np.ndarray, share: float) -> np.ndarray:
    """How far from chance it is that ``rate`` of ``n`` texts are toxic where ``share`` of all are; below zero for fewer."""
    return n * (rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share))) * np.sign(rate - share)


@dataclass
class ToxicityModel:
    table: np.ndarray
    bias: float
    slope: float
    middle: float

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text to be toxic, from its most toxic word."""
        highest = np.full(len(texts), -1.0 + min(self.bias, 0))
        for rows, text, codes, words in words_of(texts):
            if len(words):
                np.maximum.at(highest[rows], text, (word_scores(words, self.table) + self.bias)[codes])
        return 1 / (1 + np.exp(-np.clip(self.slope * (highest - self.middle), -30, 30)))


#: Gives every text a score of almost 0.
NOTHING_TOXIC = ToxicityModel(np.zeros(TABLE, np.float32), 0.0, 30.0, 1.0)


def fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Train on labelled texts. Without both labels, or without words in toxic texts, no text counts as toxic."""
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        return NOTHING_TOXIC
    number: dict[bytes, int] = {}
    text_of, word_of = [], []
    for rows, text, codes, words in words_of(texts):
        places = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
        text_of.append(text + rows.start)
        word_of.append(places[codes])
    words, text_of, word_of = list(number), np.concatenate(text_of), np.concatenate(word_of)
    pairs = np.unique(text_of * len(words) + word_of)
    text_of, word_of = pairs // len(words), pairs % len(words)

    # First guess: subsequences without gaps that far more toxic texts hold than chance explains.
    share = toxic.mean()
    plain = []
    for k in range(0, len(words), WORDS_AT_ONCE):
        word, place, _ = next(subsequences(words[k : k + WORDS_AT_ONCE]))
        plain.append(np.stack((word + k, place)).astype(np.int32))
    word, place = np.concatenate(plain, 1)  # in the order of the words
    del plain
    first = np.searchsorted(word, np.arange(len(words) + 1))
    n_toxic, n_other = np.zeros((2, TABLE))
    for k in range(0, len(toxic), TEXTS_AT_ONCE):  # the pairs are in the order of the texts
        part = slice(*np.searchsorted(text_of, (k, k + TEXTS_AT_ONCE)))
        held = np.diff(first)[word_of[part]]
        at = np.arange(held.sum()) + np.repeat(first[word_of[part]] - np.cumsum(held) + held, held)
        held_by = np.unique(np.repeat(text_of[part], held) * TABLE + place[at])
        marked = toxic[held_by // TABLE]
        n_toxic += np.bincount(held_by[marked] % TABLE, minlength=TABLE)
        n_other += np.bincount(held_by[~marked] % TABLE, minlength=TABLE)
    n, rate = n_toxic + n_other, (n_toxic + share) / (n_toxic + n_other + 1)
    surprise = _surprise(n, rate, share)
    score = np.bincount(word, surprise[place], len(words)) / np.sqrt(np.maximum(np.diff(first), 1))

    # Some labels are wrong. A word of other texts still counts as toxic if it's in more toxic texts than chance explains for any word.
    held = np.bincount(word_of, minlength=len(words))
    held_toxic = np.bincount(word_of, toxic[text_of], len(words))
    spoken = (held_toxic < held) & (_surprise(held, (held_toxic + share) / (held + 1), share) < np.log(len(words)))
    clean = np.flatnonzero(spoken)
    for turn in range(ROUNDS):
        ranked = np.where(spoken, -np.inf, score)  # an ordinary word can't be what makes a text toxic
        order = np.lexsort((ranked[word_of], text_of))
        last = np.flatnonzero(np.append(text_of[order][1:] != text_of[order][:-1], True))
        witness = word_of[order][last][toxic[text_of[order][last]]]
        witness = witness[np.isfinite(ranked[witness])]
        if turn:
            witness = np.union1d(witness, np.flatnonzero(~spoken & (score + bias > 0.5)))
        if not len(witness):
            return NOTHING_TOXIC
        kinds, times = np.unique(witness, return_counts=True)
        near = clean[np.argsort(-score[clean], kind="stable")[: OTHER_WORDS // 2]]
        usual = clean[np.argsort(mix(clean.astype(np.uint64)))[: OTHER_WORDS // 2]]
        other = np.union1d(near, usual)
        best = kinds[np.lexsort((-score[kinds], -times))]
        marks = [words[k] for k in (*best[: LANDMARKS * 3 // 4], *near[: LANDMARKS // 4])]
        sample = [words[k] for k in (*kinds, *other)]

        like, among = _similarities(sample, marks), _similarities(marks, marks)
        values, vectors = np.linalg.eigh((among + among.T) / 2)
        root = vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3])
        x = np.column_stack((like @ root, np.ones(len(sample))))
        y = np.where(np.arange(len(sample)) < len(kinds), 1.0, -1.0)
        weight = np.where(y > 0, 10.0, 1.0)
        v = _support_vector_machine(x, y, weight)
        table, bias = _table(marks, root @ v[:-1]), float(v[-1])
        score = word_scores(words, table)

    highest = np.full(len(toxic), -1.0)
    np.maximum.at(highest, text_of, score[word_of] + bias)
    low, high = _gap(highest, toxic)
    return ToxicityModel(table.astype(np.float32), bias, 8 / max(np.median(highest[toxic]) - low, 0.1), (low + high) / 2)


def _gap(score: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """The neighbouring scores between which a cut has the fewest texts on the wrong side; the widest of such gaps.

    Wrong labels add as many errors to any cut between the two kinds of text, so they don't move it.
    """
    order = np.argsort(score, kind="stable")
    score, toxic = score[order], toxic[order]
    wrong = np.cumsum(toxic)[:-1] + np.cumsum(~toxic[::-1])[::-1][1:]
    width = np.diff(score)
    best = np.flatnonzero(width > 0)
    if not len(best):
        return float(score[0]), float(score[0]) + 0.1
    best = best[np.lexsort((-width[best], wrong[best]))[0]]
    return float(score[best]), float(score[best + 1])


def _similarities(words: list[bytes], marks: list[bytes]) -> np.ndarray:
    """The kernel of each word with each landmark."""
    parts = list(subsequences(marks))
    places = np.unique(np.concatenate([place for _, place, _ in parts]))
    of_mark = np.zeros((len(places), len(marks)), np.float32)
    for mark, place, weight in parts:
        np.add.at(of_mark, (np.searchsorted(places, place), mark), weight)
    of_mark /= _sizes(marks)
    row = np.full(TABLE, -1)
    row[places] = np.arange(len(places))
    total = np.zeros((len(words), len(marks)), np.float32)
    for word, place, weight in subsequences(words):  # the words come in order
        hit = row[place] >= 0
        word, place = word[hit], row[place[hit]]
        new = np.flatnonzero(np.diff(word, prepend=-1))
        for first in range(0, len(new), 10_000):
            last = new[first + 10_000] if first + 10_000 < len(new) else len(word)
            runs = new[first : first + 10_000]
            total[word[runs]] += weight * np.add.reduceat(of_mark[place[runs[0] : last]], runs - runs[0], 0)
    return total / _sizes(words)[:, None]


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks 1 or 0.

    Reads at most ``TOXIC_ROWS`` and ``OTHER_ROWS`` labelled texts, picked by a hash of their ids.
    Some toxic texts may be marked 0. Empty tables give a model for which no text is toxic.
    """
    picked = [labels.where(F.col("toxic") == k).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for k, n in ((1, TOXIC_ROWS), (0, OTHER_ROWS))]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id").orderBy("doc_id").toArrow()
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *keep: Column | str) -> DataFrame:
    """The columns ``keep`` of every row, with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.7).

    Null and empty texts get the score of a text without any toxic word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Batches) -> Batches:
        for batch in batches:
            scores = shared.value.text_scores(batch["_text"])
            out = batch.drop_columns(["_text"])
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))], [*out.schema.names, "score", "predicted"])

    rows = docs.select(*keep, F.col("text").alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(score, f"{fields}, score double, predicted int")
