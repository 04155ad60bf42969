"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of its characters within words, with word edges as
characters. The models' probabilities lie in sorted arrays of n-gram hashes,
one row for an n-gram and one column for a language. A text gets the language
under which it has the lowest cross-entropy per character, and is rejected
where even that is far above what the language's own texts have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.llm.bytetext import chunks, distinct_words, in_small_batches, mix, split_words
from encore.runtime import pin

ORDER = 4
#: N-grams kept of each language, the most frequent ones. It bounds what is sent to tasks.
LANGUAGE_NGRAMS = 100_000
DISCOUNT = 0.75
#: Unseen characters are spread over so many.
ALPHABET = 1000
#: A text is rejected above its language's usual cross-entropy by so many standard deviations.
REJECT_DEVIATIONS = 12
UNKNOWN = "und"

Batches = Iterator[pa.RecordBatch]

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[0x80:] = True


def _has_letter(words: list[bytes]) -> np.ndarray:
    return np.fromiter((w.isalpha() or any(c.isalpha() for c in w.decode("utf-8", "replace")) for w in words), bool, len(words))


def _characters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each between two zeros, and the word of each."""
    text = b"\0" + b"\0".join(words) + b"\0"
    codes = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(np.uint64)
    return codes, np.cumsum(codes == 0) - 1


def _hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` characters that end at each position; 0 where a word edge lies inside them."""
    value, clear = np.zeros(len(codes), np.uint64), np.ones(len(codes), bool)
    for back in range(order):
        value[back:] += mix(codes[: len(codes) - back] + np.uint64((back + 1) << 32))
        if back:
            clear[:back] = False
        if 0 < back < order - 1:
            clear[back:] &= codes[: len(codes) - back] != 0
    return np.where(clear, value | np.uint64(1), np.uint64(0))


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.fill_null(texts, ""))


def count_ngrams(docs: DataFrame) -> DataFrame:
    """How often each language's words hold each n-gram, over all of ``docs`` (``text``, ``lang``).

    Columns ``lang``, ``n``, ``gram``, ``context`` (all but the last character), ``tail``
    (all but the first), ``times``.
    """
    names = ["lang", "n", "gram", "context", "tail", "times"]

    def count(batches: Batches) -> Batches:
        for batch in batches:
            langs, lang_of = np.unique(np.array(batch["lang"].to_pylist(), object), return_inverse=True)
            for rows, data, offsets in chunks(_lower(batch["text"])):
                starts, ends, firsts = split_words(data, offsets, _LETTERS)
                codes, words = distinct_words(data, starts, ends)
                if not words:
                    continue
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
                chars, word = _characters(words)
                for k, lang in enumerate(langs):
                    times = np.bincount(codes[lang_of[rows][text] == k], minlength=len(words) + 1)
                    weight = times[np.minimum(word, len(words))]
                    for n in range(1, ORDER + 1):
                        gram = _hashes(chars, n)
                        use = np.flatnonzero((gram != 0) & (weight > 0)) if n > 1 else np.flatnonzero(weight > 0)
                        group, keys = pd.factorize(gram[use])
                        at = np.zeros(len(keys), np.int64)
                        at[group] = use
                        context = _hashes(chars, n - 1)[at - 1] if n > 1 else np.zeros(len(at), np.uint64)
                        tail = _hashes(chars, n - 1)[at] if n > 1 else np.zeros(len(at), np.uint64)
                        total = np.bincount(group, weight[use], len(keys)).astype(np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(keys), pa.string()), pa.array(np.full(len(keys), n, np.int32)), *(pa.array(x.view(np.int64)) for x in (keys, context, tail)), pa.array(total)], names)

    counts = docs.select("text", "lang").mapInArrow(count, "lang string, n int, gram long, context long, tail long, times long")
    return counts.groupBy("lang", "n", "gram").agg(F.first("context").alias("context"), F.first("tail").alias("tail"), F.sum("times").alias("times"))


@dataclass
class LanguageModel:
    """Sorted hash arrays: for each order the n-grams' log probabilities, and the contexts' weights for shorter ones."""

    languages: list[str]
    grams: list[np.ndarray]
    chances: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    usual: np.ndarray | None = None
    spread: np.ndarray | None = None

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> LanguageModel:
        """From the n-grams of :func:`weigh_ngrams`."""
        languages = sorted(counts["lang"].unique())
        counts = counts.assign(column=np.searchsorted(languages, counts["lang"]))
        for name in ("gram", "context", "tail"):
            counts[name] = counts[name].to_numpy(np.int64).view(np.uint64)
        model = cls(languages, [], [], [], [])
        for n in range(1, ORDER + 1):
            own = counts[counts["n"] == n]
            keys = np.unique(own["gram"].to_numpy(np.uint64))
            contexts, place = np.unique(own["context"].to_numpy(np.uint64), return_inverse=True)
            column, times = own["column"].to_numpy(), own["times"].to_numpy(float)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            total[place, column], kinds[place, column] = own["total"], own["kinds"]
            weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            chance = np.zeros((len(keys), len(languages)))
            chance[np.searchsorted(keys, own["gram"].to_numpy(np.uint64)), column] = np.maximum(times - DISCOUNT, 0) / total[place, column]
            example = np.zeros(len(keys), np.int64)
            example[np.searchsorted(keys, own["gram"].to_numpy(np.uint64))] = np.arange(len(own))
            if n == 1:
                shorter = np.full(chance.shape, 1 / ALPHABET)
            else:
                shorter = np.exp(model._look_up(own["tail"].to_numpy(np.uint64)[example], n - 2))
            model.grams.append(keys)
            model.chances.append(np.log(chance + weight[place[example]] * shorter).astype(np.float32))
            model.contexts.append(contexts)
            model.weights.append(np.log(weight).astype(np.float32))
        return model

    def _look_up(self, keys: np.ndarray, k: int) -> np.ndarray:
        """Log probabilities of n-grams of order ``k + 1`` that the model is sure to hold, or else of an unseen character."""
        at = np.minimum(np.searchsorted(self.grams[k], keys), len(self.grams[k]) - 1)
        found = self.chances[k][at]
        found[self.grams[k][at] != keys] = -np.log(ALPHABET)
        return found

    def word_costs(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Negative log probability of each word under each language, and its number of characters with the end."""
        chars, word = _characters(words)
        hashes = [_hashes(chars, n) for n in range(1, ORDER + 1)]
        cost = np.zeros((len(chars), len(self.languages)), np.float32)
        left = np.arange(1, len(chars))
        for k in reversed(range(ORDER)):
            keys = hashes[k][left]
            at = np.minimum(np.searchsorted(self.grams[k], keys), len(self.grams[k]) - 1)
            hit = (self.grams[k][at] == keys) & (keys != 0)
            cost[left[hit]] -= self.chances[k][at[hit]]
            left, keys = left[~hit], keys[~hit]
            if k:
                context = np.where(keys != 0, hashes[k - 1][left - 1], np.uint64(0))
                at = np.minimum(np.searchsorted(self.contexts[k], context), len(self.contexts[k]) - 1)
                known = (self.contexts[k][at] == context) & (context != 0)
                cost[left[known]] -= self.weights[k][at[known]]
            else:
                cost[left] += np.log(ALPHABET) - self.weights[0][0]
        ends = np.flatnonzero(chars == 0)
        total = np.concatenate((np.zeros((1, cost.shape[1])), np.cumsum(cost, 0, dtype=np.float64)))
        return total[ends[1:] + 1] - total[ends[:-1] + 1], np.diff(ends)

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text under each language, and its number of characters (0: no letter)."""
        costs, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for rows, data, offsets in chunks(_lower(texts)):
            starts, ends, firsts = split_words(data, offsets, _LETTERS)
            codes, words = distinct_words(data, starts, ends)
            if not words:
                continue
            cost, size = self.word_costs(words)
            real = _has_letter(words)
            cost, size = cost * real[:, None], size * real
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
            n = len(offsets) - 1
            sizes[rows] = np.bincount(text, size[codes], n)
            for k in range(len(self.languages)):
                costs[rows, k] = np.bincount(text, cost[codes, k], n)
        return costs / np.maximum(sizes, 1)[:, None], sizes


def weigh_ngrams(counts: DataFrame) -> DataFrame:
    """Kneser-Ney counts of all n-grams, with those of their contexts (``total``) and how many n-grams these begin (``kinds``).

    N-grams of the highest order count by their occurrences, shorter ones by how
    many different characters come before them. Before those at the start of a
    word there is none, so they keep their occurrences.
    """
    before = counts.where("n > 1").groupBy("lang", (F.col("n") - 1).alias("n"), F.col("tail").alias("gram")).agg(F.count("*").alias("before"))
    weighed = counts.withColumnRenamed("times", "seen").join(before, ["lang", "n", "gram"], "left").withColumn("times", F.coalesce("before", "seen"))
    contexts = weighed.groupBy("lang", "n", "context").agg(F.sum("times").alias("total"), F.count("*").alias("kinds"))
    return weighed.join(contexts, ["lang", "n", "context"])


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from all rows of ``docs`` that have a text and a language, and calibrate what is rejected.

    Without any such row the model knows no language and rejects every text.
    """
    docs = in_small_batches(docs).select("text", "lang").where("text is not null and lang is not null")
    often = Window.partitionBy("lang").orderBy(F.desc("seen"), "n", "gram")
    ranked = weigh_ngrams(pin(count_ngrams(docs))).withColumn("place", F.row_number().over(often))
    kept = ranked.where(F.col("place") <= LANGUAGE_NGRAMS).select("lang", "n", "gram", "context", "tail", "times", "total", "kinds").toArrow().to_pandas()
    if not len(kept):
        return LanguageModel([], [], [], [], [])
    model = LanguageModel.fit(kept)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Batches) -> Batches:
        model = shared.value
        for batch in batches:
            entropy, size = model.cross_entropies(batch["text"])
            own = np.searchsorted(model.languages, batch["lang"].to_pylist())
            use = size >= 20
            yield pa.RecordBatch.from_arrays([pa.array(own[use].astype(np.int32)), pa.array(entropy[np.arange(len(own)), own][use])], ["k", "entropy"])

    usual = docs.mapInArrow(measure, "k int, entropy double").groupBy("k").agg(F.mean("entropy"), F.coalesce(F.stddev_pop("entropy"), F.lit(0.0))).collect()
    model.usual, model.spread = np.full((2, len(model.languages)), np.inf)
    for k, mean, deviation in usual:
        model.usual[k], model.spread[k] = mean, max(deviation, 0.05)
    shared.destroy()
    return model


def identify_language(docs: DataFrame, model: LanguageModel, *keep: Column | str) -> DataFrame:
    """The columns ``keep`` of every row, with ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the predicted language's share among all, 0 to 1. A text that is
    null or has no letter gets ``und``, score 0, and is rejected. Otherwise the
    model's nearest language stands even where the text is rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Batches) -> Batches:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            if not model.languages:
                nothing = [pa.array([x] * len(batch), t) for x, t in ((UNKNOWN, pa.string()), (0.0, pa.float64()), (True, pa.bool_()))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *nothing], [*batch.schema.names[:-1], "lang_pred", "score", "rejected"])
                continue
            entropy, size = model.cross_entropies(batch["_text"])
            best = entropy.argmin(1)
            least = entropy.min(1)
            share = 1 / np.exp((least[:, None] - entropy) * np.minimum(size, 50)[:, None]).sum(1)
            some = size > 0
            limit = model.usual[best] + REJECT_DEVIATIONS * model.spread[best] * np.maximum(1, np.sqrt(100 / np.maximum(size, 1)))
            out = batch.drop_columns(["_text"])
            yield pa.RecordBatch.from_arrays(
                [*out.columns, pa.array(names[np.where(some, best, -1)], pa.string()), pa.array(np.where(some, share, 0.0)), pa.array(~some | (least > limit))],
                [*out.schema.names, "lang_pred", "score", "rejected"])

    rows = docs.select(*keep, F.col("text").alias("_text"))
    shape = StructType(rows.schema.fields[:-1]).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return rows.mapInArrow(predict, shape)
