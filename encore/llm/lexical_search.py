"""Ranked search for words over a corpus, by intervals of documents with known highest scores.

The index is a table of shards. A shard has some documents in ascending order
of id, and for each of their terms a posting list: in which documents it
occurs and how often. A search builds range-maximum tables over the impacts in
these lists. For any interval of documents they give each query term's highest
impact in two look-ups, and the sum of these bounds the scores in the interval.
The search takes the most promising intervals first, scores the document of
maximum impact in each, splits the interval there, and stops when no remaining
one can hold a better document than those found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.bytetext import Rolling, chunks, split_words
from encore.runtime import pin

#: Bytes of text in a shard, more only if one document is longer.
SHARD_BYTES = 16_000_000
#: Terms of the queries that are sent to all tasks at once; more queries take more passes over the index.
QUERY_TERMS = 500_000
#: Intervals split at once, and postings up to which an interval is scored outright.
SPLIT_AT_ONCE, FEW_POSTINGS = 64, 400

INDEX = "n_docs long, n_terms long, doc_ids binary, lengths binary, terms binary, starts binary, places binary, times binary"

Batches = Iterator[pa.RecordBatch]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_TERM = np.zeros(256, bool)
_IN_TERM[48:58] = _IN_TERM[65:91] = _IN_TERM[97:123] = _IN_TERM[128:] = True


def _terms(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For runs of rows: 64-bit fingerprints of all terms one after another, and each text's first."""
    for rows, data, offsets in chunks(texts):
        if not len(data):
            yield rows, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
            continue
        data = _LOWER[data]
        starts, ends, firsts = split_words(data, offsets, _IN_TERM)
        yield rows, Rolling(data).of(starts, ends), firsts


def _shard(doc_ids: list[np.ndarray], terms: list[np.ndarray], lengths: list[np.ndarray]) -> pa.RecordBatch:
    ids, n = np.concatenate(doc_ids), np.concatenate(lengths)
    place = np.empty(len(ids), np.int64)
    place[order := np.argsort(ids, kind="stable")] = np.arange(len(ids))
    vocabulary, term = np.unique(np.concatenate(terms), return_inverse=True)
    posting, times = np.unique(term * len(ids) + np.repeat(place, n), return_counts=True)
    starts = np.searchsorted(posting, np.arange(len(vocabulary) + 1) * len(ids))
    columns = (ids[order], n[order], vocabulary, starts, (posting % len(ids)).astype(np.int32), times.astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array([int((n > 0).sum())]), pa.array([int(n.sum())]), *(pa.array([c.tobytes()], pa.binary()) for c in columns)],
        [field.split()[0] for field in INDEX.split(", ")])


def build_index(docs: DataFrame) -> DataFrame:
    """Index of the terms of all texts, written to the shared scratch folder.

    A term is a longest run of ASCII letters and digits and characters beyond
    ASCII, A-Z lower-cased. ``docs`` has ``doc_id`` and ``text``; other columns
    are ignored. Null texts have no terms. Rows without an id take no part; each row
    of a repeated id is a document of its own.
    """

    def index(batches: Batches) -> Batches:
        ids, terms, lengths, size = [], [], [], 0
        for batch in batches:
            for rows, found, firsts in _terms(batch["text"]):
                ids.append(batch["doc_id"][rows].to_numpy())
                terms.append(found)
                lengths.append(np.diff(firsts))
                size += batch["n_bytes"][rows].to_numpy().sum()
                if size > SHARD_BYTES:
                    yield _shard(ids, terms, lengths)
                    ids, terms, lengths, size = [], [], [], 0
        if ids:
            yield _shard(ids, terms, lengths)

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return pin(rows.withColumn("n_bytes", F.octet_length("text").cast("long")).mapInArrow(index, INDEX))


class Query(NamedTuple):
    """Places of the query's distinct terms in the vocabulary of all queries, and their weights times their repeats."""

    number: int
    terms: np.ndarray
    weights: np.ndarray


class Best:
    """The best documents found so far: highest score first, equal scores by ascending id."""

    def __init__(self, most: int):
        self.most = most
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
        order = np.lexsort((ids, -scores))[: self.most]
        order = order[scores[order] > 0]
        self.scores, self.ids = scores[order], ids[order]

    def may_gain(self, bounds: np.ndarray, lowest_ids: np.ndarray) -> np.ndarray:
        """Whether a document with such a score and id would be one of the best."""
        if len(self.scores) < self.most:
            return bounds > 0
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & (lowest_ids < self.ids[-1]))


class Shard:
    """The posting lists of some terms, with a range-maximum table over their impacts.

    ``top[k][i]`` is the place of the highest of the ``2**k`` impacts from ``i``,
    the first of equal ones.
    """

    def __init__(self, row: dict, vocabulary: np.ndarray, n_docs: int, n_terms: int):
        columns = {name: np.frombuffer(row[name], kind) for name, kind in (
            ("doc_ids", np.int64), ("lengths", np.int64), ("terms", np.uint64), ("starts", np.int64), ("places", np.int32), ("times", np.int32))}
        self.ids = columns["doc_ids"]
        at = np.minimum(np.searchsorted(columns["terms"], vocabulary), max(len(columns["terms"]) - 1, 0))
        known = columns["terms"][at] == vocabulary if len(columns["terms"]) else np.zeros(len(vocabulary), bool)
        sizes = np.zeros(len(vocabulary), np.int64)
        sizes[known] = columns["starts"][at[known] + 1] - columns["starts"][at[known]]
        self.starts = np.concatenate(([0], np.cumsum(sizes)))
        own = np.repeat(columns["starts"][at] - self.starts[:-1], sizes) + np.arange(self.starts[-1]) if known.any() else np.zeros(0, np.int64)
        self.places, times = columns["places"][own].astype(np.int64), columns["times"][own].astype(np.int64)
        self.keys = np.repeat(np.arange(len(vocabulary)), sizes) * len(self.ids) + self.places
        norm = 75 + 25 * columns["lengths"][self.places] * n_docs // max(n_terms, 1)
        self.impacts = 1_000_000_000 * times // (1000 * times + 12 * norm)
        self.top = [np.arange(len(own), dtype=np.int32)]
        while 2 << len(self.top) - 1 <= sizes.max(initial=0):
            half = 1 << len(self.top) - 1
            left, right = self.top[-1][:-half], self.top[-1][half:]
            self.top.append(np.where(self.impacts[left] >= self.impacts[right], left, right))
        self.top = np.stack([np.pad(level, (0, len(own) - len(level))) for level in self.top])

    def _highest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Place of the highest impact of each range; any place for an empty one."""
        size = np.maximum(end - start, 1)
        level = np.frexp(size.astype(np.float64))[1] - 1
        start = np.minimum(start, len(self.impacts) - 1)
        left, right = self.top[level, start], self.top[level, np.maximum(end - (1 << level), start)]
        return np.where(self.impacts[left] >= self.impacts[right], left, right)

    def _score_all(self, start: np.ndarray, end: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents in these posting ranges (a row per interval, a column per term), and their scores."""
        size = (end - start).ravel()
        posting = np.repeat(start.ravel() - np.cumsum(size) + size, size) + np.arange(size.sum())
        places, at = np.unique(self.places[posting], return_inverse=True)
        scores = np.zeros(len(places), np.int64)
        np.add.at(scores, at, self.impacts[posting] * np.repeat(np.broadcast_to(weights, start.shape).ravel(), size))
        return places, scores

    def search(self, query: Query, best: Best) -> None:
        """Add the shard's best documents to those found in others."""
        some = self.starts[query.terms + 1] > self.starts[query.terms]
        terms, weights = query.terms[some], query.weights[some]
        start, end = self.starts[terms][None], self.starts[terms + 1][None]  # a row per interval
        first = np.zeros(1, np.int64)  # place of its first document
        bound = np.full(1, np.iinfo(np.int64).max) if len(terms) else np.zeros(1, np.int64)
        while len(keep := np.flatnonzero(best.may_gain(bound, self.ids[first]))):
            order = keep[np.argsort(-bound[keep], kind="stable")]
            now, later = order[:SPLIT_AT_ONCE], order[SPLIT_AT_ONCE:]
            a, z, at = start[now], end[now], first[now]
            few = (z - a).sum(1) <= FEW_POSTINGS
            if few.any():
                places, scores = self._score_all(a[few], z[few], weights)
                best.add(scores, self.ids[places])
                a, z, at = a[~few], z[~few], at[~few]
            highest = self._highest(a, z)
            impact = np.where(z > a, self.impacts[highest] * weights if len(weights) else 0, 0)
            split = self.places[highest[np.arange(len(a)), impact.argmax(1)]] if len(a) else at
            middle = np.searchsorted(self.keys, terms * len(self.ids) + split[:, None])
            has = middle < z
            has[has] = self.places[middle[has]] == np.broadcast_to(split[:, None], has.shape)[has]
            scores = np.where(has, self.impacts[np.minimum(middle, len(self.impacts) - 1)] * weights, 0).sum(1)
            best.add(scores, self.ids[split])
            a, z = np.concatenate((a, middle + has)), np.concatenate((middle, z))
            at = np.concatenate((at, np.minimum(split + 1, len(self.ids) - 1)))
            own = np.where(z > a, self.impacts[self._highest(a, z)] * weights, 0).sum(1)
            start, end = np.concatenate((start[later], a)), np.concatenate((end[later], z))
            first, bound = np.concatenate((first[later], at)), np.concatenate((bound[later], own))


def _query_blocks(items: DataFrame) -> Iterator[list[tuple[int, np.ndarray, np.ndarray]]]:
    """Ids of the items with their distinct terms and these terms' repeats, in blocks of a bounded number of terms."""

    def read(batches: Batches) -> Batches:
        for batch in batches:
            for rows, terms, firsts in _terms(batch["text"]):
                own = [t.view(np.int64) for t in np.split(terms, firsts[1:-1])]
                yield pa.RecordBatch.from_arrays([batch["item_id"][rows], pa.array(own, pa.list_(pa.int64()))], ["item_id", "terms"])

    block, size = [], 0
    texts = items.select(F.col("item_id").cast("long"), "text").distinct()
    for row in texts.mapInArrow(read, "item_id long, terms array<long>").toLocalIterator():
        terms, times = np.unique(np.array(row.terms, np.int64).view(np.uint64), return_counts=True)
        if block and size + len(terms) > QUERY_TERMS:
            yield block
            block, size = [], 0
        block.append((row.item_id, terms, times))
        size += len(terms)
    if block:
        yield block


def _search_block(index: DataFrame, block: list, n_docs: int, n_terms: int, most: int) -> DataFrame:
    """The best documents of each task for each item of a block, as ``query, item_id, doc_id, score``."""
    context = index.sparkSession.sparkContext
    vocabulary = np.unique(np.concatenate([terms for _, terms, _ in block]))
    sent = context.broadcast(vocabulary)

    def holders(batches: Batches) -> Batches:
        total = np.zeros(len(sent.value), np.int64)
        for batch in batches:
            for terms, starts in zip(batch["terms"], batch["starts"]):
                terms, n = np.frombuffer(terms.as_buffer(), np.uint64), np.diff(np.frombuffer(starts.as_buffer(), np.int64))
                _, ours, theirs = np.intersect1d(sent.value, terms, assume_unique=True, return_indices=True)
                total[ours] += n[theirs]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    df = np.zeros(len(vocabulary), np.int64)
    for row in index.select("terms", "starts").mapInArrow(holders, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        df[row.term] = row.n
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
    places = [np.searchsorted(vocabulary, terms) for _, terms, _ in block]
    queries = context.broadcast([Query(k, at, weights[at] * times) for k, (at, (_, _, times)) in enumerate(zip(places, block))])

    def search(batches: Batches) -> Batches:
        best = [Best(most) for _ in queries.value]
        for batch in batches:
            for k in range(len(batch)):
                shard = Shard({name: batch[name][k].as_buffer() for name in batch.schema.names}, sent.value, n_docs, n_terms)
                for query in queries.value if len(shard.impacts) else ():
                    shard.search(query, best[query.number])
        for number, found in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array([number] * len(found.ids), pa.int64()), pa.array(found.ids), pa.array(found.scores)], ["query", "doc_id", "score"])

    found = index.drop("n_docs", "n_terms").mapInArrow(search, "query long, doc_id long, score long")
    of_query = index.sparkSession.createDataFrame([(k, item_id) for k, (item_id, _, _) in enumerate(block)], "query long, item_id long")
    by_rank = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= most)
    return pin(ranked.join(of_query, "query").select("item_id", "rank", "doc_id", "score"))


def search_index(index: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` highest-scoring documents of each item, as ``item_id, rank, doc_id, score``.

    ``items`` has ``item_id`` and ``text``. With N documents that have terms, L
    terms in all, df documents with a term, tf of it in a document of n terms:
    a term weighs ``floor(1000 ln((2N + 2) / (2df + 1)))``, times its repeats in the
    item, and adds that times ``1000000000 tf div (1000 tf + 12 m)``, where ``m`` is
    ``75 + 25nN div L``. Only scores above 0 count; equal ones are ranked by
    ascending id. Equal rows of ``items`` are one; different texts under one id
    are ranked apart. Items without terms, null texts among them, find nothing.
    """
    spark = index.sparkSession
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _query_blocks(items) if n_docs else ():
        result = result.union(_search_block(index, block, n_docs, n_terms, most))
    return result
