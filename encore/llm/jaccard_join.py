"""Exact Jaccard similarity join on word shingles with prefix filters under several global orders.

Two sets of sizes m and n with Jaccard similarity t or more share at least
``t / (1 + t) * (m + n)`` shingles. Under any order of all shingles, their
prefixes of ``n - ceil(t * n) + 1`` shingles therefore have one in common, and
in general so many that the rest of the sets can make up the difference. The
first order finds candidates through a shuffle on the prefix shingles; the
other orders are then tested on the candidates' prefixes alone, and only pairs
that pass under every order are verified on whole sets.

Frequent shingles (a passage that thousands of texts quote) come last in
every order. A counting sketch of the whole corpus tells them apart, the same for
all texts. It grows with the corpus up to ``MOST_CELL_BITS``, so that a bucket of texts
that meet at a rare shingle stays as small in a large corpus. A prefix
reaches its text's frequent shingles only after all its rare ones. So two texts
that meet at frequent shingles alone share nothing else, and are candidates
only if each has as many frequent shingles as a link needs. Such texts, mostly
large groups of near copies, meet at the most typical one of each bucket
first; only those that this leaves in different components are then paired, if
bitmaps of their sets allow a link: a bit that only one of them has stands for
at least one shingle that isn't shared.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.bytetext import chunks, in_small_batches, mix, shingle_fingerprints, word_fingerprints
from encore.llm.components import connected_components
from encore.runtime import pin

#: Bytes of text for each cell in a row of the counting sketch, of about six bytes a shingle, and bounds of the cells' number in bits.
BYTES_PER_CELL, LEAST_CELL_BITS, MOST_CELL_BITS = 48, 20, 25
#: Parts in which tasks send the sketch.
PARTS = 128
#: Salts of the orders that are intersected after the first one.
OTHER_ORDERS = (0x51ED270B9F1C6A55, 0x2545F4914F6CDD1D)
#: 64-bit words in the bitmap of a set.
BITMAP_WORDS = 16
#: Postings that one task sorts at once.
POSTINGS_PER_TASK = 300_000

Batches = Iterator[pa.RecordBatch]


def _cells(tokens: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Cell of each shingle in the first and in the second row."""
    first, second = tokens >> np.uint64(64 - bits), tokens >> np.uint64(64 - 2 * bits)
    return first.astype(np.int64), second.astype(np.int64) & ((1 << bits) - 1) | 1 << bits


def _frequent(common: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Which shingles are marked in both rows; ``common`` has a bit for each cell."""
    first, second = (common[c >> 3] >> (7 - (c & 7)).astype(np.uint8) & 1 for c in _cells(tokens, (4 * len(common)).bit_length() - 1))
    return (first & second).astype(bool)


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sorted distinct shingle fingerprints of each text, with its row."""
    for rows, data, offsets in chunks(texts):
        words, counts = word_fingerprints(data, offsets)
        shingles, ends = shingle_fingerprints(words, counts, size)
        for k in range(len(ends) - 1):
            yield rows.start + k, np.unique(shingles[ends[k] : ends[k + 1]])


def _needed(m, n, percent: int):
    """Fewest common shingles with which sets of these sizes are linked."""
    return -(-percent * (m + n) // (100 + percent))


def _prefix_length(n, percent: int):
    return n - -(-percent * n // 100) + (n > 0)


def _bitmap(tokens: np.ndarray) -> np.ndarray:
    bits = np.zeros(64 * BITMAP_WORDS, np.uint8)
    bits[(tokens & np.uint64(64 * BITMAP_WORDS - 1)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.int64)


def _most_shared(x: str, y: str) -> Column:
    """Upper bound on the shingles that two sets have in common.

    These are the bits in common, and those shingles of a set (``spare``) that share a bit with another one of it.
    """
    both = (F.bit_count(F.col(f"{x}.bitmap")[k].bitwiseAND(F.col(f"{y}.bitmap")[k])) for k in range(BITMAP_WORDS))
    return F.least(f"{x}.spare", f"{y}.spare") + sum(both)


def _common_cells(docs: DataFrame, size: int) -> np.ndarray:
    """Bits of the sketch's cells that have far more shingles than chance puts there, over all texts."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max((n_bytes // BYTES_PER_CELL).bit_length(), LEAST_CELL_BITS), MOST_CELL_BITS)

    def count(batches: Batches) -> Batches:
        total = np.zeros(2 << bits, np.uint8)  # one task's 255 is far above any limit
        for batch in batches:
            for _, data, offsets in chunks(batch["text"]):
                shingles, _ = shingle_fingerprints(*word_fingerprints(data, offsets), size)
                for cells in _cells(shingles, bits):
                    cells, times = np.unique(cells, return_counts=True)
                    total[cells] = np.minimum(total[cells] + times, 255)
        parts = [zlib.compress(part, 1) for part in total.reshape(PARTS, -1)]
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int32()), "counts": pa.array(parts, pa.binary())})

    def mark(parts: pa.Table) -> pa.Table:
        total = np.zeros((2 << bits) // PARTS, np.uint32)
        for counts in parts["counts"]:
            total += np.frombuffer(zlib.decompress(counts.as_buffer()), np.uint8)
        usual = total.mean()  # cells are dealt by hash, so each part is like the whole
        return pa.table({"part": parts["part"][:1], "counts": [np.packbits(total > usual + 2.5 * np.sqrt(usual) + 6).tobytes()]})

    shape = "part int, counts binary"
    marked = np.zeros((PARTS, (2 << bits) // PARTS // 8), np.uint8)
    for row in docs.select("text").mapInArrow(count, shape).groupBy("part").applyInArrow(mark, shape).collect():
        marked[row.part] = np.frombuffer(row.counts, np.uint8)
    return marked.reshape(-1)


def _prefixes(docs: DataFrame, common, size: int, percent: int) -> DataFrame:
    """Per text: set size, set fingerprint, number of frequent shingles, rare and frequent prefix shingles.

    Texts with enough frequent shingles for a link by these alone have a bitmap of their set too.
    """

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            sizes, keys = np.zeros(len(ids), np.int32), np.zeros(len(ids), np.int64)
            typical = np.zeros(len(ids), np.int32)
            rare, frequent, bitmap = ([None] * len(ids) for _ in range(3))
            for row, tokens in _sets(batch["text"], size):
                late = _frequent(common.value, tokens)
                first = tokens[~late][: _prefix_length(len(tokens), percent)]
                sizes[row], typical[row] = len(tokens), late.sum()
                keys[row] = mix(np.array([tokens.sum(dtype=np.uint64)]))[0].view(np.int64)
                rare[row] = first.view(np.int64)
                frequent[row] = tokens[late][: _prefix_length(len(tokens), percent) - len(first)].view(np.int64)
                if 100 * typical[row] >= percent * len(tokens) > 0:
                    bitmap[row] = _bitmap(tokens)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes), pa.array(keys), pa.array(typical), pa.array(rare, longs), pa.array(frequent, longs), pa.array(bitmap, longs)],
                ["doc_id", "n_shingles", "set_key", "n_typical", "rare", "frequent", "bitmap"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, n_shingles int, set_key long, n_typical int, rare array<long>, frequent array<long>, bitmap array<long>"
    )


def _pairs_in_buckets(percent: int) -> Callable[[Batches], Batches]:
    """All pairs of texts in each rare shingle's bucket, with the number of buckets they share in this task."""

    def meet(batches: Batches) -> Batches:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        token, doc, n, late = (table[c].to_numpy() for c in ("token", "doc_id", "n_shingles", "n_frequent"))
        order = np.lexsort((doc, token))
        same = token[order][1:] == token[order][:-1]
        member = np.concatenate((same, [False])) | np.concatenate(([False], same))
        order = order[member]
        token, doc, n, late = token[order], doc[order], n[order].astype(np.int64), late[order]
        found, apart = [], 1
        at = np.arange(len(token))
        while len(at := at[at < len(token) - apart]) and len(at := at[token[at] == token[at + apart]]):
            x, y = at, at + apart
            near = 100 * np.minimum(n[x], n[y]) >= percent * np.maximum(n[x], n[y])
            found.append(np.stack([doc[x], doc[y], n[x], n[y], np.minimum(late[x], late[y])], 1)[near])
            apart += 1
        if found and len(pairs := np.concatenate(found)):
            pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
            new = np.flatnonzero(np.concatenate(([True], (pairs[1:, :2] != pairs[:-1, :2]).any(1))))
            shared = np.diff(np.append(new, len(pairs)))
            columns = [pa.array(c) for c in (*pairs[new].T, shared)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "n_a", "n_b", "late", "shared"])

    return meet


def _whole_sets(docs: DataFrame, ids: DataFrame, common, size: int, percent: int) -> DataFrame:
    """Shingles of the texts in ``ids``, and their prefixes under the other orders."""

    names = ["id", "second", "third", "whole"]

    def pack(ids: pa.Array, rows: list) -> pa.RecordBatch:
        row, *sets = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([ids.take(pa.array(row, pa.int64())), *(pa.array(c, pa.binary()) for c in sets)], names)

    def write(batches: Batches) -> Batches:
        for batch in batches:
            rows, n_tokens = [], 0
            for row, tokens in _sets(batch["text"], size):
                late = _frequent(common.value, tokens)
                cuts = []
                for salt in OTHER_ORDERS:
                    order = np.lexsort((mix(tokens ^ np.uint64(salt)), late))
                    cuts.append(np.sort(tokens[order[: _prefix_length(len(tokens), percent)]]).tobytes())
                rows.append((row, *cuts, tokens.tobytes()))
                n_tokens += len(tokens)
                if n_tokens > 500_000:
                    yield pack(batch["doc_id"], rows)
                    rows, n_tokens = [], 0
            yield pack(batch["doc_id"], rows)

    return pin(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").mapInArrow(write, "id long, second binary, third binary, whole binary"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` that pass the filters of the other orders and the exact comparison."""

    def common_count(x: pa.Scalar, y: pa.Scalar) -> tuple[int, int, int]:
        x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
        both = np.concatenate((x, y))
        both.sort()
        return int((both[1:] == both[:-1]).sum()), len(x), len(y)

    def sift(batches: Batches) -> Batches:
        for batch in batches:
            keep = []
            for k in range(len(batch)):
                m, n = batch["n_a"][k].as_py(), batch["n_b"][k].as_py()
                rest = max(m - _prefix_length(m, percent), n - _prefix_length(n, percent))
                keep.append(all(common_count(batch[f"{c}_a"][k], batch[f"{c}_b"][k])[0] + rest >= _needed(m, n, percent) for c in ("second", "third")))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def verify(batches: Batches) -> Batches:
        for batch in batches:
            counts = [common_count(x, y) for x, y in zip(batch["whole_a"], batch["whole_b"])]
            yield batch.select(["a", "b"]).filter(pa.array([i >= _needed(m, n, percent) for i, m, n in counts], pa.bool_()))

    def beside(rows: DataFrame, *columns: str) -> DataFrame:
        for end in ("a", "b"):
            side = sets.select(F.col("id").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in columns))
            rows = rows.join(side, end)
        return rows

    passed = pin(beside(pairs, "second", "third").mapInArrow(sift, "a long, b long"))
    return pin(beside(passed, "whole").mapInArrow(verify, "a long, b long"))


def similar_text_components(docs: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """Components of texts linked by Jaccard similarity of their word shingles.

    Two texts are linked when the shingles they share are at least ``percent``
    per cent of all their shingles. Returns ``doc_id``, ``n_shingles`` (distinct
    shingles) and ``component_id`` (smallest id reachable by links) for every
    row of ``docs`` (``doc_id``, ``text``; other columns are ignored). Words are
    lower-cased in A-Z and split at ASCII white space. A text shorter than a
    shingle is one shingle; null texts and texts without words have none and
    stay alone. Equal sets are always linked, and one text stands for all of
    them. Ids are distinct and not null. An empty table gives an empty result.
    """
    spark, docs = docs.sparkSession, in_small_batches(docs)
    cells = _common_cells(docs, size)
    common = spark.sparkContext.broadcast(cells)
    texts = pin(_prefixes(docs, common, size, percent))
    classes = texts.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    first = pin(texts.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").select(
        "doc_id", "n_shingles", "n_typical", "rare", "frequent", "bitmap", F.size("frequent").alias("n_frequent")))

    n_postings = first.agg(F.sum(F.size("rare"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, n_postings // POSTINGS_PER_TASK + 1)
    prefix = lambda n: F.col(n) - F.ceil(F.col(n) * percent / 100) + 1
    rare = (
        first.select(F.explode("rare").alias("token"), "doc_id", "n_shingles", "n_frequent")
        .repartition(tasks, "token")
        .mapInArrow(_pairs_in_buckets(percent), "a long, b long, n_a long, n_b long, late long, shared long")
        .groupBy("a", "b", "n_a", "n_b", "late").agg(F.sum("shared").alias("shared"))
        .where(F.col("shared") + F.col("late") + F.greatest(F.col("n_a") - prefix("n_a"), F.col("n_b") - prefix("n_b"))
               >= F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent)))
        .select("a", "b", "n_a", "n_b")
    )
    rare = pin(rare)

    needed = lambda m, n: F.ceil(percent * (m + n) / (100 + percent))
    near = lambda m, n: 100 * F.least(m, n) >= percent * F.greatest(m, n)
    frequent = first.where((F.col("n_frequent") > 0) & (100 * F.col("n_typical") >= percent * F.col("n_shingles"))).select(
        "doc_id", F.col("n_shingles").cast("long").alias("n"), "n_typical", "frequent", "bitmap",
        (F.col("n_shingles") - sum(F.bit_count(F.col("bitmap")[k]) for k in range(BITMAP_WORDS))).alias("spare"))
    ids = rare.select(F.col("a").alias("doc_id")).union(rare.select("b")).union(frequent.select("doc_id")).distinct()
    sets = _whole_sets(docs, ids, common, size, percent)

    met = frequent.select(F.explode("frequent").alias("token"), "doc_id", "n", "n_typical", "bitmap", "spare")
    centre = met.groupBy("token").agg(F.max(F.struct((F.col("n_typical") / F.col("n")).alias("share"), (-F.col("doc_id")).alias("id"), "n")).alias("centre"))
    x, y, m, n = F.col("doc_id"), -F.col("centre.id"), F.col("n"), F.col("centre.n")
    typical = met.join(centre, "token").where(near(m, n) & (x != y) & (F.least(F.col("n_typical"), F.col("centre.share") * n + 0.5) >= needed(m, n))).select(
        F.least(x, y).alias("a"), F.greatest(x, y).alias("b"), F.when(x < y, m).otherwise(n).alias("n_a"), F.when(x < y, n).otherwise(m).alias("n_b")).distinct()
    links = _linked(rare.union(typical).distinct(), sets, percent)

    labels = connected_components(links)
    apart = met.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "token", "doc_id", "n", "n_typical", "bitmap", "spare", F.coalesce("component_id", "doc_id").alias("part"))
    mixed = apart.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("token")
    apart = pin(apart.join(mixed, "token", "left_semi"))
    x, y = apart.alias("x"), apart.alias("y")
    rest = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.doc_id") < F.col("y.doc_id")) & (F.col("x.part") != F.col("y.part"))
                  & near(F.col("x.n"), F.col("y.n")) & (F.least("x.n_typical", "y.n_typical") >= needed(F.col("x.n"), F.col("y.n")))
                  & (_most_shared("x", "y") >= needed(F.col("x.n"), F.col("y.n")))).select(
        F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"), F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b")).distinct()
    more = _linked(rest, sets, percent)
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    of_class = classes.join(labels, F.col("first_id") == F.col("id"), "left").select(
        "set_key", "n_shingles", F.coalesce("component_id", "first_id").alias("component_id"))
    return texts.select("doc_id", "n_shingles", "set_key").join(of_class, ["set_key", "n_shingles"], "left").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
