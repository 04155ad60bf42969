"""Exact removal of passages that repeat anywhere in a corpus, by a depth-limited radix sort of suffixes.

Every position of a text starts a suffix. Sorted by their first ``depth``
bytes only, equal suffixes are exactly the repeated windows. The sort goes by
most-significant-digit passes in which groups of one leave at once:

1. The first digit is an anchor, the stretch of ``FIRST_DIGIT`` bytes with the
   smallest fingerprint in the window. Equal windows have equal anchors at
   equal places. Neighbouring windows mostly share theirs, so one record
   stands for a run of about 60 suffixes.
2. The second digit is the fingerprint of all bytes of a run. Runs that are
   equal as a whole are repeated in every window.
3. Runs with a common anchor that differ somewhere are sorted window by window
   in passes of ``DIGIT`` bytes each.

A task settles repeats among its own texts before the shuffle and sends one
record for all of them, so a group of copies of any size arrives as one
record for each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.bytetext import Rolling, chunks, mix
from encore.runtime import pin

FIRST_DIGIT, DIGIT = 48, 40
#: Runs, or windows, that one task sorts at once.
RUNS_PER_TASK, WINDOWS_PER_TASK = 400_000, 1_000_000

Batches = Iterator[pa.RecordBatch]
RUN = "anchor long, run long, doc_id long, first int, shift int, n int, known boolean"


def suffix_runs(data: np.ndarray, offsets: np.ndarray, depth: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring suffixes of at least ``depth`` bytes that share their anchor.

    ``text`` is the row, ``first`` the run's first suffix within the text,
    ``shift`` the way from there to the anchor, ``n`` the number of suffixes.
    """
    rolling = Rolling(data)
    grams = rolling.windows(FIRST_DIGIT)
    place = np.uint64(0xFFFFFFFF)
    lowest = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    have, span = 1, depth - FIRST_DIGIT + 1
    while have < span and len(lowest):  # the lowest of twice as many places each time
        step = min(have, span - have)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        have += step
    inside = np.zeros(len(data) + 1, np.int64)
    long = np.diff(offsets) >= depth
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - depth + 1] -= 1
    start = np.flatnonzero(np.cumsum(inside)[: len(lowest)])
    anchor = (lowest[start] & place).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
    new = np.flatnonzero(new)
    first, anchor, n = start[new], anchor[new], np.diff(np.append(new, len(start)))
    text = np.searchsorted(offsets, first, "right") - 1
    return {"anchor": grams[anchor].view(np.int64), "run": rolling.of(first, first + n - 1 + depth).view(np.int64),
            "text": text, "first": first - offsets[text], "shift": anchor - first, "n": n}


def _same_as_before(*columns: np.ndarray) -> np.ndarray:
    same = np.ones(len(columns[0]), bool)
    same[:1] = False
    for c in columns:
        same[1:] &= c[1:] == c[:-1]
    return same


def _settle(batches: Batches, depth: int) -> Batches:
    """Runs of a task's texts: one of each kind to be compared further, and all those already known to repeat."""
    parts = []
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for rows, data, offsets in chunks(batch["text"]):
            runs = suffix_runs(data, offsets, depth)
            parts.append([runs["anchor"], runs["run"], ids[rows][runs["text"]], *(runs[c].astype(np.int32) for c in ("first", "shift", "n"))])
    if not parts:
        return
    runs = [np.concatenate(c) for c in zip(*parts)]
    order = np.lexsort((runs[1], runs[0]))
    runs = [c[order] for c in runs]
    again = _same_as_before(runs[0], runs[1])
    repeated = again.copy()
    repeated[:-1] |= again[1:]
    # Settled runs only pass through the shuffle; their text's id spreads them evenly.
    runs[0] = np.where(again, mix(runs[2].astype(np.uint64) + runs[3].astype(np.uint64)).view(np.int64), runs[0])
    names = ["anchor", "run", "doc_id", "first", "shift", "n", "known"]
    runs[4] = np.where(again, -1, runs[4]).astype(np.int32)
    table = pa.table([pa.array(c) for c in (*runs, repeated)], names=names)
    yield from table.to_batches(max_chunksize=200_000)


def _compare_runs(batches: Batches) -> Batches:
    """Second pass: runs equal as a whole are known to repeat; differing runs of one anchor stay for the third.

    Leaves out runs that can't repeat. ``shift`` is -1 where nothing is left to compare.
    """
    batches = list(batches)
    if not sum(map(len, batches)):
        return
    table = pa.Table.from_batches(batches)
    settled = table.filter(pa.compute.less(table["shift"], 0))
    table = table.filter(pa.compute.greater_equal(table["shift"], 0))
    anchor, run, known = (table[c].to_numpy() for c in ("anchor", "run", "known"))
    order = np.lexsort((run, anchor))
    anchor, run, known = anchor[order], run[order], known[order].copy()
    again, group = _same_as_before(anchor, run), np.cumsum(~_same_as_before(anchor)) - 1
    known |= again
    known[:-1] |= again[1:]
    kinds = np.bincount(group, ~again) if len(group) else np.zeros(0)
    further = (kinds[group] > 1) & ~again
    shift = np.where(further, table["shift"].to_numpy()[order], -1).astype(np.int32)
    table = table.take(pa.array(order)).drop_columns(["known", "shift"])
    table = table.append_column("shift", pa.array(shift)).append_column("known", pa.array(known)).select(settled.column_names)
    yield from pa.concat_tables([settled, table.filter(pa.array(known | further))]).combine_chunks().to_batches(max_chunksize=200_000)


def repeated_windows(data: np.ndarray, starts: np.ndarray, group: np.ndarray, depth: int) -> np.ndarray:
    """Which of the suffixes of ``data`` at ``starts`` equal another one of their group in the first ``depth`` bytes."""
    rolling, left = Rolling(data), np.arange(len(starts))
    for done in range(0, depth, DIGIT):
        digit = rolling.of(starts[left] + done, starts[left] + min(done + DIGIT, depth))
        order = np.lexsort((digit, group))
        same = _same_as_before(group[order], digit[order])
        group = np.cumsum(~same)
        twin = same.copy()
        twin[:-1] |= same[1:]
        left, group = left[order][twin], group[twin]
    found = np.zeros(len(starts), bool)
    found[left] = True
    return found


def _compare_windows(batches: Batches, depth: int) -> Batches:
    """Third pass, over differing runs with a common anchor and their bytes."""
    batches = list(batches)
    if not sum(map(len, batches)):
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    table = table.take(pa.compute.sort_indices(table["anchor"]))
    anchors = table["anchor"].to_numpy()
    first = 0
    while first < len(table):  # whole anchors, about 250,000 windows at once
        last = int(np.searchsorted(anchors, anchors[min(first + 4_000, len(table) - 1)], "right"))
        part = table.slice(first, last - first).combine_chunks()
        first = last
        anchor, n, shift, known = (part[c].to_numpy() for c in ("anchor", "n", "shift", "known"))
        spans = part["span"].chunk(0).cast(pa.large_binary())
        base = np.frombuffer(spans.buffers()[1], np.int64)[spans.offset : spans.offset + len(spans)]
        data = np.frombuffer(spans.buffers()[2], np.uint8)
        row = np.repeat(np.arange(len(part)), n)
        step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        group = np.cumsum(~_same_as_before(anchor))[row] * (2 * depth) + shift[row] - step
        found = repeated_windows(data, base[row] + step, group, depth) & ~known[row]
        row, step = row[found], step[found]
        new = np.flatnonzero(~(_same_as_before(row) & _same_as_before(step - np.arange(len(step)))))
        yield pa.RecordBatch.from_arrays(
            [pa.array(part["doc_id"].to_numpy()[row[new]]), pa.array((part["first"].to_numpy()[row[new]] + step[new]).astype(np.int32)), pa.array(np.diff(np.append(new, len(row))).astype(np.int32))],
            ["doc_id", "first", "n"])


def _cut_spans(batches: Batches, depth: int) -> Batches:
    for batch in batches:
        texts, rows, spans, runs = batch["text"], [], [], batch["runs"]
        for k in range(len(batch)):
            text = texts[k].as_buffer()
            for run in runs[k].as_py():
                rows.append((batch["doc_id"][k].as_py(), *(run[c] for c in ("anchor", "first", "shift", "n", "known"))))
                spans.append(text[run["first"] : run["first"] + run["n"] - 1 + depth])
        columns = list(zip(*rows)) or [()] * 6
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_())
        yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(columns, kinds)), pa.array(map(bytes, spans), pa.binary())],
                                         ["doc_id", "anchor", "first", "shift", "n", "known", "span"])


def _remove(batches: Batches, depth: int) -> Batches:
    for batch in batches:
        kept, sizes, removed, spans = [], [], [], []
        for text, cuts in zip(batch["text"], batch["cuts"]):
            data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_py()) else np.zeros(0, np.uint8)
            gone = np.zeros(len(data) + 1, np.int32)
            if cuts.is_valid:
                first, n = (cuts.values.field(c).to_numpy().astype(np.int64) for c in ("first", "n"))
                np.add.at(gone, first, 1)
                np.add.at(gone, first + n - 1 + depth, -1)
            gone = np.cumsum(gone)[:-1] > 0
            kept.append(data[~gone].tobytes())
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.concatenate(([False], gone[:-1]))).sum()) if len(gone) else 0)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_spans(docs: DataFrame, depth: int = 200) -> DataFrame:
    """Remove each byte covered by a ``depth``-byte string that also starts anywhere else in the corpus.

    Works on the UTF-8 bytes of whole texts of ``docs`` (``doc_id``, ``text``;
    other columns are ignored). Strings never cross texts, may overlap, and are
    judged on the input. Returns for every row ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed stretches) and ``kept`` (the other
    bytes joined, which may cut a character in two). A null text counts as
    empty; texts shorter than ``depth`` stay whole. Ids are distinct and not
    null. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    cores = docs.sparkSession.sparkContext.defaultParallelism
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(cores, total // (60 * RUNS_PER_TASK) + 1)
    runs = pin(docs.mapInArrow(lambda b: _settle(b, depth), RUN).repartition(tasks, "anchor").mapInArrow(_compare_runs, RUN))

    differ = runs.where("shift >= 0")
    windows = differ.agg(F.sum("n")).first()[0] or 0
    tasks = max(cores, windows // WINDOWS_PER_TASK + 1)
    of_text = differ.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "shift", "n", "known")).alias("runs"))
    single = (
        docs.join(of_text, "doc_id")
        .mapInArrow(lambda b: _cut_spans(b, depth), "doc_id long, anchor long, first int, shift int, n int, known boolean, span binary")
        .repartition(tasks, "anchor")
        .mapInArrow(lambda b: _compare_windows(b, depth), "doc_id long, first int, n int")
    )
    cuts = runs.where("known").select("doc_id", "first", "n").union(single).groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("cuts"))
    return docs.join(cuts, "doc_id", "left").mapInArrow(
        lambda b: _remove(b, depth), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def digest(kept: DataFrame) -> DataFrame:
    """The result with the SHA-256 of the remaining bytes in place of the bytes."""
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
