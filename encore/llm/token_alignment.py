"""Which tokens of two tokenizers cover the same bytes, and how usual each such pair of ids is.

Both tokenizers cut a text into tokens. Where a token of each ends at the same
byte, a group closes. A stretch of a text is a :class:`Fragment`: tokens before
the first such place, whole groups, and tokens after the last one. Joining
two neighbouring fragments is associative, so the parts of a very long text are
tokenized in different tasks and joined pairwise in a tree.

Tokens of both sides that share bytes are linked. The number of documents that
hold a pair of ids linked is counted over the corpus and brought back to the
documents in blocks: each block gets the counts of its own pairs, so no task
ever holds the table of all pairs.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from encore.llm.safe_cuts import SPACE_SIGN, PieceParts, piece_cut, stretches, word_cut
from encore.llm.token_archive import PieceEncoder
from encore.runtime import pin

#: Characters of a part of a long text; shorter texts are one part.
PART_CHARS = 50_000
#: Links of the documents in a block, more only if one document has more.
BLOCK_LINKS = 2_000_000
#: Parts of a text that one task joins.
JOINED_AT_ONCE = 8

#: One row per document, and one (``whole_block``) per block with its pairs and in how many of its documents each is.
ALIGNED = "whole_block boolean, block long, doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"
COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"

Batches = Iterator[pa.RecordBatch]


class Tokens(NamedTuple):
    """Ids of both tokenizers, and the byte of the text where each token ends."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate(both) for both in zip(self, other)))

    def split(self, end: int) -> tuple[Tokens, Tokens]:
        """The tokens that end up to this byte, and those after it."""
        i, j = np.searchsorted(self.a_ends, end, "right"), np.searchsorted(self.b_ends, end, "right")
        return Tokens(self.a[:i], self.a_ends[:i], self.b[:j], self.b_ends[:j]), Tokens(self.a[i:], self.a_ends[i:], self.b[j:], self.b_ends[j:])


_NONE = np.zeros(0, np.int64)
NO_TOKENS = Tokens(_NONE, _NONE, _NONE, _NONE)


class Groups(NamedTuple):
    """Closed groups: how many they are and how many tokens they have, their links as ``a << 32 | b``, and their text.

    The text has the ids of one side, a bar, those of the other side and a semicolon for each group.
    """

    n: int
    n_a: int
    n_b: int
    links: np.ndarray
    text: bytes

    def __add__(self, other: Groups) -> Groups:
        links = np.concatenate((self.links, other.links))
        return Groups(self.n + other.n, self.n_a + other.n_a, self.n_b + other.n_b, links, self.text + other.text)


NO_GROUPS = Groups(0, 0, 0, _NONE, b"")


class Fragment(NamedTuple):
    """A stretch of a text. ``tail`` is None if no two tokens in it end together; ``head`` then has all of them."""

    head: Tokens
    closed: Groups
    tail: Tokens | None


START = Fragment(NO_TOKENS, NO_GROUPS, NO_TOKENS)


@lru_cache(maxsize=1)
def _written(n: int) -> pa.Array:
    """Each id followed by a comma, a bar and a semicolon."""
    return pa.array([f"{k}{sign}" for k in range(n) for sign in ",|;"], pa.string())


def close(tokens: Tokens) -> Groups:
    """Groups of tokens that begin and end together."""
    a, a_ends, b, b_ends = tokens
    if not len(a_ends):
        return NO_GROUPS
    ends = np.union1d(a_ends, b_ends)  # between two of them lies exactly one token of each side
    links = a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]
    a_last, b_last = np.isin(a_ends, b_ends, assume_unique=True), np.isin(b_ends, a_ends, assume_unique=True)
    a_before, b_before = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last  # groups before each token
    order = np.zeros(len(a) + len(b), np.int64)
    a_upto, b_upto = np.append(0, np.flatnonzero(a_last) + 1), np.append(0, np.flatnonzero(b_last) + 1)
    order[np.arange(len(a)) + b_upto[a_before]] = 3 * a + a_last
    order[np.arange(len(b)) + a_upto[b_before + 1]] = 3 * b + 2 * b_last
    text = pc.take(_written(max(1 << 16, 1 << int(order.max() // 3).bit_length())), pa.array(order))
    return Groups(int(a_last.sum()), len(a), len(b), links, text.buffers()[2].to_pybytes())


def fragment(tokens: Tokens) -> Fragment:
    """What the tokens of a stretch tell by themselves."""
    both = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
    if not len(both):
        return Fragment(tokens, NO_GROUPS, None)
    head, rest = tokens.split(both[0])
    inside, tail = rest.split(both[-1])
    return Fragment(head, close(inside), tail)


def compose(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two stretches, ``y`` right after ``x``. Associative."""
    seam = fragment((x.head if x.tail is None else x.tail) + y.head)
    if x.tail is not None:  # so the seam begins where two tokens end together
        seam = Fragment(x.head, x.closed, seam.head) if seam.tail is None else Fragment(x.head, x.closed + close(seam.head) + seam.closed, seam.tail)
    return seam if y.tail is None else Fragment(seam.head, seam.closed + y.closed, y.tail)


class _Pair:
    """The two tokenizers, and the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: str):
        tokenizer = Tokenizer.from_file(byte_level)
        signs = sorted(ByteLevel.alphabet())  # the 256 signs that stand for bytes; printable Latin-1 ones stand for themselves
        plain = [s for s in signs if ord(s) < 256]
        rest = sorted(set(range(256)) - {ord(s) for s in plain})
        of_sign = {s: ord(s) for s in plain} | dict(zip((s for s in signs if ord(s) >= 256), rest))
        self.a_bytes = [bytes(of_sign[s] for s in tokenizer.id_to_token(k)) for k in range(tokenizer.get_vocab_size())]
        model = SentencePieceProcessor(model_file=pieces)
        self.b_bytes = [
            bytes([int(model.id_to_piece(k)[3:5], 16)]) if model.is_byte(k) else model.id_to_piece(k).replace(SPACE_SIGN, " ").encode()
            for k in range(model.get_piece_size())
        ]
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, t), np.int64, len(t)) for t in (self.a_bytes, self.b_bytes))
        self.a, self.b, self.b_cut = PieceEncoder(byte_level), PieceParts(model), piece_cut(model)

    def tokens(self, a_texts: list[str], b_texts: list[str], first: list[bool], a_from: list[int], b_from: list[int]) -> Iterator[Tokens | None]:
        """Tokens of parts of texts that begin at these bytes; None where they don't give the text again.

        ``a_texts`` have the space that is set before a text, ``b_texts`` don't.
        """
        b_ids = self.b.encode(b_texts, first)
        row = 0
        for _, ids, counts in self.a.encode(pa.array(a_texts, pa.string())):
            for a in np.split(ids.astype(np.int64), np.cumsum(counts)[:-1]):
                b = b_ids[row]
                a_same = b"".join([self.a_bytes[k] for k in a.tolist()]) == a_texts[row].encode()
                b_same = b"".join([self.b_bytes[k] for k in b]) == (b" " * (first[row] and b_texts[row] != "") + b_texts[row].encode())
                b = np.array(b, np.int64)
                yield Tokens(a, a_from[row] + np.cumsum(self.a_sizes[a]), b, b_from[row] + np.cumsum(self.b_sizes[b])) if a_same and b_same else None
                row += 1


@lru_cache(maxsize=1)
def _pair(byte_level: str, pieces: str) -> _Pair:
    return _Pair(byte_level, pieces)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"boolean": pa.bool_(), "long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(),
             "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
    names, types = zip(*(field.split() for field in schema.split(", ")))
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names)


class _Blocks:
    """Rows of documents, and the pairs of each block of them."""

    def __init__(self, digest: bool, step: int = 1):
        """Numbers of blocks go up from the task's own number, or down from its negative."""
        self.digest, self.links, self.rows, self.step = digest, 0, [], step
        self.block = step * ((TaskContext.get().partitionId() << 32) + 1)

    def add(self, doc_id: int | None, text: Fragment | None) -> None:
        """A whole document; None if its tokens don't give its text."""
        n, n_a, n_b, links, groups = text.closed if text else NO_GROUPS
        pairs, times = np.unique(links, return_counts=True)
        groups = groups[:-1]
        written = hashlib.sha256(groups).hexdigest() if self.digest and groups else groups.decode()
        self.rows.append((False, self.block, doc_id, n_a, n_b, n, written, pairs, times.astype(np.int32)))
        self.links += len(pairs)

    def close(self) -> pa.RecordBatch:
        pairs, times = np.unique(np.concatenate([_NONE, *(r[7] for r in self.rows)]), return_counts=True)
        out = _batch([*self.rows, (True, self.block, None, None, None, None, None, pairs, times.astype(np.int32))], ALIGNED)
        self.block, self.links, self.rows = self.block + self.step, 0, []
        return out


def _runs(batch: pa.RecordBatch, size: int = 1_000_000) -> Iterator[list[dict]]:
    """Rows of a batch in runs of about a million characters."""
    run, total = [], 0
    for k in range(len(batch)):
        run.append({name: column[k].as_py() for name, column in zip(batch.schema.names, batch.columns)})
        total += len(run[-1]["text"])
        if total > size:
            yield run
            run, total = [], 0
    if run:
        yield run


def _cut_parts(doc: dict, pair: _Pair, part_chars: int) -> Iterator[tuple]:
    """The parts of a long text; each tokenizer has its own cuts."""
    text, a_from, b_from = doc["text"], 0, 0
    sides = zip(stretches(text, part_chars, word_cut), stretches(text, part_chars, pair.b_cut))
    for part, ((a, a_end), (b, b_end)) in enumerate(sides):
        a_text, b_text = " " * (part == 0) + text[a:a_end], text[b:b_end]
        yield doc["row"], doc["doc_id"], part, a_from, a_text, b_from, b_text
        a_from += len(a_text.encode())
        b_from += len(b_text.encode()) + (part == 0)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, digest: bool = False, part_chars: int = PART_CHARS) -> DataFrame:
    """Align the tokens of every text and write the result to the shared scratch folder.

    ``byte_level`` is a byte-level BPE file of the tokenizers library, ``pieces``
    a SentencePiece BPE model with byte fallback; every executor can read them.
    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The first
    tokenizer gets each text with a space before it, as the second one sets that
    itself; strings of special tokens are plain text. Null and empty texts have
    no tokens, nor have those that the tokens of either side don't give again,
    such as texts with a literal U+2581.

    Rows are those of ``ALIGNED``. ``groups`` has the ids of each group, as in
    ``5,6|9;7|2,3``, or with ``digest`` the SHA-256 of that in hexadecimal; it is
    empty for texts without tokens. Texts above ``part_chars`` characters are
    tokenized in parts by several tasks. Every row of ``docs`` gives one
    row, also where ids are null or repeated.
    """

    def align(batches: Batches) -> Batches:
        pair, blocks = _pair(byte_level, pieces), _Blocks(digest)
        for batch in batches:
            for run in _runs(batch):
                texts, n = [r["text"] for r in run], len(run)
                found = pair.tokens([" " * (t != "") + t for t in texts], texts, [True] * n, [0] * n, [0] * n)
                for row, tokens in zip(run, found):
                    blocks.add(row["doc_id"], compose(START, fragment(tokens)) if tokens else None)
                    if blocks.links > BLOCK_LINKS:
                        yield blocks.close()
        if blocks.rows:
            yield blocks.close()
        pair.a.known.clear()

    def cut(batches: Batches) -> Batches:
        pair = _pair(byte_level, pieces)
        for batch in batches:
            for run in _runs(batch):
                yield _batch([part for doc in run for part in _cut_parts(doc, pair, part_chars)], parts_shape)

    def read_parts(batches: Batches) -> Batches:
        pair = _pair(byte_level, pieces)
        for batch in batches:
            columns = {name: column.to_pylist() for name, column in zip(batch.schema.names, batch.columns)}
            first = [p == 0 for p in columns["part"]]
            found = pair.tokens(columns["a_text"], columns["b_text"], first, columns["a_from"], columns["b_from"])
            values = [pickle.dumps(fragment(t)) if t else None for t in found]
            yield _batch(list(zip(columns["row"], columns["doc_id"], columns["part"], values)), fragments_shape)

    def join(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        whole = None
        if not parts["value"].null_count:
            first, *rest = (pickle.loads(v.as_py()) for v in parts["value"])
            for part in rest:
                first = compose(first, part)
            whole = pickle.dumps(first)
        row = (parts["row"][0].as_py(), parts["doc_id"][0].as_py(), parts["part"][0].as_py() // JOINED_AT_ONCE, whole)
        return pa.Table.from_batches([_batch([row], fragments_shape)])

    def finish(batches: Batches) -> Batches:
        blocks = _Blocks(digest, -1)
        for batch in batches:
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["value"].to_pylist()):
                blocks.add(doc_id, compose(START, pickle.loads(value)) if value else None)
                yield blocks.close()

    parts_shape = "row string, doc_id long, part int, a_from long, a_text string, b_from long, b_text string"
    fragments_shape = "row string, doc_id long, part int, value binary"
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > part_chars
    short = docs.where(~is_long).mapInArrow(align, ALIGNED)
    long_texts = pin(docs.where(is_long).withColumn("row", F.expr("uuid()")))
    parts = pin(long_texts.mapInArrow(cut, parts_shape).repartition("row", "part").mapInArrow(read_parts, fragments_shape))
    while not parts.where("part > 0").isEmpty():
        parts = pin(parts.groupBy("row", F.floor(F.col("part") / JOINED_AT_ONCE)).applyInArrow(join, fragments_shape))
    return pin(short.union(parts.mapInArrow(finish, ALIGNED)))


def count_links(aligned: DataFrame) -> DataFrame:
    """How usual the links of each document of ``align_tokens`` are, with the columns of ``COUNTED``.

    A pair of ids counts once for every document that holds it linked.
    ``count_sum`` adds up the counts of all links of a document; ``n_best`` is the
    number of those whose count is the highest that their first id has with
    any id, ties included.
    """

    def score(docs: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("pair")
        pair, n, best = (counts[c].to_numpy() for c in ("pair", "n", "best"))
        rows = []
        for d in docs.to_pylist():
            at, times = np.searchsorted(pair, np.array(d["pairs"], np.int64)), np.array(d["times"], np.int64)
            n_best, total = times[n[at] == best[at]].sum(), (times * n[at]).sum()
            rows.append((d["doc_id"], d["n_a"], d["n_b"], d["n_groups"], int(times.sum()), int(n_best), int(total), d["groups"]))
        return pa.Table.from_batches([_batch(rows, COUNTED)])

    held = aligned.where("whole_block").select("block", F.explode(F.arrays_zip("pairs", "times")).alias("of")).select(
        F.col("block").alias("holder"), F.col("of.pairs").alias("pair"), F.col("of.times").alias("n_docs"))
    counts = held.groupBy("pair").agg(F.sum("n_docs").alias("n"))
    counts = counts.withColumn("best", F.max("n").over(Window.partitionBy(F.shiftright("pair", 32))))
    own = held.select("holder", "pair").join(counts, "pair")
    return aligned.where("not whole_block").groupBy("block").cogroup(own.groupBy("holder")).applyInArrow(score, COUNTED)
