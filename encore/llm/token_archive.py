"""Token ids of a corpus in compressed shards that answer access, count and position queries.

An archive is a folder of Parquet files that Spark writes and commits. A row
is a shard: the documents' ids and token counts, in ascending order of id,
and a wavelet matrix of all their token ids. It needs no other row to be read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm.bytetext import KnownLists, Rolling, chunks, examples
from encore.llm.wavelet import WaveletMatrix

END = 0  # id after each document
SHARD_TOKENS = 2_000_000
TEXT_PER_FILE = 16_000_000
SHARD = "first_id long, n_tokens long, doc_ids array<long>, lengths array<int>, matrix binary"

Batches = Iterator[pa.RecordBatch]


class PieceEncoder:
    """Byte-level BPE of whole texts, with the ids of every piece met before at hand.

    The tokenizer first splits a text into words with the space before them,
    numbers, signs and white space; merges never cross these pieces. So numpy
    finds the pieces of many texts at once, and the tokenizer encodes each
    distinct one once. Texts with contractions, or with characters beyond
    ASCII and the accented Latin letters, go to the tokenizer whole.
    """

    LETTER, NUMBER, SIGN, SPACE, RARE = range(5)

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        kind = np.full(256, self.RARE, np.uint8)
        kind[33:127] = self.SIGN
        kind[48:58] = self.NUMBER
        kind[65:91] = kind[97:123] = self.LETTER
        kind[[9, 10, 13, 32]] = self.SPACE
        kind[0xC3:0xCA] = kind[0x80:0xC0] = self.LETTER  # U+00C0 to U+024F
        self.kind = kind
        self.known = KnownLists()

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces. Words with their space are joined, as the tokenizer splits them there again."""
        word = np.fromiter((p[0] == " " and p[1:].isalpha() for p in pieces), bool, len(pieces))
        words, rest = np.flatnonzero(word), np.flatnonzero(~word)
        ids, lengths = [], []
        for first in range(0, len(words), 1000):
            group = words[first : first + 1000]
            joined = self.tokenizer.encode("".join([pieces[k] for k in group]), add_special_tokens=False)
            lengths.append(np.bincount(np.array(joined.word_ids, np.int64), minlength=len(group)))
            ids.append(np.array(joined.ids, np.uint32))
        found = [e.ids for e in self.tokenizer.encode_batch_fast([pieces[k] for k in rest], add_special_tokens=False)]
        lengths = np.concatenate((*lengths, np.fromiter(map(len, found), np.int64, len(found))))
        ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        self.known.add(keys[np.concatenate((words, rest))], np.concatenate(ids), lengths)

    def _piece_starts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces begin, and which texts the tokenizer has to split itself."""
        kind, n = self.kind[data], len(data)
        odd = kind == self.RARE
        odd[1:] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))  # the signs for times and divided by
        odd[:-1] |= (data[:-1] == 39) & (kind[1:] == self.LETTER)
        odd[1:] |= (data[1:] >= 0x80) & (data[1:] < 0xC0) & (data[:-1] < 0xC3)
        odd_before = np.concatenate(([0], np.cumsum(odd)))
        whole = odd_before[offsets[1:]] > odd_before[offsets[:-1]]
        edge = np.zeros(n + 1, bool)
        edge[offsets] = True
        space = kind == self.SPACE
        begin = np.ones(n, bool)
        begin[1:] = (kind[1:] != kind[:-1]) & ~((data[:-1] == 32) & ~space[1:])
        begin[:-1] |= space[:-1] & ~space[1:] & ~edge[1:-1]  # the last white space before a word stands apart from the others
        return np.flatnonzero(begin | edge[:-1]), whole

    def _encode_chunk(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, whole = self._piece_starts(data, offsets)
        if whole.any():
            inside = whole[np.searchsorted(offsets, starts, "right") - 1]
            starts = np.sort(np.concatenate((starts[~inside], offsets[:-1][whole])))
        ends = np.append(starts[1:], len(data))
        codes, keys = pd.factorize(Rolling(data).of(starts, ends))
        if len(new := self.known.missing(keys)):
            self._learn(keys[new], [p.decode() for p in examples(data, starts, ends, codes, new)])
        ids, total = self.known.join(keys, codes)
        return ids, np.diff(total[np.searchsorted(starts, offsets)])

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For each run of rows: their ids one after another, and how many each text has."""
        for rows, data, offsets in chunks(texts):
            if len(data):
                yield rows, *self._encode_chunk(data, offsets)
            else:
                yield rows, np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def _shard(doc_ids: list[int], lengths: list[int], ids: list[np.ndarray], bits: int) -> pa.RecordBatch:
    tokens = np.concatenate(ids)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids[:1], pa.int64()), pa.array([len(tokens)], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
         pa.array([lengths], pa.list_(pa.int32())), pa.array([WaveletMatrix.build(tokens, bits).to_bytes()], pa.binary())],
        ["first_id", "n_tokens", "doc_ids", "lengths", "matrix"])


def encode_shards(batches: Batches, tokenizer: str) -> Batches:
    """The shards of one task. The pieces that it learns stay known to the next task of the same worker process."""
    encoder = _encoder(tokenizer)
    bits = max(16, (encoder.tokenizer.get_vocab_size() - 1).bit_length())
    doc_ids, lengths, ids, size = [], [], [], 0
    for batch in batches:
        for rows, tokens, counts in encoder.encode(batch["text"]):
            for doc_id, own in zip(batch["doc_id"][rows].to_pylist(), np.split(tokens, np.cumsum(counts)[:-1])):
                if size and size + len(own) + 1 > SHARD_TOKENS:
                    yield _shard(doc_ids, lengths, ids, bits)
                    doc_ids, lengths, ids, size = [], [], [], 0
                doc_ids.append(doc_id)
                lengths.append(len(own) + 1)
                ids += [own, np.array([END], np.uint32)]
                size += len(own) + 1
    if doc_ids:
        yield _shard(doc_ids, lengths, ids, bits)


def write_token_archive(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and write the archive to a new folder.

    ``tokenizer`` is the path of a byte-level BPE file, readable on every
    executor. Null texts count as empty and are just the end id. Documents are
    in ascending order of id over the whole archive; ids are distinct and not null.
    """

    docs = docs.select("doc_id", "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(1, total // TEXT_PER_FILE)
    docs.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id").mapInArrow(
        lambda batches: encode_shards(batches, tokenizer), SHARD).write.option("compression", "zstd").parquet(path)


def read_token_archive(spark: SparkSession, path: str) -> DataFrame:
    """The documents of an archive: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``tokens``.

    ``tokens`` are the ids with the end id, as little-endian unsigned 32-bit integers.
    """

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for k in range(len(batch)):
                tokens = WaveletMatrix.from_bytes(batch["matrix"][k].as_buffer()).tokens().astype("<u4")
                lengths = batch["lengths"][k].values
                ends = np.cumsum(lengths.to_numpy(), dtype=np.int64)
                starts = ends - lengths.to_numpy()
                data, n = tokens.tobytes(), len(ends)
                rows = pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][k].values, pa.array(batch["before"].take(pa.array([k] * n)).to_numpy() + starts), lengths.cast(pa.int64()),
                     pa.array([data[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "tokens"])
                yield from (rows.slice(i, 2000) for i in range(0, n, 2000))

    shards = spark.read.schema(SHARD).parquet(path)
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("first_id", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    return shards.join(before, "first_id").select("before", "doc_ids", "lengths", "matrix").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, tokens binary")


def token_checksums(documents: DataFrame) -> DataFrame:
    """The documents of an archive with the CRC-32 of their ids in place of the ids."""
    return documents.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
