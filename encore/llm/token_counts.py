"""Token counts of whole texts, without keeping the tokens.

An Arrow function takes a column of texts and returns lengths only. It hands
the tokenizer batches of about the same number of bytes, whatever the number
of texts in them: long texts are cut where no token can reach across, and
their parts counted apart, so that memory doesn't grow with the longest text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from encore.llm.safe_cuts import Cut, PieceParts, piece_cut, stretches, word_cut

#: Characters of text given to the tokenizer at once, and of the longest part of a text.
BATCH_CHARS, PART_CHARS = 1_000_000, 100_000

Count = Callable[[list[str], list[bool]], list[int]]


def _never(text: str, at: int) -> int:
    return len(text)


@lru_cache(maxsize=1)
def _counter(path: str) -> tuple[Count, Cut]:
    """How to count the tokens of parts (and whether each begins its text), and where texts may be cut."""
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        encode = PieceParts(model).encode
        return lambda parts, first: [len(i) for i in encode(parts, first)], piece_cut(model)
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    rule = json.loads(tokenizer.to_str())["pre_tokenizer"] or {}
    byte_level = rule.get("type") == "ByteLevel" and rule.get("use_regex") and not rule.get("add_prefix_space")
    return lambda parts, first: [len(e) for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)], word_cut if byte_level else _never


def _lengths(texts: Iterator[str | None], n: int, count: Count, cut: Cut, part_chars: int) -> np.ndarray:
    total = np.zeros(n, np.int64)
    rows, parts, first, size = [], [], [], 0

    def add() -> None:
        np.add.at(total, rows, count(parts, first))

    for row, text in enumerate(texts):
        for start, end in stretches(text, part_chars, cut) if text else ():
            if start == end:
                continue
            if size and size + end - start > BATCH_CHARS:
                add()
                rows, parts, first, size = [], [], [], 0
            rows.append(row)
            parts.append(text[start:end])
            first.append(start == 0)
            size += end - start
    if rows:
        add()
    return total


def token_count(text: Column | str, tokenizer: str, part_chars: int = PART_CHARS) -> Column:
    """Number of tokens of each text, as the library of the tokenizer gives them; 0 for null and empty texts.

    ``tokenizer`` is the path, on every executor, of a SentencePiece BPE model
    (``.model``) or of a file for the tokenizers library (``.json``). No begin,
    end or other special tokens are added, and nothing is truncated or padded.
    Strings of special tokens inside a text count as the library takes them by
    default. Texts above ``part_chars`` characters are counted in parts; those
    for a ``.json`` file that isn't byte-level BPE are counted whole.
    """

    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count, cut = _counter(tokenizer)
        for batch in batches:
            yield pa.array(_lengths((t.as_py() for t in batch), len(batch), count, cut, part_chars))

    return F.arrow_udf(lengths, "long")(text)
