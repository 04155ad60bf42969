"""Token counts, token alignment and ranked search against direct calculations."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from encore.llm.lexical_search import build_index, search_index
from encore.llm.token_alignment import NO_TOKENS, Tokens, align_tokens, compose, count_links, fragment
from encore.llm.token_archive import PieceEncoder, encode_shards
from encore.llm.token_counts import token_count
from tests.llm.helpers import table, words


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


TEXTS = [
    None, "", " ", "  \n\t ", "é", "one two", "one two", "ONE  two", "日本語のテキスト。" * 40, "🎉x² ÷ 3\x0b it's  we'll\n\n", "a" * 3000,
    "<s> and <|endoftext|>end", "a literal ▁ sign", "-" * 500, "no space," * 200, *(words(k, 30) for k in range(12)), words(3, 1500), words(3, 1500) + " end",
]


@pytest.mark.parametrize("part", [100_000, 60])
@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library(spark, name, part):
    texts = [t or "" for t in TEXTS]
    if name.endswith(".model"):
        want = [len(i) for i in SentencePieceProcessor(model_file=path(name)).encode(texts)]
    else:
        want = [len(e.ids) for e in Tokenizer.from_file(path(name)).encode_batch(texts, add_special_tokens=False)]
    got = table(spark, TEXTS).select("doc_id", token_count("text", path(name), part).alias("n")).orderBy("doc_id").collect()
    assert [r.n for r in got] == want


PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Bytes by the sign that byte-level vocabularies write for them: printable ones stand for themselves.
SIGNS = {chr(k): k for k in PRINTABLE} | {chr(256 + n): k for n, k in enumerate(sorted({*range(256)} - {*PRINTABLE}))}


def aligned_by_hand(text: str | None) -> tuple[list, list, list, list]:
    """Ids of both tokenizers, groups and links of a text, byte by byte."""
    if not text:
        return [], [], [], []
    a_side, b_side = Tokenizer.from_file(path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    a_side.encode_special_tokens = True
    whole, a, b = (" " + text).encode(), a_side.encode(" " + text, add_special_tokens=False), b_side.encode(text)
    pieces = [b_side.id_to_piece(k) for k in b]
    b_bytes = [bytes([int(p[3:5], 16)]) if b_side.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(b, pieces)]
    if b"".join(b_bytes) != whole:
        return [], [], [], []
    a_of = [k for k, token in enumerate(a.tokens) for _ in token]
    assert bytes(SIGNS[s] for token in a.tokens for s in token) == whole
    b_of = [k for k, data in enumerate(b_bytes) for _ in data]
    links = list(dict.fromkeys(zip(a_of, b_of)))
    groups, own = [], ([], [])
    for at in range(len(whole)):
        for side, of, ids in zip(own, (a_of, b_of), (a.ids, b)):
            if at == 0 or of[at] != of[at - 1]:
                side.append(ids[of[at]])
        if at + 1 == len(whole) or (a_of[at + 1] != a_of[at] and b_of[at + 1] != b_of[at]):
            groups.append("|".join(",".join(map(str, side)) for side in own))
            own = ([], [])
    return a.ids, b, groups, [(a.ids[i], b[j]) for i, j in links]


@pytest.mark.parametrize("part", [50_000, 100])
def test_alignment_equals_bytes_side_by_side(spark, part):
    hand = [aligned_by_hand(t) for t in TEXTS]
    counts = Counter(pair for *_, links in hand for pair in set(links))
    highest: dict[int, int] = {}
    for (a, _), n in counts.items():
        highest[a] = max(highest.get(a, 0), n)
    want = [
        (k, len(a), len(b), len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), ";".join(groups))
        for k, (a, b, groups, links) in enumerate(hand, 1)
    ]
    aligned = align_tokens(table(spark, TEXTS), path("byte_bpe_50k.json"), path("piece_bpe_32k.model"), part_chars=part)
    assert sorted(map(tuple, count_links(aligned).collect())) == want


def test_fragments_join_in_any_order():
    random = np.random.default_rng(7)
    for _ in range(200):
        ends = [np.unique(np.append(random.integers(1, 60, random.integers(1, 25)), 60)) for _ in range(2)]
        whole = Tokens(random.integers(0, 9, len(ends[0])), ends[0], random.integers(0, 9, len(ends[1])), ends[1])
        parts, rest = [], whole
        for cut in sorted(random.integers(0, 60, 3)):
            part, rest = rest.split(cut)
            parts.append(fragment(part))
        x, y, z, last = *parts, fragment(rest)
        left, right = compose(compose(compose(x, y), z), last), compose(x, compose(y, compose(z, last)))
        assert left.closed.text == right.closed.text == fragment(whole).closed.text
        assert left.closed.n == right.closed.n == fragment(whole).closed.n
        assert left.closed.links.tolist() == right.closed.links.tolist() == fragment(whole).closed.links.tolist()
        assert compose(fragment(NO_TOKENS), left).closed.text == left.closed.text


def test_alignment_and_search_of_nothing(spark):
    none = table(spark, ["x"]).where("false")
    assert count_links(align_tokens(none, path("byte_bpe_50k.json"), path("piece_bpe_32k.model"))).count() == 0
    items = table(spark, ["some words"]).withColumnRenamed("id", "item_id")
    assert search_index(build_index(none), items).count() == 0
    assert search_index(build_index(table(spark, TEXTS)), items.where("false")).count() == 0


def ranked_by_hand(texts: list, items: list, most: int) -> list[tuple]:
    def terms(text):
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))

    docs = {k: terms(t) for k, t in enumerate(texts, 1)}
    n_docs, n_terms = sum(bool(d) for d in docs.values()), sum(d.total() for d in docs.values())
    df = Counter(t for d in docs.values() for t in d)
    out = []
    for item, text in items:
        scores = []
        for k, d in docs.items():
            m = 100 - 25 + 25 * d.total() * n_docs // n_terms
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * d[t] // (1000 * d[t] + 12 * m))
                for t, times in terms(text).items() if d[t])
            scores += [(-score, k)] if score > 0 else []
        out += [(item, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


def test_search_equals_scores_of_all(spark):
    texts = [*TEXTS, *(f"{words(k % 40, 60)} {words(9, 5)}" for k in range(900)), *[words(5, 40)] * 50]
    items = [(1, words(9, 5)), (2, words(3, 25)), (3, None), (4, "..."), (5, "ONE one ünknown"), (6, words(5, 40)), (6, words(5, 40)), (7, "日本語のテキスト")]
    rows = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(map(tuple, search_index(build_index(table(spark, texts).repartition(3)), rows, 20).collect()))
    assert got == ranked_by_hand(texts, dict(items).items(), 20)


def test_next_task_knows_the_pieces_of_the_one_before(monkeypatch):
    learned, learn = [], PieceEncoder._learn
    monkeypatch.setattr(PieceEncoder, "_learn", lambda self, keys, pieces: (learned.append(len(pieces)), learn(self, keys, pieces))[1])
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [words(501, 300), words(502, 300)]})
    first = list(encode_shards(iter([batch]), path("byte_bpe_50k.json")))
    n = len(learned)
    assert n and list(encode_shards(iter([batch]), path("byte_bpe_50k.json"))) == first
    assert len(learned) == n
