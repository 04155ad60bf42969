"""Corpus operators against brute force, round trips and small planted cases."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from encore.llm.components import connected_components
from encore.llm.decontaminate import PassageIndex, fewest_edits, find_benchmark_passages
from encore.llm.jaccard_join import similar_text_components
from encore.llm.piece_transducer import encode_pieces
from encore.llm.repeated_spans import digest, remove_repeated_spans
from encore.llm.site_lines import drop_repeated_lines
from encore.llm.token_archive import read_token_archive, token_checksums, write_token_archive
from encore.llm.wavelet import WaveletMatrix
from tests.llm.helpers import table, words


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


BASE = words(1, 120)
ODD = [None, "", "  \n\t ", "é", "one two", "ONE  two", "日本語 テキスト\x0b🎉", "it's  we'll \n\n x² ÷ 3", "a" * 5000, "word " * 900]
TEXTS = [
    *ODD, BASE, BASE, BASE.upper(), BASE.replace(BASE.split()[60], "changed"), words(2, 80) + " " + BASE[:300] + " " + words(3, 80),
    words(4, 2000), words(4, 2000) + " end", words(5, 6), words(5, 6) + " more", *(f"{BASE} {words(50 + k, 4)}" for k in range(60)),
]


def shingles(text: str | None) -> set:
    lowered = re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode())
    found = re.findall(rb"[^\x20\x09-\x0D]+", lowered)
    return {tuple(found[k : k + 5]) for k in range(len(found) - 4)} or ({tuple(found)} if found else set())


def test_similar_texts_equal_all_pairs(spark):
    sets = {k: shingles(t) for k, t in enumerate(TEXTS, 1)}
    label = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_text_components(table(spark, TEXTS)).collect()}
    assert got == {k: (len(s), label[k]) for k, s in sets.items()}


def test_repeated_spans_equal_all_windows(spark):
    data = {k: (t or "").encode() for k, t in enumerate(TEXTS, 1)}
    times: dict[bytes, int] = {}
    for d in data.values():
        for k in range(len(d) - 199):
            times[d[k : k + 200]] = times.get(d[k : k + 200], 0) + 1
    want = {}
    for k, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 199):
            if times[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(c for c, g in zip(d, gone) if not g)
        want[k] = (len(d), int(gone.sum()), int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if len(d) else 0, hashlib.sha256(kept).hexdigest())
    got = digest(remove_repeated_spans(table(spark, TEXTS))).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want


def test_token_archive_equals_plain_encoding(spark, tmp_path):
    path = str(tmp_path / "archive")
    write_token_archive(table(spark, TEXTS).orderBy("text"), path, tokenizer("byte_bpe_50k.json"))
    got = sorted(token_checksums(read_token_archive(spark, path)).collect())
    plain, start, want = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), 0, []
    for k, t in enumerate(TEXTS, 1):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((k, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == want


def test_wavelet_matrix_answers_as_the_sequence():
    ids = np.random.default_rng(3).choice([0, 1, 7, 300, 50_256, 65_535], 3000)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert (matrix.tokens() == ids).all() and len(matrix) == 3000
    assert [matrix[k] for k in range(0, 3000, 97)] == ids[::97].tolist()
    for token in (0, 300, 65_535, 5):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places) and matrix.count(token, 100, 2000) == ((places >= 100) & (places < 2000)).sum()
        assert [matrix.find(token, k) for k in range(0, len(places), 50)] == places[::50].tolist()
    with pytest.raises(IndexError):
        matrix.find(5, 0)


def test_pieces_decode_to_the_text(spark):
    rows = {r.doc_id: r for r in encode_pieces(table(spark, [*TEXTS, "literal ▁ sign"]), tokenizer("piece_bpe_32k.model"), "doc_id", "id").collect()}
    assert [k for k, r in rows.items() if not r.round_trip] == [len(TEXTS) + 1]
    assert rows[1].n_pieces == rows[2].n_pieces == 0 and rows[11].n_pieces == len(rows[11].piece_ids) > 100


def test_benchmark_passages_with_and_without_edits(spark):
    items = [(1, words(11, 30)), (2, words(12, 30)), (3, "short"), (4, None), (5, "thirty bytes of a short item..")]
    edited = items[1][1][:60] + "X" + items[1][1][62:]
    texts = [f"{words(20, 50)} {items[0][1]} {words(21, 50)}", f"{words(22, 9)}\n{edited.upper()}", "short", None, "", words(23, 400), f"see {items[4][1]} there"]
    got = find_benchmark_passages(table(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 1), (2, 2), (7, 5)}
    assert fewest_edits(b"abcdef", b"xxabXdefxx") == 1 and fewest_edits(b"abc", b"") == 3


def test_quotes_are_found_wherever_they_start(spark):
    item = words(13, 80)
    quotes = [item[k : k + 105] for k in range(0, len(item) - 105, 7)]
    edited = [f"{q[:30]}{q[31:70]}xx{q[70:]}" for q in quotes]  # one byte less, two more
    texts = [f"{words(400 + k, 30)} {q} {words(500 + k, 30)}" for k, q in enumerate(quotes + edited)] + [item[40:130]]
    got = find_benchmark_passages(table(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"))
    rows = {r.doc_id: r for r in got.collect()}
    assert set(rows) == {*range(1, 2 * len(quotes) + 1)}
    for k in range(0, len(quotes), 12):
        held = [fewest_edits(item[i : i + 100].encode(), texts[k].encode()) for i in range(len(item) - 99)]
        assert (rows[k + 1].n_passages, rows[k + 1].edits) == (sum(e <= 5 for e in held), 0)
        assert 0 < rows[len(quotes) + k + 1].edits <= 3


def test_repetitive_texts_are_searched_in_bounded_memory():
    index = PassageIndex([1, 2], ["-" * 1000, "ab c" * 50])
    texts = [b"-" * 1_000_000, b"x" + b"ab c" * 20_000, b"-" * 90, b""]
    offsets = np.cumsum([0, *map(len, texts)])
    tracemalloc.start()
    found = index.find(np.frombuffer(b"".join(texts), np.uint8), offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(0, 0, 901, 0), (1, 1, 101, 0)] and peak < 500e6


def test_passages_across_stretches_are_found():
    item = words(14, 40)[:100]
    index = PassageIndex([1], [item])
    for place in range(700, 1000, 7):
        text = (words(15, 400)[:place] + item[:50] + "#" + item[50:] + words(16, 400)).encode()
        assert index.find(np.frombuffer(text, np.uint8), np.array([0, len(text)])) == [(0, 0, 1, 1)]


def test_only_a_sites_repeated_lines_go(spark):
    texts = [f" Home | About \n{words(100 + k, 9)}\n\nshared by few" if k < 40 else words(7, 9) for k in range(60)]
    rows = {r.doc_id: r for r in drop_repeated_lines(table(spark, [*texts, None, ""]), ratio=0.5, least_pages=5).collect()}
    assert len(rows) == 62 and rows[61].text is None and rows[62].text == ""
    assert rows[2].text == f"{words(101, 9)}\n" and rows[2].n_lines_dropped == 2
    assert rows[1].source is None and rows[1].text == texts[0]
    assert rows[50].text == words(7, 9)  # copies of one page don't make its lines boilerplate


def test_usual_settings_clean_small_sites_and_spare_ordinary_lines(spark):
    small = [(k, f"site header\n{words(200 + k, 9)}", "small") for k in range(8)]
    large = [(100 + k, "\n".join([words(300 + k, 9), *["read our terms"] * (k < 9), *["he said"] * (k >= 96)]), "large") for k in range(100)]
    rows = drop_repeated_lines(spark.createDataFrame(small + large, "doc_id long, text string, source string")).collect()
    texts = {r.doc_id: r.text for r in rows}
    assert all(texts[k] == words(200 + k, 9) for k in range(8))
    assert all(texts[100 + k] == words(300 + k, 9) for k in range(9)) and texts[199] == f"{words(399, 9)}\nhe said"


def test_components_follow_long_paths(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(50, 60), (60, 50), (70, 70), (80, None)], "a long, b long")
    got = {r.id: r.component_id for r in connected_components(links).collect()}
    assert got == {**{k: 1 for k in range(1, 41)}, 50: 50, 60: 50, 70: 70}


def test_empty_tables_give_empty_results(spark, tmp_path):
    none = table(spark, [])
    assert similar_text_components(none).isEmpty() and remove_repeated_spans(none).isEmpty() and drop_repeated_lines(none).isEmpty()
    assert encode_pieces(none, tokenizer("piece_bpe_32k.model"), "doc_id").isEmpty()
    write_token_archive(none, str(tmp_path / "none"), tokenizer("byte_bpe_50k.json"))
    assert read_token_archive(spark, str(tmp_path / "none")).isEmpty()
