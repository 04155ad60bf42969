"""Learned corpus operators by held-out accuracy, and searches against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from encore.llm.language import _hashes, identify_language, train_language_model
from encore.llm.neighbours import cosine, nearest_neighbours
from encore.llm.site_style import blocks, extract_main_text
from encore.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.helpers import words

#: Made-up languages that differ in their syllables.
SOUNDS = {"aa": "ka lo mi ne ru sa".split(), "bb": "sch ung ver ein kei lich".split(), "cc": "ção ões nha lhe que ado".split()}


def speak(lang: str, seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SOUNDS[lang], k=pick.randint(1, 3))) for _ in range(n))


def test_language_of_unseen_texts(spark):
    rows = [(k, speak(lang, k, 5 + k % 40), lang) for k, lang in enumerate(sorted(SOUNDS) * 40)]
    odd = [(900, None, "aa"), (901, "", None), (902, "12 % 3", "bb"), (903, speak("cc", 1, 3000), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id % 4 <> 2"))
    got = {r.doc_id: r for r in identify_language(docs, model, "doc_id", "lang").collect()}
    held_out = [r for k, r in got.items() if k < 900 and k % 4 == 2]
    assert np.mean([r.lang == r.lang_pred for r in held_out]) > 0.95 and not any(r.rejected for r in held_out)
    assert [got[k].lang_pred for k in (900, 901, 902, 903)] == ["und", "und", "und", "cc"]
    assert got[900].rejected and got[900].score == 0 and 0 <= got[903].score <= 1
    nothing = train_language_model(docs.where("lang is null"))
    assert {tuple(r) for r in identify_language(docs, nothing).collect()} == {("und", 0.0, True)}


def test_starts_of_words_count_too(spark):
    docs = spark.createDataFrame([("the then them thorn", "aa"), ("other", "aa")], "text string, lang string")
    model = train_language_model(docs)
    chars = np.array([0, *map(ord, "the"), 0], np.uint64)
    for n in (2, 3):  # the start with one letter, and with two
        assert _hashes(chars, n)[n - 1] in model.grams[n - 1]


def test_toxic_words_with_gaps(spark):
    # Made-up insults, so that nothing but the labels tells them.
    insults = ["zorgwump", "blixnard", "quambert"]
    rows = [(k, words(k, 60) + (f" {insults[k % 3]} " + words(k + 999, 20) if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity_model(docs, docs.where("doc_id % 5 <> 1").select("doc_id", "toxic"))
    new = [(1, f"{words(5000, 30)} z.o.r.g.w.u.m.p"), (2, f"b l i x n a r d {words(5001, 9)}"), (3, "quammbert"), (4, words(5002, 3000)), (5, None), (6, "")]
    both = docs.select("doc_id", "text").where("doc_id % 5 = 1").union(spark.createDataFrame([(1000 + k, t) for k, t in new], "doc_id long, text string"))
    got = {r.doc_id: r for r in score_toxicity(both, model, "doc_id").collect()}
    assert all(r.predicted == (k % 4 == 0) for k, r in got.items() if k < 1000)
    assert [got[1000 + k].predicted for k in range(1, 7)] == [1, 1, 1, 0, 0, 0]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_toxic_texts_with_wrong_labels(spark):
    # Made-up insults; one toxic text in ten is marked clean.
    insults = ["zorgwump", "blixnard", "quambert"]
    rows = [(k, words(k, 60) + (f" {insults[k // 4 % 3]} " if k % 4 == 0 else ""), int(k % 4 == 0 and k % 40 != 0)) for k in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity_model(docs, docs.where("doc_id % 5 <> 1").select("doc_id", "toxic"))
    got = score_toxicity(docs.where("doc_id % 5 = 1 or doc_id % 40 = 0"), model, "doc_id").collect()
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in got)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, words(1, 9)), (2, None), (3, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = train_toxicity_model(docs, labels)
    assert {(r.doc_id, r.predicted) for r in score_toxicity(docs, model, "doc_id").collect()} == {(1, 0), (2, 0), (3, 0)}
    assert score_toxicity(docs.limit(0), train_toxicity_model(docs.limit(0), labels), "doc_id").isEmpty()


def test_neighbours_against_all_pairs(spark):
    random_ = np.random.default_rng(5)
    x = np.concatenate((random_.normal(size=(300, 8)), np.repeat(random_.normal(size=(1, 8)), 40, 0)))
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, [None] + [1.0] * 7), (904, [1.0])]
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    found = 0
    for k in range(0, 340, 10):
        score = cosine(x[k], x)
        score[k] = -9
        want = np.lexsort((np.arange(340), -score.round(12)))[:5]
        found += len(set(want.tolist()) & {v for v, _ in got[k]})
        assert all(abs(s - score[v]) < 1e-12 for v, s in got[k]) and len(got[k]) == 5
    assert set(got) == set(range(0, 340, 10)) and found >= 0.9 * 5 * 34
    assert nearest_neighbours(vectors.where("vec_id = 900"), vectors, 5).isEmpty()
    assert nearest_neighbours(vectors.where("vec_id < 3"), vectors.where("vec_id = 0"), 5).count() == 2


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">OK?</div>
<div class=teaser>Same on all pages</div><script>var t="</p><p>no</p>";</script>%s<div id="comments"><p>First!</p></div><footer>&copy; us</footer></body></html>"""


def test_main_text_of_pages(spark):
    body = "<div class='story'><h1>Title {0} &amp; more</h1><p>one<b>two</b>\n  three<br>four {0}<p class=x>five &lt;{0}&gt;</div>"
    pages = [(k, f"https://User@News.example.org:80/{k}", PAGE % body.format(k), "x") for k in range(12)]
    pages += [(50, None, None, "x"), (51, "", "", "x"), (52, "http://a.example", "plain <b", "x"), (53, "http://b.example/", "<article><h1>A</h1><aside>no</aside><p>B</article>C", "x")]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string, host string").drop("host")).collect()}
    assert all(got[k].text == f"Title {k} & more onetwo three four {k} five <{k}>" for k in range(12))
    assert got[50].text == got[51].text == "" and got[52].text == "plain <b" and got[53].text == "A B"
    assert got[3].n_chars == len(got[3].text)


def main_texts(spark, pages: list[str]) -> list[str]:
    rows = [(k, f"http://c.example/{k}", page) for k, page in enumerate(pages)]
    return [r.text for r in sorted(extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())]


def test_a_notice_on_most_pages_leaves_the_others_their_stories(spark):
    pages = [f"<div id=a><p>{words(k, 9)}</p></div><div id=b><p>{'please log in' if k < 16 else words(90 + k, 40)}</p></div>" for k in range(20)]
    assert main_texts(spark, pages) == [words(k, 9) + (f" {words(90 + k, 40)}" if k >= 16 else "") for k in range(20)]


def test_classes_around_a_story_dont_drop_it(spark):
    story, more = words(1, 60), "<div class='share'>tell others</div>"
    classes = ["content no-sidebar", "has-sidebar", "layout sidebar", "page with-menu"]
    pages = [f"<div class='{c}'><p>{story}</p>{more}</div>" for c in classes] + [f"<div class='sidebar right'><article>{story}</article>{more}</div>"]
    assert main_texts(spark, pages) == [story] * 5


def test_a_story_beside_article_teasers_stays(spark):
    def teasers(k: int, n: int) -> str:
        return "".join(f"<article>{words(1000 + 50 * k + i, 4)}</article>" for i in range(n))

    few = main_texts(spark, [f"<div><p>{words(k, 80)}</p></div>{teasers(k, 2)}" for k in range(3)])
    assert few == [words(k, 80) for k in range(3)]
    many = main_texts(spark, [f"<div><p>{words(k, 40)}</p></div>{teasers(k, 30)}" for k in range(3)])
    assert all(text.startswith(words(k, 40)) for k, text in enumerate(many))
    repeated = main_texts(spark, [f"<article><p>{words(k, 40)}</p><h6>read our terms</h6></article>" for k in range(8)])
    assert repeated == [words(k, 40) for k in range(8)]


def test_blocks_survive_broken_markup():
    assert [t for _, apart, t in blocks("<p>a<div>b</p>c</div><!-- d <p>e") if not apart] == ["a", "b", "c"]
    assert " ".join(t for _, apart, t in blocks("<li>a<li>b</ul><menu>x</menu>" + "<div>" * 3000 + "deep") if not apart) == "a b deep"
