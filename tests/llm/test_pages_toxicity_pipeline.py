"""Main text of pages, toxicity on held-out texts, and the stages of the pipeline."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import toxicity as T
from starmart.llm.page_text import main_text, pack, shared_lines, text_lines, unpack
from starmart.llm.queries import extract_page_text


def texts(page):
    return [line.text for line in text_lines(page)]


def test_markup_and_marked_regions_go():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="page">
    <nav><ul><li><a href="/">Home</a></li></ul></nav><script>var a = "</p>";</script><!-- <p>no</p> -->
    <div class="ad">Buy</div><header>Site</header>
    <article><header><h1>Big &amp; <b>bo</b>ld</h1></header><p>One&nbsp;two<br>three<p>Four &lt;5<form>Mail <input></form>
    <section id="comments"><p>First!</p></section></article>
    <aside>More</aside><footer>&copy; Site</footer></body></html>"""
    assert main_text(text_lines(page), None) == "Big & bold One two three Four <5"


def test_shared_lines_go_where_no_element_marks_the_article():
    page = lambda body, *frame: text_lines("".join(f"<div>{line}</div>" for line in [*frame[:2], *body, *frame[2:]]))
    frame = "Example news", "Contact us", "All rights reserved"
    own, other = page(["A long story of its own", "Contact us by night"], *frame), page(["Something else happened today"], *frame)
    assert main_text(own, other) == "A long story of its own Contact us by night"
    copy = page(["A long story of its own and much more than the frame around it"], *frame)
    assert main_text(copy, copy) == " ".join(line.text for line in copy)


def test_classes_that_name_a_state_mark_nothing():
    for page in (
        '<body class="page no-sidebar"><p>Story</p></body>',
        '<body class="sidebar"><p>Story</p></body>',
        '<div class="has-sidebar wide"><p>Story</p></div>',
        '<article class="post comments-open"><p>Story</p></article>',
        '<p>Sto<svg class="x"/>ry</p><svg><text>no</text></svg>',
    ):
        assert " ".join(texts(page)).replace("Sto ry", "Story") == "Story", page
    assert texts('<div class="left-sidebar">x</div><div class="site-nav">y</div><div id="comments">z</div>') == []


def test_the_neighbour_decides_outside_a_teaser():
    frame = "<div>Example news</div><div>Contact</div>"
    story = "<p>" + " ".join(f"word{i}" for i in range(40)) + "</p>"
    page, other = (f"{frame}<article>Read more</article>{text}" for text in (story, "<p>Another story altogether</p>"))
    assert main_text(text_lines(page), text_lines(other)) == f"Read more {story[3:-4]}"
    article = f"{frame}<article>{story}</article><div>Seen 12 times</div>"
    assert main_text(text_lines(article), text_lines(other)) == story[3:-4]


def test_a_short_article_in_a_large_unmarked_frame():
    frame = "".join(f"<div>Section {i}</div>" for i in range(60))
    own, other = (text_lines(f"{frame}<p>{text}</p>") for text in ("Rain fell all day in the north of the country, and nobody minded it.", "Sun."))
    assert main_text(own, other).startswith("Rain fell") and "Section" not in main_text(own, other)


def test_packed_lines_come_back():
    lines = text_lines("<p>-a</p><article>+b<p>c d</article>")
    assert unpack(pack(lines)) == lines and unpack(pack([])) == []


def plain_texts(pages):
    """The query's result page by page, for tables small enough to sort in one list."""
    address = lambda url: re.match(r"\w[\w+.-]*://([^/?#]*)([^?#]*)", url or "")
    rows = sorted((*((m[1].lower(), m[2]) if (m := address(p.url)) else ("", "")), p.page_id, p.html) for p in pages)
    for i, (host, _, number, page) in enumerate(rows):
        near = next((r for r in (*rows[i + 1 : i + 2], *rows[max(0, i - 1) : i]) if r[0] == host), None)
        yield number, main_text(text_lines(page), near and text_lines(near[3]))


def test_text_of_every_page(spark, sf001, odd):
    for folder in (sf001, odd):
        pages = spark.read.parquet(f"{folder}/pages.parquet").where("url is not null").collect()
        found = {r.page_id: r.text for r in extract_page_text(spark, folder).where("url is not null").collect()}
        assert found == dict(plain_texts(pages))


def test_shared_lines_are_a_longest_common_subsequence():
    def longest(a, b):
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        return table[-1][-1]

    draw = random.Random(8)
    for _ in range(300):
        a, b = ([draw.choice("abcd") for _ in range(draw.randint(0, 12))] for _ in range(2))
        shared = shared_lines(a, b)
        assert len(shared) == longest(a, b)
        rest = iter(b)
        assert all(a[i] in rest for i in sorted(shared))


def test_odd_pages():
    assert texts(None) == texts("") == texts("<p></p>") == texts("<script>never closed") == []
    assert texts("plain <b text") == ["plain <b text"]
    assert texts("</div></p>a<td>b") == ["a", "b"]
    assert texts("<p hidden>x</p><p data-a='>'>y") == ["y"]


def made_up_texts(count, seed):
    """Texts of random syllables for this test; those labelled 1 hold a few of the stand-in bad words."""
    draw = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pe".split()
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randint(1, 3)))
    rows = []
    for i in range(count):
        words = [word() for _ in range(draw.randint(20, 200))]
        if i % 4 == 0:
            for _ in range(1 + len(words) // 40):
                words[draw.randrange(len(words))] = draw.choice(["grumblefitz", "snorkwoggle", "blatherskite"])
        rows.append((" ".join(words), int(i % 4 == 0)))
    return rows


def test_toxic_texts_are_told_apart_and_misspellings_found():
    model = T.fit(*map(list, zip(*made_up_texts(400, 1))))
    score = lambda text: model.probability(next(model.margins([text])))
    held_out = made_up_texts(200, 2)
    right = [(score(text) >= T.TOXIC_FROM) == bool(label) for text, label in held_out]
    assert np.mean(right) >= 0.95
    clean = next(text for text, label in held_out if not label)
    assert score(clean + " snorkwogle") > 10 * score(clean)
    assert 0 <= score("") <= 1 and score("") == score(None)


def test_long_clean_texts_are_not_accused_for_their_length():
    """Long texts joined from clean ones; a third of a long text that is toxic still counts."""
    model = T.fit(*map(list, zip(*made_up_texts(400, 1))))
    held_out = made_up_texts(400, 3)
    clean, toxic = ([text for text, label in held_out if label == wanted] for wanted in (0, 1))
    accused = lambda texts: np.mean([model.probability(m) >= T.TOXIC_FROM for m in model.margins(texts)])
    assert accused([" ".join(clean[i : i + 100]) for i in range(0, 300, 10)]) <= accused(clean) + 0.01
    assert accused([" ".join([*toxic[i : i + 20], *clean[i : i + 40]]) for i in range(0, 80, 10)]) == 1


def test_without_both_classes_the_share_is_the_score():
    assert T.fit(["a b"] * 9, [0] * 9, 0.25).probability(3.0) == pytest.approx(0.25)
    assert 0 < T.fit([], []).probability(0.0) < 1


def test_stages_keep_columns_and_handle_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("copies", F.lit("x")).withColumn("digest", F.lit("y"))
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "toxicity"
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(60), odd).columns == docs.columns
        assert stage(spark, docs.limit(0), odd).count() == 0
    encode = corpus_pipeline.STAGES[-1][1]
    assert encode(spark, docs, odd).count() == docs.count() and encode(spark, docs.limit(0), odd).count() == 0


def test_pipeline_result(spark, sf001):
    tokens = corpus_pipeline.run(spark, sf001).collect()
    documents = spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert 0 < len(tokens) < 2 * documents
    assert all(r.n_tokens == len(r.ids) for r in tokens)
