"""Line-first quality rules: counts against plain Python, single rules, verdicts on labelled documents, odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm import line_rules as R
from starmart.llm.queries import judge_document_quality

WORD = re.compile(R.WORD)


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(c in R.SYMBOLS for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def judged(spark, texts, **columns):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return R.judge(rows.withColumns(columns)).orderBy("id").collect()


def test_counts_equal_plain_python(spark):
    draw = random.Random(3)
    odd = [None, "", " \n\t", "a", "a b", "a a a a", "é b c d", "x\n\nx\nx ", "𝔸|𝔸 # 𝔸", "a b c\na b c\r\n", "\x0b\x0c\x1c"]
    made_up = ["".join(draw.choice("ab|#é \n") for _ in range(draw.randint(0, 300))) for _ in range(60)]
    long = " ".join(draw.choice("abcdefghij") + draw.choice("klmnopqrst") for _ in range(60_000))
    texts = [*odd, *made_up, long]
    for text, row in zip(texts, judged(spark, texts)):
        assert tuple(row[c] for c in R.COUNTS) == plain_counts(text), text and text[:80]


@pytest.mark.parametrize(
    "line, good",
    [
        ("The train left at noon.", True),
        ("«Er kam.» ", True),
        ("他走了。", True),
        ("It rained. We stayed in. Then the sun", True),
        ("", True),
        ("Back to top", False),
        ("Home | News | Sport | Contact.", False),
        ("Win$$$ now### free*** cash%%%.", False),
        ("no no no no yes yes yes yes.", False),
        ("© 2020 Example. All Rights Reserved.", False),
    ],
)
def test_line_rules(spark, line, good):
    assert spark.range(1).select(R.is_good_line(F.lit(line))).first()[0] is good


def test_documents_stay_unless_they_lose_too_much(spark):
    prose = " ".join(f"word{i}" for i in range(60)) + "."
    menu = " | ".join(f"entry{i}" for i in range(20))
    long_menu = " | ".join(f"entry{i}" for i in range(40))
    rows = judged(spark, [f"{menu}\n{prose}", f"{long_menu}\n{prose}", prose[:200], "a b c " * 40 + prose])
    assert [r.kept for r in rows] == [True, False, False, False]
    assert [r.base_failed for r in rows] == [False, False, True, True]
    assert rows[0].cleaned_text == prose


def test_clashing_columns_are_replaced_and_others_kept(spark):
    row = judged(spark, ["a b"], kept=F.lit("x"), n_words=F.lit("y"), lang=F.lit("en"))[0]
    assert (row.lang, row.n_words, row.kept) == ("en", 2, False)


def test_labelled_documents(spark, sf01, odd):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = judge_document_quality(spark, sf01).join(labels, "doc_id").where("not base_failed").collect()
    good, poor = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.99 * len(good) and sum(poor) <= 0.1 * len(poor)
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    assert judge_document_quality(spark, odd).count() == documents.count()
