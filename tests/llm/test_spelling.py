"""Spelling variants against comparing all pairs of words."""

import random
import re
from collections import Counter

import pytest

from playlake.llm import spelling

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def one_edit(first, second):
    if len(first) == len(second):
        return sum(a != b for a, b in zip(first, second)) == 1
    short, long = sorted((first, second), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def plain_spellings(texts):
    runs = [run.translate(LOWER) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    words = {word: n for word, n in Counter(runs).items() if len(word) >= 7 and n >= 2}
    near = {word: [other for other in words if one_edit(word, other)] for word in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        if best and words[best] >= 10 * words[word]:
            forms[word] = best
    found = set()
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        found.add((word, form, root, n, len(near[word]), words.get(form)))
    return found


def made_texts():
    draw = random.Random(11)
    base = ["".join(draw.choices("abcdeéÿ", k=draw.randint(6, 12))) for _ in range(25)]
    texts = []
    for word in base:
        variants = [word[:k] + draw.choice("abÉ") + word[k + draw.randint(0, 1) :] for k in range(len(word))]
        texts += [" ".join([word] * 300), ", ".join(variants * 2), "-".join(draw.choices(variants, k=40) * 6)]
    very_long = "q" * 70_000
    texts += [f"{very_long} {very_long}", f"{very_long}a {very_long}a", "Straße1Strasse", None, "", "日本 letters日Letters"]
    texts += ["chained " * 400, "chainedx " * 40, "chainedxy " * 3]
    return texts + ["stopped " * 5, "stopped " * 5]


@pytest.mark.parametrize("block", [spelling.BLOCK, 15])
def test_spellings_equal_comparing_all_pairs(spark, monkeypatch, block):
    """Also where cells are so large that their words are dealt in blocks."""
    monkeypatch.setattr(spelling, "BLOCK", block)
    texts = made_texts()
    documents = spark.createDataFrame([(text, 1, "x") for text in texts], "text string, n long, word string")
    rows = [tuple(row) for row in spelling.group_spellings(documents.repartition(3)).collect()]
    want = plain_spellings(texts)
    assert len(rows) == len(want)
    assert set(rows) == want
    assert any(row[1] and row[1] != row[2] for row in rows)


def test_empty_tables_have_no_words(spark):
    documents = spark.createDataFrame([("only once", 1)], "text string, doc_id long")
    assert spelling.group_spellings(documents).isEmpty()
    assert spelling.group_spellings(documents.where("false")).isEmpty()
