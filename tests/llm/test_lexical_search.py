"""Ranked search against a plain scoring of every document."""

import math
import random
import re
from collections import Counter

import pytest

from playlake.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORDS = ["the", "of", "Über", "x1", "rain", "lamp", "Lamp", "stone", "river", "中文", "é", "42"]


def terms(text):
    return [term.translate(LOWER) for term in TERM.findall(text or "")]


def plain_search(documents, items, results):
    """Every document scored for every item; documents are (place, doc_id, text)."""
    counts = {place: Counter(terms(text)) for place, _, text in documents}
    number = sum(1 for own in counts.values() if own)
    total = sum(sum(own.values()) for own in counts.values())
    holders = Counter(term for own in counts.values() for term in own)
    found = []
    for item, asked in items.items():
        scored = []
        for place, doc_id, _ in documents:
            own = counts[place]
            length = 50 + 50 * sum(own.values()) * number // total
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * holders[term] + 1)))
                * (10**9 * own[term] // (1000 * own[term] + 20 * length))
                for term in asked & own.keys()
            )
            if score > 0:
                scored.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:results], 1)]
    return sorted(found, key=repr)


def made_documents():
    draw = random.Random(3)
    texts = [" ".join(draw.choices(WORDS, range(12, 0, -1), k=draw.randint(1, 30))) for _ in range(300)]
    texts += [texts[0]] * 5 + ["", None, "?!", "lamp," * 20_000, "RAIN-lamp_stone"]
    rows = [(draw.randint(0, 1 << 40), text) for text in texts]
    return [*rows, rows[7], rows[7]]


@pytest.mark.parametrize("several", [False, True])
def test_search_equals_scoring_every_document(spark, monkeypatch, several):
    if several:  # many shards, and one pass for nearly each item
        monkeypatch.setattr(lexical_search, "SHARD_TERMS", 500)
        monkeypatch.setattr(lexical_search, "TOGETHER", 4)
        monkeypatch.setattr(lexical_search, "FIRST_READ", 2)
    rows = made_documents()
    items = [("a", "the lamp"), ("a", "Stone!"), ("b", "中文 of"), ("c", None), ("d", "absent"), (None, "rain rain 42")]
    documents = spark.createDataFrame([(*row, "x") for row in rows] + [(None, "lamp", "y")], "doc_id long, text string, score string")
    found = lexical_search.search_texts(documents.repartition(5), spark.createDataFrame(items, "item_id string, text string"), 20)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    want = plain_search([(place, *row) for place, row in enumerate(rows)], asked, 20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == want


def test_empty_tables_find_nothing(spark):
    documents = spark.createDataFrame([(1, "lamp")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "lamp")], "item_id long, text string")
    assert lexical_search.search_texts(documents.where("false"), items).isEmpty()
    assert lexical_search.search_texts(documents, items.where("false")).isEmpty()
