"""Fingerprints and their groups against plain versions that compare all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from playlake.llm import fingerprints
from playlake.llm.components import connect


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    """The smallest place in the list that links lead to, for each value."""
    names = list(range(len(values)))
    for i, value in enumerate(values):
        for j in range(i):
            if (value ^ values[j]).bit_count() <= 3 and names[i] != names[j]:
                low, high = sorted((names[i], names[j]))
                names = [low if name == high else name for name in names]
    return names


def test_documents_equal_the_plain_version(spark):
    draw = random.Random(5)
    words = [f"w{k}" for k in range(60)] + ["Été", "ÀB", "x y", "z\x1cz"]
    texts = ["", None, " \t\n", "One", "one", "two\x0bWords", "a b c"]
    for _ in range(40):
        base = draw.choices(words, k=draw.randint(50, 400))
        texts.append(" ".join(base))
        for _ in range(3):
            base[draw.randrange(len(base))] = "changed"
            texts.append("\n".join(base))
    texts.append("long " * 90_000 + "end")
    rows = [(100 + k, text, "de") for k, text in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, component string")
    found = {(r.doc_id, r.fingerprint, r.component_id) for r in fingerprints.link_fingerprints(documents).collect()}
    values = [plain_fingerprint(text) for text in texts]
    names = plain_groups(values)
    assert found == {(100 + k, f"{values[k]:016x}", 100 + names[k]) for k in range(len(texts))}
    assert len({name for name in names}) < len(texts) - 20


@pytest.mark.parametrize("full", [4096, 5])
def test_links_connect_what_comparing_all_pairs_connects(spark, monkeypatch, full):
    """Also where nearly every cell is full, so that finer grids take over."""
    monkeypatch.setattr(fingerprints, "FULL", full)
    draw = np.random.default_rng(2)
    values = []
    for centre in draw.integers(0, 1 << 63, 12, np.int64):
        for _ in range(40):
            flips = draw.integers(0, 64, draw.integers(0, 7))
            values.append(int(centre) ^ sum({1 << int(bit) for bit in flips}))
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    names = {row.node: row.component for row in connect(fingerprints.fingerprint_links(table)).collect()}
    groups = plain_groups(values)
    place = {value: k for k, value in enumerate(signed)}
    for k, value in enumerate(signed):
        same = {place[other] for other in signed if names.get(other, other) == names.get(value, value)}
        assert same == {other for other, name in enumerate(groups) if name == groups[k]}


def test_large_groups_of_near_copies_give_links_in_proportion(spark):
    """Links between 2,000 fingerprints that nearly all reach each other."""
    draw = np.random.default_rng(4)
    flips = {0} | {sum({1 << int(bit) for bit in draw.integers(0, 64, 2)}) for _ in range(2000)}
    table = spark.createDataFrame([(value - (1 << 63),) for value in flips], "fingerprint long")
    links = fingerprints.fingerprint_links(table)
    assert len(flips) - 1 <= links.distinct().count() <= 20 * len(flips)


def test_rows_without_ids_and_empty_tables(spark):
    rows = [(None, "same words here"), (4, "same words here"), (None, "nothing like it at all")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id) for r in fingerprints.link_fingerprints(documents).collect()), key=repr)
    assert found == [(4, 4), (None, 4), (None, None)]
    assert fingerprints.link_fingerprints(documents.where("false")).isEmpty()
