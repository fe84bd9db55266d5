"""Corpus operators on small made-up rows, against brute force where a rule defines the result."""

import base64
import bz2
import collections
import gzip
import hashlib
import itertools
import lzma
import os
import re
import urllib.parse

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from playlake.llm import (
    bpe,
    decontamination,
    graph_index,
    language,
    near_duplicates,
    neighbours,
    secret_scan,
    sharding,
    toxicity,
    url_rules,
    vocabulary,
    word_pieces,
)
from playlake.llm.batches import each_part

WORDS = "the quick brown fox jumps over a lazy dog while small birds sing in old trees near water".split()
# A made-up credential.
SECRET = 'password="abcdef123456"'


def prose(seed: int, size: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, size)) if size else ""


PASSAGE = prose(99, 30)
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "four words are here",
    prose(1, 60),
    prose(1, 60),
    prose(1, 60) + " end",
    prose(2, 9) + " " + PASSAGE.upper() + " " + prose(3, 20),
    prose(4, 40) + " " + SECRET,
    "Ünïcode ΣΑΣ 日本語 🙂 don't 12½ <|endoftext|> a\x1cb",
    prose(5, 30_000),
]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd rows with an extra column whose name clashes with results; the last row is repeated."""
    rows = [(i, text, "en" if i % 5 else None, "s", "clash") for i, text in enumerate(TEXTS)]
    schema = "doc_id long, text string, lang string, source string, score string"
    return spark.createDataFrame([*rows, rows[5]], schema)


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [(7, PASSAGE), (7, PASSAGE), (8, None), (9, ""), (10, "four words are"), (None, "zzz")]
    return spark.createDataFrame(rows, "item_id long, text string")


def empty(table):
    return table.where("false")


def test_token_ids_and_decoded_text_equal_the_library(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = bpe.encode_texts(documents).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        expected = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == expected and row.n_tokens == len(expected)
        decoded = library.decode(expected, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert bpe.encode_texts(empty(documents)).count() == 0


def test_piece_counts_equal_greedy_splitting(documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        ids = vocabulary.read_vocabulary(file.read()).ids

    def greedy(word):
        pieces = 0
        while word:
            word = word[next(n for n in range(len(word), 0, -1) if word[:n] in ids) :]
            pieces += 1
        return pieces

    for row in word_pieces.count_word_pieces(documents).collect():
        chunks = vocabulary.chunks_of(TEXTS[row.doc_id] or "")
        assert row.n_pieces == sum(greedy(w) for chunk in chunks for w in vocabulary.words_of(chunk))


@pytest.mark.parametrize(
    "wrap",
    [
        lambda s: base64.b64encode(s.encode()).decode(),
        lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
        lambda s: urllib.parse.quote(s, safe=""),
        lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    ],
)
def test_secrets_are_found_under_nested_encodings(wrap):
    inner = wrap(SECRET)
    twice = wrap("see " + inner + " there")
    text = f"a {inner} b {twice} c"
    plain, found, _ = secret_scan.find_secrets(text)
    assert not [f for f in plain if f.kind == 0]
    places = [text[f.start : f.end] for f in found if f.kind == 0]
    assert len(places) == 2 and places[0] in inner and places[1] in twice
    assert not secret_scan.find_secrets(secret_scan.redact(text))[1]


@pytest.mark.parametrize(
    "text",
    # Made-up credentials.
    [
        '"password": "S3cr\\u0065tValue123"',
        "token = abc%2Fdef%2Bghi123456",
        "token = abcdef123456%2Bghi123456",
        "p%61ssword = S3cr\\x65tValue123",
    ],
)
def test_escaped_values_are_read_together_with_their_keyword(text):
    assert secret_scan.redact(f"see {text} there").replace('"', "") == "see [secret] there"


@pytest.mark.parametrize("around", [b"\xef\xbb\xbf", b"\xff", "👩\u200d💻".encode(), b"\x1b[31m", bytes(512)])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_secrets_are_found_beside_bytes_that_are_not_text(around, pack):
    inner = base64.b64encode(pack(around + SECRET.encode() + around)).decode()
    assert secret_scan.redact(f"see {inner} there") == "see [secret] there"


@pytest.mark.parametrize("prefix", ["example.com/cb/", "sess_", "key-", "x", "see\n"])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_encoded_secrets_are_found_behind_a_prefix(prefix, pack):
    inner = base64.b64encode(pack(SECRET.encode())).decode()
    text = f"a {prefix}{inner} there"
    assert inner not in secret_scan.redact(text) and secret_scan.redact(text).startswith("a ")
    assert not secret_scan.find_secrets(secret_scan.redact(text))[1]


@pytest.mark.parametrize("line_break", ["\n", "\r\n  ", "\\n"])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_wrapped_base64_is_read_across_its_lines(line_break, pack):
    noise = np.random.default_rng(6).bytes(300).hex("-", 4)
    for size in range(40, 60):
        inner = base64.b64encode(pack((noise[:size] + SECRET + noise).encode())).decode()
        lines = line_break.join(inner[k : k + 76] for k in range(0, len(inner), 76))
        assert 0 in [f.kind for f in secret_scan.find_secrets(f"see:\n{lines}\n\nthere")[1]]


@pytest.mark.parametrize("pack", [gzip.compress, bz2.compress, lambda s: lzma.compress(s, preset=9)])
def test_compressed_data_is_read_to_its_end(pack):
    half = len(SECRET) // 2
    members = pack(b"first " + SECRET[:half].encode()) + pack(SECRET[half:].encode())
    nested = base64.b64encode(gzip.compress(os.urandom(9000) + SECRET.encode()))
    for data in (members, pack(b". " * 50_000 + SECRET.encode()), pack(b". " * 9_000 + nested + b" ." * 9_000)):
        text = f"see {base64.b64encode(data).decode()} there"
        _, found, refused = secret_scan.find_secrets(text, largest=40_000)
        assert [text[f.start : f.end] for f in found if f.kind == 0] == [text[4:-6]] and not refused


def test_data_that_needs_too_much_memory_is_counted_and_redacted():
    filters = [{"id": lzma.FILTER_LZMA2, "preset": 1, "dict_size": 256 << 20}]
    data = base64.b64encode(lzma.compress(SECRET.encode(), filters=filters)).decode()
    assert secret_scan.find_secrets(f"see {data} there")[2] == 1
    assert secret_scan.redact(f"see {data} there") == "see [secret] there"


def test_long_texts_without_spaces_are_scanned_whole():
    # Quadratic patterns would take minutes here.
    for mark in ("%41", "\\u0041"):
        text = "字" * 200_000 + mark + " " + SECRET
        assert [f.kind for f in secret_scan.find_secrets(text)[1]] == [0]


def test_plain_secrets_follow_their_patterns(documents):
    rows = {row.doc_id: row for row in secret_scan.scan_texts(documents).collect()}
    assert rows[9].n_assign == 1 and rows[0].spans == "" and rows[0].n_hex == 0
    start = TEXTS[9].index(SECRET)
    assert rows[9].spans == f"assign:{start}:{start + len(SECRET) - 1}"


def test_near_duplicates_equal_brute_force(spark, documents):
    edited = [" ".join([*prose(k % 4, 80).split()[: 80 - k], "x" * k]) for k in range(40)]
    more = spark.createDataFrame(
        [(100 + k, text) for k, text in enumerate(edited)], "doc_id long, text string"
    )
    table = documents.select("doc_id", "text").union(more)
    texts = {row.doc_id: row.text for row in table.collect()}
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    name = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((name[a], name[b]))
                name = {k: low if v == high else v for k, v in name.items()}
    rows = near_duplicates.link_near_duplicates(table).collect()
    assert len(rows) == table.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        key: (len(sets[key]), name[key]) for key in sets
    }
    kept = near_duplicates.keep_one_of_each(table).collect()
    assert sorted(row.doc_id for row in kept) == sorted(set(name.values()))
    assert near_duplicates.link_near_duplicates(empty(table)).count() == 0


def test_frequent_tokens_are_indexed_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FREQUENT", 4)
    shared = prose(7, 50)
    texts = [shared + " " + prose(50 + k, k % 9) for k in range(30)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.link_near_duplicates(table).collect()} == {0}


def test_texts_somewhat_like_a_large_group_make_few_pairs(spark, monkeypatch):
    # Made-up texts: 60 near copies of one template, and 10 in which two passages of it are others.  Each of
    # those passages is in several texts, so no rare token tells these texts from the near copies.
    def made(name, places=(), passages=()):
        words = [f"other{k}" if k // 10 in passages else f"w{k}" for k in range(120)]
        return " ".join(f"{name}x{k}" if k in places else word for k, word in enumerate(words))

    texts = [made(f"a{k}", places={2 * k}) for k in range(60)]
    texts += [made("b", passages=pair) for pair in itertools.combinations((1, 3, 5, 7, 9), 2)]
    given, near_pairs = [], near_duplicates.near_pairs

    def counted(pairs, outlines):
        given.append(pairs.count())
        return near_pairs(pairs, outlines)

    monkeypatch.setattr(near_duplicates, "FREQUENT", 4)
    monkeypatch.setattr(near_duplicates, "near_pairs", counted)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {row.doc_id: row.component_id for row in near_duplicates.link_near_duplicates(table).collect()}
    assert found == {k: 0 if k < 60 else k for k in range(70)}
    assert given[1] < 60  # about 600 pairs are not linked


def test_sketches_differ_in_no_more_bits_than_sets_in_tokens():
    tokens = near_duplicates.shingles(prose(3, 900))
    for size in (0, 1, 40, 300, len(tokens)):
        one, other = tokens[:size], tokens[size // 3 :]
        apart = near_duplicates.sketch(one) ^ near_duplicates.sketch(other)
        assert len(apart) == near_duplicates.SKETCH
        bits = sum(int(number).bit_count() for number in apart.view(np.uint64))
        assert bits <= len(np.setxor1d(one, other))


def test_freed_memory_is_given_back_after_each_batch():
    def used():
        with open("/proc/self/smaps_rollup") as file:
            return next(int(line.split()[1]) for line in file if line.startswith("Pss_Anon")) >> 10

    batches = (pa.record_batch({"n": list(range(60_000))}) for _ in range(2))
    before, held = used(), []
    for part in each_part(batches, 1 << 30):
        held.append(used() - before)
        texts = [str(n) * 300 for n in part.column(0).to_pylist()]  # about 85 MB
        kept = texts[-1]
        del texts
    assert kept and max(*held, used() - before) < 40


def test_benchmark_passages_equal_brute_force(documents, benchmark, monkeypatch):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    phrases = collections.defaultdict(set)
    for row in benchmark.collect():
        words = word.findall((row.text or "").lower())
        length = min(10, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            phrases[tuple(words[start : start + length])].add(str(row.item_id))
    for block_words in (decontamination.BLOCK_WORDS, 20):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
        for row in decontamination.find_contamination(documents, benchmark).collect():
            words, hit, items = word.findall((TEXTS[row.doc_id] or "").lower()), set(), set()
            for length in {len(phrase) for phrase in phrases}:
                for start in range(len(words) - length + 1):
                    if owners := phrases.get(tuple(words[start : start + length])):
                        hit |= set(range(start, start + length))
                        items |= owners
            assert {k for span in row.spans for k in range(span.start, span.end)} == hit
            assert set(row["items"]) == items and row.n_words == len(words)
        clean = decontamination.remove_contamination(documents, benchmark)
        assert clean.count() == documents.count() and clean.columns == documents.columns
        found = decontamination.find_contamination(clean, benchmark)
        assert found.where("size(spans) > 0").count() == 0
    nothing = decontamination.find_contamination(documents, empty(benchmark))
    assert nothing.where("size(spans) > 0").count() == 0


def test_overlapping_passages_of_different_blocks_are_cut_whole(spark, monkeypatch):
    words = [f"w{k}" for k in range(40)]
    items = [" ".join(words[5:20]), " ".join(words[12:30]), " ".join([*words[:5], *words[30:35]])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string").coalesce(1)
    documents = spark.createDataFrame([(1, " ".join(words), "kept")], "doc_id long, text string, Spans string")
    for block_words in (decontamination.BLOCK_WORDS, 10):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
        [row] = decontamination.remove_contamination(documents, benchmark).collect()
        assert row.text.split() == words[:5] + words[30:] and row.Spans == "kept"


def test_nearest_neighbours_equal_brute_force(spark):
    drawn = np.random.default_rng(3).normal(size=(300, 8))
    drawn[40:80] = drawn[40]  # many copies of one vector
    rows = [(k, [float(x) for x in row]) for k, row in enumerate(drawn)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for row in neighbours.nearest(table, table.where("vec_id % 20 = 0"), 5).orderBy("rank").collect():
        found[row.query_id].append(row.vec_id)
    same = 0
    for query in range(0, 300, 20):
        scores = drawn @ drawn[query]
        best = sorted((k for k in range(300) if k != query), key=lambda k: (-round(scores[k], 9), k))
        same += len(set(best[:5]) & set(found[query]))
    assert len(found) == 15 and same >= 0.95 * 75
    assert [k for k in found[40] if 40 <= k < 80] == [41, 42, 43, 44]  # one other scores higher
    assert neighbours.nearest(empty(table), table, 5).count() == 0


def test_results_of_several_shards_are_merged(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_BYTES", 4 * 8 * 1000)
    monkeypatch.setattr(neighbours, "QUERIES_PER_COPY", 50)
    drawn = np.random.default_rng(5).normal(size=(3000, 8))
    rows = [(k, [float(x) for x in row]) for k, row in enumerate(drawn)]
    short = [(5000 + k, [1.0 + k, 2.0]) for k in range(3)]  # vectors of another length
    table = spark.createDataFrame(rows + short, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    asked = table.where("vec_id % 20 = 0 or vec_id = 5001")
    for row in neighbours.nearest(table, asked, 10).orderBy("rank").collect():
        found[row.query_id].append(row.vec_id)
    same = 0
    for query in range(0, 3000, 20):
        scores = drawn @ drawn[query]
        scores[query] = -np.inf
        same += len(set(np.argsort(-scores)[:10].tolist()) & set(found[query]))
    assert same >= 0.95 * 1500 and found[5000] == [5002, 5001]
    assert found[5001] == [5002, 5000]


def test_graph_search_scores_a_small_part_of_a_shard(monkeypatch):
    centres = np.random.default_rng(1).normal(size=(200, 16))
    noise = np.random.default_rng(2).normal(size=(8000, 16))
    vectors = centres[np.arange(8000) % 200] + 0.3 * noise
    graph = graph_index.build(vectors)
    points = graph_index.on_sphere(vectors[graph.order])
    scored = []
    products = graph_index.products
    monkeypatch.setattr(
        graph_index, "products", lambda *pairs: scored.append(len(pairs[1])) or products(*pairs)
    )
    found = graph.order[graph_index.search(points, graph.layers, vectors[:100], 64)[:, :10]]
    best = np.argsort(-(vectors[:100] @ vectors.T), axis=1)[:, :10]
    same = sum(len(set(a) & set(b)) for a, b in zip(found.tolist(), best.tolist(), strict=True))
    assert same >= 900 and sum(scored) < 0.2 * 100 * 8000


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [f"text {k // 3}" for k in range(600)] + ["common"] * 300 + [None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_documents(table).collect()
    slots = collections.defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(16)) and len(rows) == len(texts)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    shards = collections.defaultdict(set)
    for row in rows[:]:
        if row.doc_id < 600:
            shards[texts[row.doc_id]].add(row.shard)
    assert sum(len(own) == 1 for own in shards.values()) >= 0.8 * len(shards)
    assert sharding.shard_documents(empty(table)).count() == 0


def test_url_rules_equal_brute_force(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x", "block"), ("a.com", "/x/y", "allow"), ("a.com", "/x", "allow")]
    urls = [None, "", "a.com/x", "http://A.com/x1?q", "s://b.a.com/x/yz#f", "s://ba.com/x", "s://a.com", "s://a.com?/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, table).collect()}
    none = (None, "allow")
    assert got == dict(
        enumerate([none, none, none, ("a.com/x", "block"), ("a.com/x/y", "allow"), ("com/", "allow"), none, none])
    )
    assert url_rules.judge_urls(pages, empty(table)).count() == len(urls)


def test_languages_and_toxicity_on_held_out_rows(spark):
    other = "der schnelle braune fuchs springt über den faulen hund und kleine vögel singen".split()
    rng, rows = np.random.default_rng(5), []
    for k in range(400):
        words = list(rng.choice(other if k % 2 else WORDS, 30))
        if k % 4 == 0:
            for place in (5, 15, 25):
                words.insert(place, str(rng.choice(["blorf", "idiot"])))  # a made-up insult
        rows.append((k, " ".join(words), "de" if k % 2 else "en", int(k % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    train, test = table.where("doc_id < 300"), table.where("doc_id >= 300").drop("lang", "toxic")
    for row in language.identify_languages(test, train).collect():
        assert row.lang_pred == ("de" if row.doc_id % 2 else "en") and not row.rejected
    for row in toxicity.score_toxicity(test, table, train.select("doc_id", "toxic")).collect():
        assert row.predicted == int(row.doc_id % 4 == 0)


def test_odd_rows_get_defined_labels(documents, spark):
    found = {r.doc_id: r for r in language.identify_languages(documents, documents).collect()}
    assert found[0].lang_pred == found[1].lang_pred == "und" and found[5].lang_pred == "en"
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(documents, documents, labels).collect()
    assert len(scores) == len(TEXTS) + 1 and all(0 <= row.score <= 1 for row in scores)


def test_pipeline_stages_keep_columns_and_clean_documents(spark, documents, benchmark, scratch):
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    documents.write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        if name != "tokens":
            assert docs.columns == documents.columns
    assert {3, 4, 5, 8, 9, 11} <= {row.doc_id for row in docs.collect()}
    assert corpus_pipeline.run(spark, scratch).count() == docs.count()
