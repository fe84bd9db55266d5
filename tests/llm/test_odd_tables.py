"""Empty tables, and ids that stand on several texts."""

import pytest

import corpus_pipeline
from playlake.llm import bpe, decontamination, language, near_duplicates, secret_scan, toxicity, url_rules, word_pieces

TEXTS = ["the small river runs past the old stone mill today " * 3, "quite another text that has nothing to do with any mill or stone"]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(1, TEXTS[0], "en"), (2, TEXTS[1], "en")], "doc_id long, text string, lang string")


def test_texts_that_share_an_id_are_all_kept(spark, documents):
    rows = [(5, TEXTS[0]), (5, TEXTS[1]), (5, TEXTS[1]), (7, TEXTS[0] + "today"), (None, TEXTS[0]), (9, None), (9, None)]
    table = spark.createDataFrame([(*row, k % 1) for k, row in enumerate(rows)], "doc_id long, text string, number int")
    for order in (table, table.repartition(3).orderBy("text")):
        kept = near_duplicates.keep_one_of_each(order)
        assert kept.columns == table.columns
        assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted(
            [(5, TEXTS[0]), (5, TEXTS[1]), (None, TEXTS[0]), (9, None)], key=repr
        )


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.where("false")
    labels = spark.createDataFrame([(1, 0, 1)], "doc_id long, quality int, toxic int")
    rules = spark.createDataFrame([("com", "/", "allow")], "host string, path string, verdict string")
    pages = spark.createDataFrame([], "page_id long, url string")
    items = spark.createDataFrame([(1, TEXTS[0])], "item_id long, text string")
    for made in (
        secret_scan.scan_texts(none),
        bpe.encode_texts(none),
        toxicity.score_toxicity(none, documents, labels),
        language.identify_languages(none, documents),
        url_rules.judge_urls(pages, rules),
        word_pieces.count_word_pieces(none),
        decontamination.find_contamination(none, items),
    ):
        assert made.isEmpty()


def test_pipeline_stages_take_empty_tables(spark, documents, tmp_path):
    none = documents.where("false")
    spark.createDataFrame([(1, TEXTS[0])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, str(tmp_path)).isEmpty()
