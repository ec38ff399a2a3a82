from collections import Counter

import pytest

import corpus_pipeline

ROWS = "doc_id long, text string, lang string, source string, n_chars long, language string, _copy string"


def text(seed, words=40):
    return " ".join(f"{chr(97 + seed % 26)}{chr(97 + seed // 26)}word{k * (seed + 3) % 97}" for k in range(words))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), "own", "own") for i, t, lang, source in rows], ROWS)


@pytest.fixture
def odd(spark):
    """Made-up documents with null and repeated ids, equal rows, null columns and texts without words."""
    rows = [(None, text(1), "en", "a"), (None, text(2), "en", "b"), (7, text(3), "en", "a"), (7, text(4), None, "a"), (9, text(5), "en", None)]
    rows += [(8, text(6), "en", "b")] * 4 + [(10, None, "en", "a"), (11, "", None, None), (12, "?!", "en", "b")]
    return documents(spark, rows)


def texts(frame):
    assert frame.columns[:1] == ["doc_id"]
    return Counter((r["doc_id"], r["text"]) for r in frame.collect())


def test_stages_keep_rows_with_odd_ids(spark, odd):
    words = {(None, text(1)): 1, (None, text(2)): 1, (7, text(3)): 1, (7, text(4)): 1, (9, text(5)): 1}
    assert texts(corpus_pipeline.identify_language(spark, odd, "")) == words | {(8, text(6)): 4}
    # Equal rows are copies; texts without words are not.
    assert texts(corpus_pipeline.drop_near_copies(spark, odd, "")) == words | {(8, text(6)): 1, (10, None): 1, (11, ""): 1, (12, "?!"): 1}
    assert texts(corpus_pipeline.drop_repeated_passages(spark, odd, "")) == words | {(8, text(6)): 4, (12, "?!"): 1}
    assert sum(texts(corpus_pipeline.encode(spark, odd, "").withColumnRenamed("ids", "text").selectExpr("doc_id", "cast(size(text) as string) text")).values()) == 12


def test_nothing_to_learn_languages_from(spark, odd):
    unlabelled = odd.drop("lang").selectExpr("*", "cast(null as string) lang")
    assert texts(corpus_pipeline.identify_language(spark, unlabelled, "")) == texts(odd)


def test_a_clean_text_stays_beside_a_copy_of_the_same_id(spark):
    rows = [(1, text(1), None, None), (2, text(1) + " more", None, None), (2, text(2), None, None), (None, text(1), None, None)]
    assert texts(corpus_pipeline.drop_near_copies(spark, documents(spark, rows), "")) == {(1, text(1)): 1, (2, text(2)): 1}


def test_mix_counts_rows_not_ids(spark):
    rows = [(i % 5 or None, text(i % 600, 20 + i % 9), None, "ab"[i % 2]) for i in range(400)] + [(3, text(650), None, "b")] * 5
    docs = documents(spark, rows)
    got = texts(corpus_pipeline.mix_sources(spark, docs, ""))
    size = sum(len(t.split()) for _, t, _, _ in rows)
    assert abs(sum(n * len(t.split()) for (_, t), n in got.items()) - size) < 0.15 * size
    assert max(n for (_, t), n in got.items() if t != text(650)) <= 4


def test_empty_documents_pass_every_stage(spark, odd):
    docs = odd.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
