import numpy as np
from pyspark.sql import functions as F

from eventide.llm import toxicity

ROWS = "doc_id long, text string, score string, hash string"


def brute_grams(text):
    """Every n-gram of a text's words, edges included."""
    cut = "".join(" " if ord(c) < 128 and not c.isalnum() else c for c in f" {text} ")
    return [cut[i : i + n] for n in toxicity.GRAMS for i in range(len(cut) - n + 1) if " " not in cut[i + 1 : i + n - 1]]


def test_subwords_equal_plain_ones():
    texts = ["", "a", "été in-a 世界", " two  words!"]
    grams, owner = toxicity.subwords(texts)
    for k, text in enumerate(texts):
        plain = brute_grams(text)
        assert (owner == k).sum() == len(plain)
        assert len(set(grams[owner == k])) == len(set(plain))


def made_up(rng, toxic):
    """A text made up for the tests; toxic ones hold a few of two mild insults."""
    words = rng.choice(["green", "table", "river", "morning", "window", "letter", "garden", "paper"], 40).tolist()
    return " ".join([*words, *(rng.choice(["blockhead", "nincompoop"], 3) if toxic else [])])


def test_unseen_misspellings_count(spark):
    rng = np.random.default_rng(3)
    docs = spark.createDataFrame([(i, made_up(rng, i % 3 == 0), None, None) for i in range(300)] + [(900, None, None, None), (901, "", None, None)], ROWS)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(900, 1), (901, 0), (5, None), (None, 1)], "doc_id long, toxic int")
    classifier = toxicity.learn(docs, labels)
    texts = ["green river BLOCKHEADD letter paper table", "green river garden letter paper table", None, "", "?!", "nincompop " + "window " * 9]
    rows = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], ROWS)
    got = {r["doc_id"]: r["toxicity"] for r in toxicity.with_toxicity(rows, classifier).collect()}
    assert got[0] > 0.7 > 0.3 > got[1] and got[5] > 0.7
    assert got[2] == got[3] == got[4] and 0 < got[2] < 1


def test_learning_from_one_label_or_nothing(spark):
    docs = spark.createDataFrame([(1, "a b c", None, None)], ROWS)
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for seen in (labels, labels.limit(0)):
        assert 0 <= toxicity.with_toxicity(docs, toxicity.learn(docs, seen)).first()["toxicity"] < 0.01
    assert toxicity.with_toxicity(docs.limit(0), toxicity.learn(docs, labels)).count() == 0


def test_long_texts_are_scored_whole(monkeypatch):
    rng = np.random.default_rng(4)
    worth = rng.normal(size=1 << toxicity.BUCKET_BITS)
    texts = ["", "some words in a row " * 50, "x" * 700, "short"]
    whole = toxicity.Classifier(worth, 0.1).scores(texts)
    monkeypatch.setattr(toxicity, "BLOCK_CHARS", 100)
    parts = toxicity.Classifier(worth, 0.1).scores(texts)
    assert np.allclose(whole[[0, 1, 3]], parts[[0, 1, 3]], atol=0.01) and abs(whole[2] - parts[2]) < 0.1


def test_held_out_toxicity(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = toxicity.document_toxicity(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").toPandas()
    toxic, score = got["toxic"] == 1, got["score"].rank()
    ahead = (score[toxic].mean() - (toxic.sum() + 1) / 2) / (~toxic).sum()
    assert ahead > 0.93 and got.loc[~toxic, "predicted"].mean() < 0.03
    assert got.loc[toxic, "predicted"].mean() > 0.4
