import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import bpe, language, mixing, near_copies, ngrams, repeats, sharding
from eventide.llm.store import OpenArrays, write_array

ROWS = "doc_id long, text string, lang string, source string, n_chars long, language string, repeats string"


def frame(spark, texts):
    """Documents with extra columns named like those that operators add."""
    return spark.createDataFrame([(i, t, None, None, None, "own", "own") for i, t in enumerate(texts)], ROWS).repartition(3)


def test_tree_encoding_equals_whole_encoding(odd_texts):
    ranks = bpe.read_ranks()
    small = bpe.TreeEncoder(ranks, leaf_chars=7)
    for text in odd_texts:
        ids = small.encode(text or "")
        assert ids == small.leaf(text or "") and small.decode(ids) == (text or "").encode()


def test_token_ids_round_trip(spark, odd_texts):
    docs, ranks = frame(spark, odd_texts), bpe.read_ranks()
    rows = bpe.with_decoded(bpe.with_token_ids(docs, ranks), ranks).collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in rows} == {i: t or "" for i, t in enumerate(odd_texts)}
    assert bpe.token_digests(docs.limit(0), ranks).count() == 0


def test_languages(spark):
    made_up = {"xx": "lorem ipsum dolor sit amet ", "yy": "zug kraft wagen strom netz "}
    rows = spark.createDataFrame([(made_up[k] * 9, k) for k in made_up] + [("?", "xx"), (None, "yy")], "text string, lang string")
    samples = language.learn_samples(rows)
    texts = ["Dolor SIT amet, lorem!", "strom und netz kraft", "123 ...", "", None]
    got = {r["doc_id"]: r["language"] for r in language.with_language(frame(spark, texts), samples).collect()}
    assert [got[i]["lang_pred"] for i in range(5)] == ["xx", "yy", "und", "und", "und"]
    assert all(0 <= x["score"] <= 1 for x in got.values())
    assert language.with_language(frame(spark, texts), {}).where("language.lang_pred <> 'und'").isEmpty()


def test_workers_map_language_tables_instead_of_holding_them(spark):
    made_up = {"xx": "lorem ipsum dolor sit amet ", "yy": "zug kraft wagen strom netz "}
    mapped = language.parser(tuple(made_up.items()), language.write_tables(spark, made_up)).tables
    own = language.CrossParser(made_up).tables
    assert [t.tolist() for t in mapped] == [t.tolist() for t in own]
    # What is mapped from a file can't be written to.
    assert not any(t.flags.writeable for t in mapped)


def test_few_texts_are_hashed_at_once(monkeypatch, odd_texts):
    sizes = []
    monkeypatch.setattr(near_copies, "HASHED", 3)
    monkeypatch.setattr(near_copies, "tokens", lambda column: sizes.append(len(column)) or ngrams.tokens(column))
    words = [w.tolist() for w in near_copies.text_words(pa.array(odd_texts))]
    hashes, lengths = ngrams.tokens(pa.array(odd_texts))
    assert words == [w[:-1].tolist() for w in np.split(hashes, np.cumsum(lengths)[:-1])]
    assert max(sizes) == 3


def test_language_samples_hold_different_texts(spark):
    texts = ["the same text"] * 400 + [f"word {chr(97 + i)}" for i in range(20)]
    samples = language.learn_samples(spark.createDataFrame([(t, "xx") for t in texts], "text string, lang string"))
    assert all(samples["xx"].count(t) == 1 for t in set(texts))


def test_suffix_automaton_knows_every_substring():
    text = b"abracadabra abra"
    follow = language.suffix_automaton(text)

    def known(part):
        state = 0
        for byte in part:
            if byte not in follow[state]:
                return False
            state = follow[state][byte]
        return True

    assert all(known(text[a:b]) for a in range(len(text)) for b in range(a, len(text) + 1))
    assert not known(b"abrc") and not known(b"dd")


def test_held_out_language_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").where("lang IS NOT NULL")
    right = language.document_languages(spark, root).where("held_out").join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.98


def test_language_model_sums_to_one(spark):
    texts = ["a b a c", "A b", "b b b a", None, ""]
    model = ngrams.train(frame(spark, texts))
    words = ["a", "b", "c", "unseen"]
    # log10 P("a w") - log10 P(end | w) terms cancel when whole continuations are compared: check one step exactly.
    scored = ngrams.with_scores(frame(spark, ["", *words, *(f"{v} {w}" for v in words for w in words)]), model)
    got = {r["doc_id"]: r["lm"] for r in scored.collect()}
    counts = Counter("a b a c a b b b b a".split()) + Counter(end=5)
    total, kinds = sum(counts.values()), len(counts)
    assert (model.tokens, model.words) == (total, kinds)
    assert got[1]["base_score"] == pytest.approx(sum(math.log10((counts[x] + 1) / (total + kinds + 1)) for x in ("a", "end")))
    assert got[4]["n_known"] == 1 and got[0]["n_tokens"] == 1
    # All texts of up to two words, and no mass left over beyond longer ones.
    assert 0 < sum(10 ** x["score"] for x in got.values()) < 1


def test_language_model_of_nothing(spark):
    model = ngrams.train(frame(spark, ["x"]).limit(0))
    assert ngrams.with_scores(frame(spark, ["a b"]), model).first()["lm"]["n_known"] == 0


def test_runs_hold_every_passage_once():
    rng = np.random.default_rng(3)
    sizes = [0, 99, 100, 350, 0, 40, 101, 700, 0]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    runs = repeats.Runs(np.concatenate([rng.integers(0, 200, 900), np.full(490, 7)]).astype(np.uint8), ends)
    starts, owner = runs.passages(np.arange(len(runs.run)))
    assert starts.tolist() == [a + i for a, n in zip(ends, sizes) for i in range(n - repeats.LENGTH + 1)]
    assert (ends[runs.row[owner]] <= starts).all() and (starts + repeats.LENGTH <= ends[runs.row[owner] + 1]).all()
    assert len(repeats.Runs(np.zeros(0, np.uint8), np.zeros(3, np.int64)).run) == 0


def test_single_passages_are_found_without_anchors(tmp_path):
    known = {"run": np.array([5, 8], np.uint64), "doc": np.array([1, 4]), "place": np.array([30, 0])}
    for name, array in known.items():
        write_array(str(tmp_path), f"passages-{name}-0", array)
    asked = np.array([8, 5, 5, 5, 6], np.uint64)
    before, _ = repeats.Index(str(tmp_path), "passages", 5).earlier(asked, asked, np.array([4, 1, 1, 0, 9]), np.array([0, 31, 30, 99, 9]))
    assert before.tolist() == [False, True, False, False, False]


def brute_repeats(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - repeats.LENGTH + 1):
            part = data[p : p + repeats.LENGTH]
            if part in seen:
                gone[p : p + repeats.LENGTH] = [True] * repeats.LENGTH
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out.append((len(data), sum(gone), sum(g and not h for g, h in zip(gone, [False, *gone], strict=False)), hashlib.sha256(kept).hexdigest()))
    return out


def test_repeated_passages_equal_brute_force(spark, odd_texts):
    got = {r["doc_id"]: tuple(r["repeats"]) for r in repeats.with_repeats(frame(spark, odd_texts)).collect()}
    assert [got[i] for i in range(len(odd_texts))] == brute_repeats(odd_texts)
    texts = {r["repeats"]["kept"] for r in repeats.with_repeats(frame(spark, odd_texts), kept_text=True).collect()}
    assert "a" in texts and repeats.with_repeats(frame(spark, ["x"]).limit(0)).count() == 0


def test_near_copies(spark):
    words = [f"w{i}" for i in range(200)]
    edited = [*words[:100], "new", *words[101:]]
    other = [f"v{i}" for i in range(200)]
    half = words[:100] + other[:100]
    texts = [" ".join(words), " ".join(other), " ".join(edited), " ".join(words).upper(), " ".join(half), None, "", "one two", "one  two"]
    got = {r["doc_id"]: r["class_id"] for r in near_copies.near_copies(frame(spark, texts)).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7}
    assert near_copies.near_copies(frame(spark, texts).limit(0)).count() == 0


def test_near_copies_send_no_table_through_the_driver(spark):
    texts = [" ".join(f"w{i * k % 97}" for i in range(40)) for k in (1, 1, 2, 3)]
    assert "Broadcast" not in near_copies.near_copies(frame(spark, texts))._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("count", [16, 160])
def test_near_copies_in_one_bucket_equal_brute_force(spark, monkeypatch, count):
    rng, signed = random.Random(count), near_copies.signed
    monkeypatch.setattr(near_copies, "signed", lambda *a: signed(*a).withColumn("buckets", F.array(F.lit(7).cast("long"))))
    # Made-up pages around one license text; every fourth starts a chain of edited copies.
    license_text, pages = [f"w{i}" for i in range(150)], []
    for i in range(count):
        if i % 4 in (0, 1):
            pages.append(license_text + [f"own{i}-{k}" for k in range(rng.randrange(40, 70))])
        else:
            at = rng.randrange(150)
            pages.append(pages[-1][:at] + [f"edit{i}-{k}" for k in range(12)] + pages[-1][at + 12 :])
    sets = [{tuple(p[k : k + 5]) for k in range(len(p) - 4)} for p in pages]
    expected = list(range(count))
    for i in range(count):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if x == high else x for x in expected]
    assert count / 4 < len(set(expected)) < count
    got = {r["doc_id"]: r["class_id"] for r in near_copies.near_copies(frame(spark, [" ".join(p) for p in pages])).collect()}
    assert [got[i] for i in range(count)] == expected


def test_near_copies_with_a_repeated_line(spark):
    texts = []
    for i in range(20):
        shared = " ".join(f"s{i}-{k}" for k in range(150))
        texts += [shared, shared + (" " + " ".join(f"line{i}-{k}" for k in range(25))) * 20]
    got = {r["doc_id"]: r["class_id"] for r in near_copies.near_copies(frame(spark, texts)).collect()}
    assert got == {i: i - i % 2 for i in range(40)}


def test_mix_reaches_targets(spark):
    rows = [(i, "abc"[i % 3] if i % 7 else None, i % 50) for i in range(3000)] + [(None, "empty", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix(docs).toPandas()
    sums = got.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"))
    assert len(got) == len(rows) and abs(sums["target"].sum() - sums["size"].sum()) < 1
    assert ((sums["taken"] - sums["target"]).abs() <= 0.02 * sums["target"] + 3).all()
    assert (got["taken"] <= 3 * got["size"]).all()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_new_shard_only_takes_rows(spark):
    docs = spark.range(5000).withColumnRenamed("id", "doc_id")
    rows = docs.select("doc_id", sharding.shard_of(F.col("doc_id"), 9).alias("shard"), sharding.shard_of(F.col("doc_id"), 10).alias("grown"))
    got = sharding.with_slots(rows).toPandas()
    moved = got[got["shard"] != got["grown"]]
    assert set(moved["grown"]) == {9} and 0.05 < len(moved) / len(got) < 0.15
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_long_white_space_encodes(spark):
    e = bpe.TreeEncoder(bpe.read_ranks())
    # Short enough for the library alone, long enough to be cut out.
    for gap in (" " * 30_000, "\n " * 15_000, "　" * 25_000):
        for t in (gap, "a" + gap, gap + "b c", "x  y" + gap + "é" + gap):
            assert e.encode(t) == e.leaf(t)
    long = "a b" + " " * 1_000_000 + "c"
    assert e.decode(e.encode(long)) == long.encode() and len(e.encode(long)) == 1_000_002


def test_indexes_hold_more_arrays_than_files_may_be_open(tmp_path):
    resource = pytest.importorskip("resource")
    for k in range(300):
        write_array(str(tmp_path), f"part-{k}", np.arange(k))
    before = resource.getrlimit(resource.RLIMIT_NOFILE)
    used = len(os.listdir("/proc/self/fd")) if os.path.isdir("/proc/self/fd") else 100
    resource.setrlimit(resource.RLIMIT_NOFILE, (used + 60, before[1]))
    try:
        arrays = OpenArrays(str(tmp_path))
        assert [len(arrays[f"part-{k}"]) for k in range(300)] == list(range(300)) and len(arrays) == 300
        few = OpenArrays(str(tmp_path), most=7)
        assert [few[f"part-{k % 9}"].sum() for k in range(50)] == [sum(range(k % 9)) for k in range(50)] and len(few) <= 7
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, before)


def test_comparisons_grow_with_a_bucket_not_its_square(spark, monkeypatch):
    signed, similar, compared = near_copies.signed, near_copies.similar, []
    monkeypatch.setattr(near_copies, "signed", lambda *a: signed(*a).withColumn("buckets", F.array(F.lit(7).cast("long"))))
    monkeypatch.setattr(near_copies, "similar", lambda pairs, *a: (compared.append(pairs.count()), similar(pairs, *a))[1])
    # Made-up pages around one license text.
    license_text = [f"w{i}" for i in range(100)]
    for count in (40, 160):
        compared.clear()
        pages = [" ".join(license_text + [f"own{i}-{k}" for k in range(60)]) for i in range(count)]
        got = near_copies.near_copies(frame(spark, pages)).where("doc_id = class_id").count()
        assert got == count and len(compared) <= near_copies.ROUNDS + 2 and sum(compared) <= 3 * count
