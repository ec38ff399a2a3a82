"""Operators without an SQL form against plain versions of what they compute."""

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from eventide.llm import bpe, language, mixing, ngrams, sharding


def plain_bigrams(training):
    """log10 probability of a text by an interpolated modified Kneser-Ney bigram model of the training texts."""
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    pairs = Counter(p for t in training for words in [split(t)] for p in zip([None, *words], words))
    before, after, known = Counter(w for _, w in pairs), defaultdict(list), {w for _, w in pairs}
    for (v, _), n in pairs.items():
        after[v].append(n)
    # Only the formula of the discounts is the library's; the counts behind it are these.
    of = lambda counts: ngrams.discounts(np.bincount([min(n, 5) for n in counts], minlength=6))
    off, follows = of(pairs.values()), of(before.values())
    spread = sum(follows[min(n, 3)] for n in before.values()) / len(pairs)

    def score(text):
        total, words = 0.0, split(text)
        for v, w in zip([None, *words], words):
            alone = max(before[w] - follows[min(before[w], 3)], 0) / len(pairs) + spread / (len(known) + 1)
            n = pairs[v, w]
            total += math.log10(max(n - off[min(n, 3)], 0) / sum(after[v]) + sum(off[min(k, 3)] for k in after[v]) / sum(after[v]) * alone
                                if v in after else alone)
        return total

    return score


def test_language_model_equals_a_plain_one(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["a", "B", "b", "ü", "c1", "rare"], [9, 3, 3, 2, 2, 0.2], k=rng.randrange(30))) for _ in range(60)] + [None, "", " \n"]
    frame = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    asked = [*texts[:20], "new words a b", "rare rare", "A\tb\x0bunseen", None]
    got = {r.doc_id: r.lm.score for r in ngrams.with_scores(frame(asked), ngrams.train(frame(texts))).collect()}
    score = plain_bigrams(texts)
    assert [got[i] for i in range(len(asked))] == pytest.approx([score(t) for t in asked])


def test_token_digests_equal_plain_merging(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)) as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}

    def ids(text):
        for piece in regex.findall(bpe.SPLIT_PATTERN, text):
            parts = [bytes([b]) for b in piece.encode()]
            while len(parts) > 1:
                rank, i = min((ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == math.inf:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            yield from (ranks[p] for p in parts)

    texts = [None, "", "I'll say it's 12,345.60!", "naïve  café\n\n\tdéjà vu ", "世界 Привет 🙂🙂", "a" * 700, " \r\n x\x00y", "Donaudampfschifffahrt " * 600]
    rows = bpe.token_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), bpe.read_ranks()).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        expected = [str(i) for i in ids(text)]
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(expected), hashlib.sha256(",".join(expected).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert len(rows) == len(texts)


def test_jump_hash_equals_one_key_at_a_time():
    def place(key, shards):
        at, state, nxt = 0, key % 2**64, 0
        while nxt < shards:
            at = nxt
            state = (state * 2862933555777941757 + 1) % 2**64
            nxt = int((at + 1) * (2**31 / ((state >> 33) + 1)))
        return at

    keys = [random.Random(1).randrange(-(2**63), 2**63) for _ in range(500)] + [0, -1, 2**63 - 1, -(2**63)]
    for shards in (1, 2, 40, 41, 5000):
        assert sharding.jump_hash(np.array(keys), shards).tolist() == [place(k, shards) for k in keys]


@pytest.mark.parametrize("sizes", [[10, 1000, 50, 7, 100_000], [5], [0, 3, 0, 900], [100] * 9])
def test_targets_equal_sharing_step_by_step(spark, sizes):
    names = [None if i == len(sizes) - 1 else f"s{i}" for i in range(len(sizes))]
    weight = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    most, target = {n: 3 * s for n, s in zip(names, sizes)}, {}
    while len(target) < len(names):
        free = [n for n in names if n not in target]
        share = {n: (sum(sizes) - sum(target.values())) * weight[n] / sum(weight[f] for f in free) for n in free}
        above = [n for n in free if share[n] > most[n]]
        target |= {n: most[n] for n in above} or share
    got = mixing.source_targets(spark.createDataFrame(list(zip(names, sizes)), "source string, size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(target)


def test_phrases_equal_greedy_longest_matches():
    rng = random.Random(8)
    made_up = {k: " ".join("".join(rng.choices(letters, k=rng.randrange(1, 7))) for _ in range(60)) for k, letters in (("xx", "abcd"), ("yy", "cdeü"))}
    parser = language.CrossParser(made_up)
    texts = [" ".join("".join(rng.choices("abcdeüz", k=rng.randrange(1, 9))) for _ in range(20))[: language.BLOCK // 2] for _ in range(40)]

    def phrases(text, sample):
        count, held = 1, b""
        for byte in text.encode():
            longer = held + bytes([byte])
            if longer not in sample:
                count, longer = count + 1, bytes([byte]) if bytes([byte]) in sample else b""
            held = longer
        return count

    data = [t.encode() for t in texts]
    got = parser.phrases(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    assert got.tolist() == [[phrases(t, made_up[k].encode()) for k in parser.names] for t in texts]
