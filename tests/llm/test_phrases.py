import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventide.llm import phrases

ROWS = "lang string, text string, rank string, phrase string"


def brute(rows, best):
    """Count every phrase and keep the best of those that none around replaces."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        gone = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        found = []
        for p, a in frequent.items():
            if p not in gone:
                s, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-s, -a, " ".join(p).encode(), l, r))
        out |= {(lang, k, p.decode(), -a, l, r, total[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(found)[:best], 1)}
    return out


@pytest.mark.parametrize("best", [5, 40, 2000])
def test_phrases_equal_brute_force(spark, odd_texts, best):
    rng = np.random.default_rng(8)
    stock = ["New York city hall", "in spite of", "déjà vu", "a b c d e", "of the", "the end of the"]
    common = ["the", "of", "a", "end", "City", "x1", "vu", "in", "été", "york"]
    rows = [(t and "en", t) for t in odd_texts]
    for i in range(900):
        parts = [rng.choice(stock) if rng.random() < 0.3 else " ".join(rng.choice(common, rng.integers(1, 5))) for _ in range(8)]
        rows.append((["en", "fr", None][i % 3], rng.choice([". ", " ", ",", "\t", "\n"]).join(parts)))
    got = phrases.best_phrases(spark.createDataFrame([(*r, "own", "own") for r in rows], ROWS).repartition(3), best).collect()
    expected = brute(rows, best)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 10


def test_words_spelled_like_a_language(spark):
    # Made-up texts, in one task: each language has words that are the other's name.
    rows = [("en", "es la vida es en fin"), ("es", "en la mesa en es fin")] * 40 + [("en", "es"), ("es", "la mesa")] * 7
    got = phrases.best_phrases(spark.createDataFrame([(*r, "own", "own") for r in rows], ROWS).coalesce(1)).collect()
    assert {tuple(r) for r in got} == brute(rows, 2000) and len(got) > 1


def test_no_phrases(spark):
    rows = spark.createDataFrame([("en", "a b", None, None), (None, None, None, None)], ROWS)
    assert phrases.best_phrases(rows).count() == 0 and phrases.best_phrases(rows.limit(0)).count() == 0
