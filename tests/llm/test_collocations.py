"""Phrase counts and scores against brute force."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickerlens.llm import collocations


def invented_docs() -> list[tuple]:
    """Texts made up for this test: set phrases among random words, in several languages, with odd rows."""
    rng = random.Random(6)
    rows = [(None, "und"), ("", None), (" \t\n", "en"), ("one", "en"), ("...", "en"), ("very long " * 30000, "xx")]
    phrases = ["New York city hall", "state of the art", "of the", "Äpfel und Birnen", "in spite of", "a b a b a b"]
    for i in range(150):
        words = [rng.choice(phrases) if rng.random() < .3 else rng.choice(["the", "the", "of", f"w{rng.randint(0, 30)}"]) + rng.choice(["", "", ".", ", ", "\n"])
                 for _ in range(60)]
        rows.append(("  ".join(words), rng.choice(["en", "en", "de", None])))
    return [(*r, "clash") for r in rows]


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    f, out = {}, []
    for text, lang, *_ in rows:
        count = f.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            count.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, count in f.items():
        long = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inside = Counter()
        for p, a in long.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], a)
        found = []
        for p, a in long.items():
            if 100 * inside[p] < 80 * a:
                score, _, l, r = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        n = sum(a for p, a in count.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return out


@pytest.mark.parametrize("container_words, held_phrases, top", [(500_000, 500_000, 2000), (200, 1000, 7)])
def test_collocations_match_brute_force(spark, container_words, held_phrases, top):
    """The small sizes burst frequent words and spill many runs."""
    rows = invented_docs()
    docs = spark.createDataFrame(rows, "text string, lang string, n string").repartition(4)
    got = collocations.collocations(docs, 30, top, container_words, held_phrases).collect()
    want = expected(rows, 30, top)
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 10


def test_scores_of_large_counts_are_exact(spark):
    a, l, r = 4 * 10**15 + 7, 5 * 10**15 + 1, 9 * 10**15 + 3
    score = spark.range(1).select(collocations.cut_score(F.lit(a), F.lit(l), F.lit(r))).first()[0]
    assert score == 2_000_000 * a // (l + r)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
