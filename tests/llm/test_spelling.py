"""Spelling variants against brute force over all pairs of words."""

import random
import re
from collections import Counter

import pytest

from tickerlens.llm import spelling


def invented_docs() -> list[tuple]:
    """Texts made up for this test: words with slips of one character, chains of forms, ties, odd rows."""
    rng = random.Random(4)
    letters = "abcdefghé×"
    base = ["".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(60)] + ["aaaaa", "aaaaaa", "aaaaaaa", "Ärger", "ärger"]
    out = []
    for w in base:
        n = rng.choice([3, 4, 12, 50])
        out += [w] * n
        for _ in range(8):
            k, c = rng.randrange(len(w)), rng.choice(letters)
            out += [rng.choice([w[:k] + w[k + 1:], w[:k] + c + w[k:], w[:k] + c + w[k + 1:]])] * rng.choice([1, 3, 6, 6, 25])
    rng.shuffle(out)
    rows = [" ".join(w.upper() if w.isascii() and k % 9 == 0 else w for k, w in enumerate(out[i::40])) for i in range(40)]
    long = "x" * 3000
    rows += [None, "", "a1b2 c", f"{long} {long}y {long}", f"{long}y,{long}y", "Straße"]
    return [(i, t, "clash") for i, t in enumerate(rows)]


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(texts: list) -> set:
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, vs in near.items():
        best = min(vs, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("block_words", [256, 3])
def test_variants_match_brute_force(spark, block_words):
    """Small blocks make several tiles of one group."""
    rows = invented_docs()
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string").repartition(3)
    got = spelling.spelling_variants(docs, block_words=block_words).collect()
    assert {tuple(r) for r in got} == expected([t for _, t, _ in rows]) and len(got) > 100


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
