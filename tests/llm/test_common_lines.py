"""Lines that many documents share, against brute force."""

import random
from collections import Counter

import numpy as np
import pytest

from tickerlens.llm import common_lines
from tickerlens.llm.common_lines import PerfectHash, hash_keys

BLANK = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def invented_docs() -> list[tuple]:
    """Texts made up for this test: shared lines in other case and with blanks around, rare and empty lines, odd rows."""
    rng = random.Random(5)
    shared = [f"Shared line {k} É" for k in range(30)]
    rows = [None, "", "\n\n", " \t ", "x", "long " * 60000 + "\nshared line 3 É", "a\r\nb\r\n"]
    for i in range(120):
        lines = [f"own line {i} {k}" for k in range(3)] + rng.sample(shared[:3 + i // 5], 3)
        lines += [rng.choice(["", "  "]), lines[3], f"\t{lines[4].upper()} ", "shared line é"]
        rng.shuffle(lines)
        rows.append("\n".join(lines))
    return [(i if i % 10 else None, text, "clash") for i, text in enumerate(rows)]


def expected(rows: list[tuple], least: int) -> list[tuple]:
    key = lambda line: line.strip(BLANK).translate(LOWER)
    split = [(i, (text or "").split("\n")) for i, text, *_ in rows]
    found = Counter(k for _, lines in split for k in {key(line) for line in lines})
    out = []
    for i, lines in split:
        kept = [line for line in lines if not key(line) or found[key(line)] < least]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


@pytest.mark.parametrize("shard_keys, block_bytes", [(100_000, 1 << 20), (4, 100)])
def test_common_lines_match_brute_force(spark, shard_keys, block_bytes):
    """The small sizes make several shards and several passes."""
    rows = invented_docs()
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string").repartition(5)
    got = common_lines.without_common_lines(docs, 10, shard_keys, block_bytes).collect()
    assert Counter(map(tuple, got)) == Counter(expected(rows, 10))


def test_empty_table(spark):
    assert common_lines.without_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = hash_keys([str(k).encode() for k in range(5000)])
    hashed = PerfectHash.build(keys)
    assert np.array_equal(np.sort(hashed.find(keys)), np.arange(5000))
