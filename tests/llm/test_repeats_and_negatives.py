"""Repeated strings, word runs and hard negatives against brute force and on odd rows.

All texts and vectors here are made up for the tests.
"""

import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitescope.llm import hard_negatives, periodic_runs, repeated_strings
from sitescope.session import reliable_checkpoint

ODD_TEXTS = [None, "", "  \n ", "one", "é" * 150, "x" * 700, "日本語 text " * 40, "a b c d e f", "la la la la la la la"]


def documents(spark, texts):
    rows = [(i, text, "clash", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, content string, runs string")


def letters(rng, n):
    return "".join(rng.choice("abcdefgh ") for _ in range(n))


def brute_repeats(texts, length):
    places = collections.Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        covered = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if places[text[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        spans = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        yield len(text), sum(covered), spans, bytes(b for b, c in zip(text, covered) if not c)


@pytest.mark.parametrize("length", [64, 200, 224])
def test_repeated_strings_match_brute_force(spark, length):
    rng = random.Random(length)
    passage = letters(rng, 900)
    texts = [*ODD_TEXTS, letters(rng, 500), "x" * 450, "ab" * 300]
    for _ in range(30):
        a, size = rng.randrange(600), rng.choice([length - 1, length, length + 1, length + 60, 300])
        texts.append(letters(rng, rng.randrange(120)) + passage[a : a + size] + letters(rng, rng.randrange(300)))
    texts += [texts[-1], texts[-2][:-1], letters(rng, 50) * 9]
    expected = list(brute_repeats([(t or "").encode() for t in texts], length))
    rows = repeated_strings.remove_repeated_strings(documents(spark, texts), length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == dict(enumerate(expected))


def test_strings_across_block_borders(monkeypatch):
    rng = random.Random(3)
    data = np.frombuffer(letters(rng, 5000).encode(), np.uint8)
    monkeypatch.setattr(repeated_strings, "BLOCK", 700)
    cells = list(repeated_strings.string_cells(data, np.array([0, 10, 1500, 1500, 5000]), 200, 200))
    starts = [(row, s + k) for rows, begin, counts, *_ in cells for row, s, n in zip(rows, begin, counts) for k in range(n)]
    assert sorted(starts) == [(1, i) for i in range(1291)] + [(3, i) for i in range(3301)]


def test_repeated_strings_of_odd_tables(spark):
    docs = documents(spark, ["y" * 100 + "z" * 150])
    assert repeated_strings.remove_repeated_strings(docs.limit(0)).count() == 0
    twice = repeated_strings.remove_repeated_strings(docs.union(docs)).collect()
    assert [(r.n_bytes, r.n_removed) for r in twice] == [(250, 250)] * 2
    nameless = repeated_strings.remove_repeated_strings(docs.union(docs.withColumn("doc_id", F.lit(None)))).collect()
    assert [r.n_removed for r in nameless] == [0, 0]
    with pytest.raises(ValueError):
        repeated_strings.remove_repeated_strings(docs, 500)


def brute_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > at and end - at + q >= max(6, 4 * q):
                found.setdefault((at, end - at + q), q)
            at = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_word_runs_match_brute_force(spark):
    rng, texts = random.Random(5), list(ODD_TEXTS)
    for _ in range(300):
        words = [str(rng.randrange(rng.choice([2, 4, 30]))) for _ in range(rng.randrange(150))]
        if words and rng.random() < 0.6:
            a = rng.randrange(len(words))
            p = 1 + (len(words) - a) // rng.randint(3, 10)
            words = [words[i if i < a else a + (i - a) % p] for i in range(len(words))]
        texts.append("\n ".join(words))
    rows = {r.doc_id: r for r in periodic_runs.periodic_runs(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = brute_runs(words)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_transform_round_trip():
    rows = np.random.default_rng(1).integers(0, periodic_runs.PRIME, (3, 64)).astype(np.uint64)
    assert (periodic_runs.restored(periodic_runs.transformed(rows)) == rows).all()


def test_long_runs_take_no_quadratic_time():
    words = np.concatenate([np.zeros(300_000, np.int64), np.arange(1, 70_001), np.arange(1, 70_001), np.arange(1, 70_001), np.arange(1, 70_001)])
    assert periodic_runs.find_runs(words, len(words)) == [(0, 300_000, 1), (300_000, 280_000, 70_000)]


def brute_negatives(rows, anchors, k, percent):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    for anchor, own, vector in usable:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, label) for i, label, v in usable if i != anchor)
        for top, positive, _ in [x for x in scored if x[2] == own][:k]:
            inside = [x for x in scored if x[2] != own and percent * -top <= 100 * -x[0] <= 100 * -top]
            for rank, (score, negative, _) in enumerate(inside[:k], 1):
                yield anchor, positive, rank, negative, -top, -score


def test_hard_negatives_broadcast_no_copies_of_the_anchors(spark):
    rows = spark.createDataFrame([(i, i % 2, [i, 1], []) for i in range(40)], "id long, label long, vector array<bigint>, tops array<bigint>")
    blocks = reliable_checkpoint(hard_negatives._blocks(rows, 8))
    numbers = [row.block for row in blocks.collect()]
    met = hard_negatives._met(hard_negatives._blocks(rows.where("id < 4"), 2), blocks, numbers, 2, lambda anchor, tops, scores, ids, same: [(anchor, len(ids))], "anchor bigint, n bigint")
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
    assert met.groupBy("anchor").sum("n").where("`sum(n)` = 40").count() == 4


def test_hard_negatives_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=8)
    rows = [(i, int(rng.integers(3)), [float(x) for x in np.round(centre + rng.normal(size=8) * 0.4, 1)]) for i in range(300)]
    rows += [(400 + i, i % 3, [-x for x in rows[0][2]]) for i in range(12)]
    rows += [(500, None, rows[0][2]), (501, 1, None), (502, 1, [None] + rows[0][2][1:]), (503, 1, [math.nan] + rows[0][2][1:]), (504, 9, rows[1][2]), (510, 1, [math.inf] * 8)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, label int, embedding array<float>, id string")
    expected = set(brute_negatives([(i, label, v and [x if x is None else float(np.float32(x)) for x in v]) for i, label, v in rows], set(range(0, 600, 10)) | {504}, 5, 80))
    anchors = (F.col("id") % 10 == 0) | (F.col("id") == 504)
    for block, anchor_block in ((8192, 256), (37, 5)):
        found = hard_negatives.hard_negatives(table.union(table.limit(20)), anchors, block=block, anchor_block=anchor_block).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert hard_negatives.hard_negatives(table.limit(0), anchors).count() == 0
    assert hard_negatives.hard_negatives(table, F.col("id") == -1).count() == 0
