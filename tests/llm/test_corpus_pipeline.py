"""The corpus pipeline from documents to packed sequences.  All texts are made up for the test."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_each_stage_acts_on_what_the_one_before_kept(spark, tmp_path):
    passage = prose(99, 80)
    texts = [prose(0, 200), prose(1, 90) + " " + passage, passage + " " + prose(2, 90), prose(0, 200) + " end", "spam " * 300, "too short", None, "", prose(3, 3000)]
    spark.createDataFrame([(i, t, None, "a.test", None) for i, t in enumerate(texts)], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), SCHEMA)
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(kept[0]) == {0, 1, 2, 3, 8}
    assert set(kept[1]) == set(kept[2]) == {0, 1, 2, 8}
    assert kept[2][1] == texts[1] and len(kept[2][2].split()) < 110 and kept[2][2].endswith(prose(2, 90)[-300:])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {0, 1, 2, 8} and max(r.offset + r.length for r in packed) <= 2048


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_passages_are_cut_once_for_the_filter_and_the_result(spark):
    docs = spark.createDataFrame([(0, prose(0, 90), None, "a.test", None), (1, prose(0, 90), None, "a.test", None)], SCHEMA)
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert cut._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert [r.doc_id for r in cut.collect()] == [0]
