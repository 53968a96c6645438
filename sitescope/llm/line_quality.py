"""Quality rules for documents: repetition inside a text, and boilerplate lines across texts.

A line that many distinct texts of one host share is boilerplate.  Such lines are removed, and a
document that has little left without them is rejected.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitescope.session import reliable_checkpoint

SPACE = r"[ \t\n\x0B\f\r]"


@dataclasses.dataclass(frozen=True)
class QualityRule:
    """Limits for documents and lines.

    Lines in more than ``line_texts`` distinct texts of a host are boilerplate.  Lines of more than
    ``line_words`` words may be shared prose: they are boilerplate in more than ``long_line_texts``
    texts, and their first copy stays.  A document needs ``min_words`` words, and ``min_left``
    percent of them outside boilerplate.
    """

    min_words: int = 20
    window: int = 8
    max_repeated: int = 30
    line_texts: int = 20
    line_words: int = 25
    long_line_texts: int = 20
    min_left: int = 30


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: str, size: int) -> Column:
    """Words of the array column that lie in a window of ``size`` words found twice or more."""
    column = F.col(words)
    inside = F.greatest(F.size(column) - size + 1, F.lit(0))
    windows = F.slice(F.transform(column, lambda _, i: F.xxhash64(F.slice(column, i + 1, size))), F.lit(1), inside)

    def covered(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, i: (x["hash"] == F.get(ordered, i - 1)["hash"]) | (x["hash"] == F.get(ordered, i + 1)["hash"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x["at"])), start,
            lambda done, at: F.struct((done["words"] + at + size - F.greatest(at, done["end"])).alias("words"), (at + size).alias("end")),
            lambda done: done["words"],
        )

    def placed(hashes: Column) -> Column:
        return F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    return bound(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bound(placed(hashes), covered)))


def text_measures(documents: DataFrame, rule: QualityRule) -> DataFrame:
    """Per document: words, their characters, symbols, repeated lines and words in repeated windows."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    split = documents.select(
        "doc_id",
        F.filter(F.split(text, SPACE + "+"), lambda word: word != "").alias("words"),
        (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        bound(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
    )
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        repeated_words("words", rule.window).cast("long").alias("n_repeat_words"),
    )


def normalised(line: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(line, SPACE + "+", " ")))


def boilerplate_lines(documents: DataFrame, rule: QualityRule) -> DataFrame:
    """Lines of each document that too many texts share.

    doc_id, lines (hashes), short_words (in short lines, repetitions included) and long_lines (host,
    line and words of each long one).
    """
    host, text_hash = F.coalesce("source", F.lit("")), F.xxhash64("text")
    lines = documents.where("text IS NOT NULL").select("doc_id", host.alias("host"), text_hash.alias("text_hash"), F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.select("doc_id", "host", "text_hash", normalised(F.col("line")).alias("line")).where("line != ''")
    lines = lines.select("doc_id", "host", "text_hash", F.xxhash64("line").alias("line"), F.size(F.split("line", " ")).alias("n"))
    long = F.col("n") > rule.line_words
    texts = lines.select("host", "line", "n", "text_hash").distinct().groupBy("host", "line", "n").count()
    texts = texts.where(F.col("count") > F.when(long, rule.long_line_texts).otherwise(rule.line_texts))
    found = lines.join(texts.select("host", "line"), ["host", "line"])
    return found.groupBy("doc_id").agg(
        F.collect_set("line").alias("lines"),
        F.sum(F.when(long, 0).otherwise(F.col("n"))).alias("short_words"),
        F.collect_list(F.when(long, F.struct("host", "line", "n"))).alias("long_lines"),
    )


def first_copies(judged: DataFrame) -> DataFrame:
    """Long lines whose first copy a document has: doc_id, first_lines (hashes)."""
    copies = judged.select("doc_id", F.explode("long_lines").alias("copy")).select("doc_id", "copy.host", "copy.line")
    return copies.groupBy("host", "line").agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").agg(F.collect_set("line").alias("first_lines"))


def quality_verdicts(documents: DataFrame, rule: QualityRule = QualityRule()) -> DataFrame:
    """Measures and verdict of every document (doc_id, text, source).

    ``base_failed``: too few words, or too many in repeated windows.  ``kept`` is false for these
    and for documents that boilerplate lines leave depleted; ``boilerplate`` has the hashes of those
    lines.  A long line stays in the first document, by doc_id, that is kept when only short lines
    count, and that document is kept, so shared prose is never lost.  A missing or empty text has no
    words and fails; a missing source is a host of its own.  Copies of one text count once for a
    line.  Other columns are ignored, and an empty table gives no rows.
    """
    failed = (F.col("n_words") < rule.min_words) | (100 * F.col("n_repeat_words") > rule.max_repeated * F.col("n_words"))

    def depleted(removed: Column) -> Column:
        left = F.col("n_words") - removed
        return (left < rule.min_words) | (100 * left < rule.min_left * F.col("n_words"))

    judged = text_measures(documents, rule).join(boilerplate_lines(documents, rule), "doc_id", "left")
    judged = reliable_checkpoint(judged)  # else texts are measured again for first copies and for a filter on the verdict
    short_words = F.coalesce("short_words", F.lit(0))
    long_words = F.coalesce(F.aggregate("long_lines", F.lit(0).cast("long"), lambda total, line: total + line["n"]), F.lit(0))
    judged = judged.join(first_copies(judged.where(~failed & ~depleted(short_words))), "doc_id", "left")
    kept = ~failed & (F.col("first_lines").isNotNull() | ~depleted(short_words + long_words))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), kept.alias("kept"),
        F.when(F.col("first_lines").isNull(), F.col("lines")).otherwise(F.array_except("lines", "first_lines")).alias("boilerplate"),
    )


def clean_documents(documents: DataFrame, rule: QualityRule = QualityRule()) -> DataFrame:
    """The kept documents, with all their columns, without their boilerplate lines."""
    verdicts = quality_verdicts(documents, rule).where("kept").select(F.col("doc_id").alias("kept_id_"), F.col("boilerplate").alias("boilerplate_"))
    joined = documents.join(verdicts.dropDuplicates(["kept_id_"]), F.col("doc_id") == F.col("kept_id_"))
    rest = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("boilerplate_", F.xxhash64(normalised(line))))
    text = F.when(F.col("boilerplate_").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    return joined.select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns])
