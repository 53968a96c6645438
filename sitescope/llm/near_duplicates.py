"""Near-duplicate documents by MinHash, with every link confirmed on the full shingle sets.

Texts with the same shingles form a class and are compared as one.  Signatures are cut into bands;
classes that share a band fall into one bucket.  A bucket proposes a star, its hub with each other
member, so its pairs grow with its size, not with the square.  Where a bucket still holds several
components after that, its members could be linked past the hub: small buckets are then compared in
full.  In larger ones, only members outside the largest component look for partners, and only if enough
of their shingles occur in any other member.  They meet the most typical member of each length, and new
hubs until no further link turns up.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitescope.llm.components import connected_components
from sitescope.llm.shingles import band_hashes, shingle_set, signature
from sitescope.session import reliable_checkpoint


@dataclasses.dataclass(frozen=True)
class NearDuplicateRule:
    """Which documents are linked, and how candidates are found.

    Two sets are linked if they share at least ``percent`` of their union.  With 32 bands of 4 bins
    a pair at 75 % meets in some bucket with a probability of 0.999995.
    """

    words: int = 5
    percent: int = 75
    bins: int = 128
    band_rows: int = 4
    small_bucket: int = 32
    new_hubs: int = 16


def shingle_features(documents: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Per document: number of shingles, a 128-bit digest of the set (NULL if empty), and band hashes."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part, sizes, digests, bands = batch.slice(at, 1024), [], [], []
                for text in part.column(1):
                    shingles = shingle_set(text.as_py(), rule.words)
                    sizes.append(len(shingles))
                    digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                    bands.append(band_hashes(signature(shingles, rule.bins), rule.band_rows).view(np.int64) if len(shingles) else None)
                columns = [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>")


def shingle_arrays(documents: DataFrame, words: int) -> DataFrame:
    """The full shingle set of each document: node, shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                sets = [shingle_set(text.as_py(), words).view(np.int64) for text in part.column(1)]
                yield pa.record_batch({"node": part.column(0), "shingles": pa.array(sets, pa.list_(pa.int64()))})

    return documents.select("doc_id", "text").mapInArrow(run, "node bigint, shingles array<bigint>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The distinct ``pairs`` (a, b) whose sets are similar enough, written to the work folder."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    met = pairs.select("a", "b").distinct().join(left, "a").join(right, "b")
    return reliable_checkpoint(met.where(100 * shared >= percent * union).select("a", "b"))


def near_duplicate_classes(documents: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()) -> DataFrame:
    """Groups of linked ``documents`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id that a document reaches through links; the document that
    bears it is kept.  A text without words has no shingles and no links.  Repeated rows get equal
    results, other columns are ignored, and an empty table gives no rows.
    """
    features = reliable_checkpoint(shingle_features(documents, rule))
    classes = features.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("node"))
    classes = reliable_checkpoint(classes)

    banded = features.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "bands").join(classes.select("node"), "node", "left_semi")
    banded = banded.select("node", "n", F.explode("bands").alias("band")).distinct()
    shared = banded.groupBy("band").agg(F.min(F.struct("node", "n")).alias("hub"), F.count("*").alias("size")).where("size > 1")
    buckets = reliable_checkpoint(banded.join(shared, "band"))

    members = buckets.select(F.col("node").alias("doc_id")).distinct()
    sets = reliable_checkpoint(shingle_arrays(documents.select("doc_id", "text").join(members, "doc_id", "left_semi"), rule.words))

    alike = 100 * F.least("n", "other.n") >= rule.percent * F.greatest("n", "other.n")
    stars = buckets.withColumnRenamed("hub", "other").where((F.col("node") != F.col("other.node")) & alike)
    links = confirmed(stars.select(F.col("other.node").alias("a"), F.col("node").alias("b")), sets, rule.percent)
    components = connected_components(links)

    mixed = _mixed_buckets(buckets.where(F.col("size") <= rule.small_bucket), components)
    others = mixed.select("band", F.struct("node", "n", "component").alias("other"))
    apart = (F.col("node") > F.col("other.node")) & (F.col("component") != F.col("other.component"))
    pairs = mixed.join(others, "band").where(apart & alike)
    found = confirmed(pairs.select(F.col("other.node").alias("a"), F.col("node").alias("b")), sets, rule.percent)

    large, turn = buckets.where(F.col("size") > rule.small_bucket), 0
    while found.limit(1).count() or not turn:
        links = links.union(found)
        components = connected_components(links)
        turn += 1
        mixed = reliable_checkpoint(_linkable(_mixed_buckets(large, components), sets, rule.percent))
        hub = F.struct("node", "n", "component", "shared")
        # The one with the fewest shingles of its own.  Lengths of a class differ by a twentieth, so a member meets a dozen.
        typical = mixed.groupBy("band", F.floor(F.log("n") * 20)).agg(F.max_by(hub, F.struct(F.col("shared") / F.col("n"), "node")).alias("other"))
        drawn = F.xxhash64("node", "band", F.lit(turn))
        others = mixed.groupBy("band", F.pmod(drawn, F.lit(rule.new_hubs))).agg(F.min_by(hub, drawn).alias("other"))
        hubs = typical.select("band", "other").union(others.select("band", "other")).distinct()
        # Two sets can't have more in common than either shares with all others.
        common = (100 + rule.percent) * F.least("shared", "other.shared") >= rule.percent * (F.col("n") + F.col("other.n"))
        pairs = _outsiders(mixed).join(hubs, "band").where((F.col("component") != F.col("other.component")) & alike & common)
        found = confirmed(pairs.select(F.least("other.node", "node").alias("a"), F.greatest("other.node", "node").alias("b")), sets, rule.percent)

    labels = classes.join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return features.join(labels, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def _mixed_buckets(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Members of the buckets that hold more than one component, each with its own."""
    labelled = buckets.join(components, "node", "left").select("band", "node", "n", F.coalesce("component", "node").alias("component"))
    several = labelled.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    return labelled.join(several.select("band"), "band")


def _linkable(mixed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Bucket members of which enough shingles are ``shared`` with other members.

    A set whose own shingles exceed the rest can't reach the required similarity with any other.
    """
    shingles = sets.join(mixed.select("node").distinct(), "node", "left_semi").select("node", F.explode("shingles").alias("shingle"))
    own = shingles.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("node").alias("node")).where("holders = 1")
    own = own.groupBy("node").agg(F.count("*").alias("own"))
    shared = F.col("n") - F.coalesce("own", F.lit(0))
    return mixed.join(own, "node", "left").select("band", "node", "n", "component", shared.alias("shared")).where(100 * F.col("shared") >= percent * F.col("n"))


def _outsiders(mixed: DataFrame) -> DataFrame:
    """Bucket members outside the largest component of their bucket."""
    sizes = mixed.groupBy("band", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("band").agg(F.max_by("component", F.struct("size", "component")).alias("largest"))
    return mixed.join(largest, "band").where("component != largest")


def without_near_duplicates(documents: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()) -> DataFrame:
    """``documents``, with all their columns, less those that another document stands for."""
    dropped = near_duplicate_classes(documents, rule).where("NOT kept").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
