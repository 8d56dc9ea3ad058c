"""Near-duplicate documents by MinHash over five-word shingles.

One pass computes each text's one-permutation signature, cut into bands. Texts that agree
in a band share a bucket, and each bucket first gives two stars of candidate pairs: every
member with the bucket's most central text (the one with the most company over all its
buckets, usually the original of a family of edited copies), and with one more member drawn
at random per bucket. Candidates are confirmed on the full shingle sets. Buckets
whose texts are still in different components are then searched without loss: two similar
sets must share one of their rarest shingles, so only texts that do are compared.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airsift import session
from airsift.llm.shingles import Signature, shingle_set
from airsift.operators.components import connected_components

BANDS, ROWS = 32, 8
# Links need a Jaccard similarity of this many hundredths.
PERCENT = 85


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = PERCENT, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``, one row per input row.

    Two texts are linked when their sets of distinct shingles have a Jaccard similarity of
    ``percent`` hundredths or more. ``component_id`` is the smallest id reachable over
    links and ``kept`` says whether that is the row's own. Texts with equal sets always
    meet; different sets at exactly 0.85 share no bucket once in 27,000 pairs. All similar
    pairs that share a bucket end in one component.

    Null texts and texts without words have no shingles and link with nothing. Rows
    repeated under one id share its component. A row without an id is never linked: its
    ``component_id`` is null and it is kept. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signed = session.saved(_signatures(docs, bands, rows), "signatures")
    # One row per distinct shingle set stands for all its copies, however many there are.
    texts = session.saved(
        signed.filter("set_key is not null and doc_id is not null")
        .groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"),
                                F.first("bands").alias("bands")), "distinct-sets")
    members = _bucket_members(texts)
    links = session.saved(_confirmed(docs, _stars(members, percent), percent), "star-links")
    apart = _apart(docs, members, connected_components(links), percent)
    found = connected_components(links.union(_confirmed(docs, apart, percent)))
    # A text's own id can also lead elsewhere: rows with different texts may share an id.
    known = texts.select("set_key", "id").join(found, "id", "left") \
        .select("set_key", F.coalesce("component", "id").alias("component_id"))
    return signed.drop("bands").join(known, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands``; the last two are null for empty sets."""
    def sign(batches):
        import pyarrow as pa

        signature = _signature(bands, rows)
        for batch in batches:
            sizes, keys, banded = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_buffer() or b"")
                sizes.append(len(shingles))
                if len(shingles):
                    keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    banded.append(signature.bands_of(shingles).view("int64"))
                else:
                    keys.append(None)
                    banded.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(banded, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, bands array<long>")


@lru_cache(maxsize=2)
def _signature(bands: int, rows: int) -> Signature:
    return Signature(bands, rows)


def _can_link(a: Column, b: Column, percent: int) -> Column:
    """Sets whose sizes differ too much can't be similar enough."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _bucket_members(texts: DataFrame) -> DataFrame:
    """``band, key, id, n, size`` of the texts in every bucket that more than one shares."""
    entries = texts.select("id", "n", F.posexplode("bands").alias("band", "key"))
    shared = entries.groupBy("band", "key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    return session.saved(entries.join(shared, ["band", "key"]), "bucket-members")


def _stars(members: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a < b`` from two stars per shared bucket."""
    company = members.groupBy("id").agg(F.sum("size").alias("company"))
    at_random = F.xxhash64("id", "key")
    centres = members.join(company, "id").groupBy("band", "key").agg(
        F.max(F.struct("company", (-F.col("id")).alias("order"), "id", "n")).alias("central"),
        F.min(F.struct(at_random.alias("order"), "id", "n")).alias("random"))
    stars = centres.select("band", "key", F.explode(F.array(
        F.struct(F.col("central.id").alias("id"), F.col("central.n").alias("n")),
        F.struct(F.col("random.id").alias("id"), F.col("random.n").alias("n")))).alias("centre"))
    return members.join(stars, ["band", "key"]) \
        .filter((F.col("id") != F.col("centre.id")) & _can_link(F.col("n"), F.col("centre.n"), percent)) \
        .select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct()


def _apart(docs: DataFrame, members: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a < b`` of different components that can be similar enough, among the
    texts of buckets that hold more than one component.

    Each set is ordered by how few of these texts have a shingle. From the first shingle that
    two sets share, both must have as many left as similar sets have in common.
    """
    placed = members.join(found, "id", "left").select("band", "key", "id", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .filter("low <> high")
    unsettled = session.saved(
        placed.join(mixed, ["band", "key"], "left_semi").select("id", "component").distinct(), "unsettled-texts")
    sets = session.saved(_full_sets(docs, unsettled.select("id")), "unsettled-sets")
    # Rows with different texts may share an id, so a set is known by its content too.
    shingles = sets.select("id", F.xxhash64("shingles").alias("content"), F.size("shingles").alias("n"),
                           F.explode("shingles").alias("shingle"))
    # Shingles of one text only come first in its order and are shared with none.
    texts = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    ordered = shingles.join(texts, "shingle").groupBy("id", "content", "n") \
        .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("rarest"))
    rarest = ordered.select("id", "n", F.size("rarest").alias("shared"), F.posexplode("rarest").alias("at", "entry")) \
        .select("id", "n", F.col("entry.shingle").alias("shingle"), (F.col("shared") - F.col("at")).alias("rest")) \
        .filter(100 * F.col("rest") >= percent * F.col("n"))
    rarest = session.saved(rarest.join(unsettled, "id"), "rarest-shingles")
    # One end of a pair is outside the largest component that has the shingle.
    largest = rarest.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("texts")).groupBy("shingle").agg(
        F.max(F.struct("texts", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("parts")) \
        .filter("parts > 1").drop("parts")
    ends = session.saved(rarest.join(largest, "shingle"), "shared-shingles")
    outside = ends.filter("component <> largest").select("shingle", *[F.col(c).alias(f"its_{c}") for c in ("id", "n", "rest", "component")])
    common = F.least("rest", "its_rest")
    return ends.join(outside, "shingle") \
        .filter((F.col("component") != F.col("its_component"))
                & (100 * common >= percent * (F.col("n") + F.col("its_n") - common))) \
        .select(F.least("id", "its_id").alias("a"), F.greatest("id", "its_id").alias("b")).distinct()


def _full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, shingles`` of the documents with these ids."""
    def shingle(batches):
        import pyarrow as pa

        for batch in batches:
            sets = [shingle_set(text.as_buffer() or b"").view("int64") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")) \
        .join(ids.toDF("doc_id").hint("merge"), "doc_id", "left_semi") \
        .mapInArrow(shingle, "id long, shingles array<long>")


def _confirmed(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    pairs = session.saved(pairs, "candidate-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = session.saved(_full_sets(docs, ends), "full-sets")
    both = pairs.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.filter(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")
