"""Mixing document sources to target shares by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight; the smallest keys
come first. A source's target is met by complete passes over it and then by the documents
with the smallest keys up to the words that are left; a document longer than these is passed
over. Running sums are taken per key range and carried over, so one source may hold any share
of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airsift import session

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
# Words in the mix as a share of all words, and the most passes over any source.
SHARE, PASSES = 1.5, 2
# Rows that one task sorts, on average.
ROWS_PER_RANGE = 10_000
# Documents of a source in the order in which they are taken.
ORDER = ("key", "doc_id", "size", "row")


def quality_weight(text: Column, size: Column) -> Column:
    """1 for texts of ordinary word length (3 to 12 characters a word), else one half."""
    return F.when(F.length(text).between(4 * size, 13 * size), 1.0).otherwise(0.5)


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   passes: int = PASSES) -> DataFrame:
    """``sizes`` (``source, source_size``) with each source's ``target`` words.

    Sources in code-point order, null last, weigh ``weights``, repeating, and divide
    ``share`` times all words in proportion. No target exceeds ``passes`` times its source;
    what a full source can't take goes to the others by weight. The single-partition
    windows hold one row per source.
    """
    cap = F.col("source_size") * float(passes)
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    ranked = sizes.withColumn("cap", cap).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                               ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    # Sources fill in the order of cap / weight. The words a unit of weight gets if all
    # sources before this one are full is highest at the first that doesn't fill.
    before = F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    per_weight = (share * F.sum("source_size").over(everything) - before) / rest
    return ranked.withColumn("per_weight", per_weight) \
        .withColumn("per_weight", F.max("per_weight").over(everything)) \
        .select("source", "source_size",
                F.least("cap", F.col("per_weight") * F.col("weight")).alias("target"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weight: Column | None = None, weights: tuple = WEIGHTS, share: float = SHARE,
        passes: int = PASSES, seed: int = 17) -> DataFrame:
    """``doc_id, size, source_size, target, taken``, one row per input row.

    ``size`` counts the text's words (0 if null); ``taken`` counts the words that the mix
    takes from the document, each pass over it once more, and is a multiple of ``size``.
    ``weight`` is a document's quality weight (default ``quality_weight``); null or
    non-positive ones count as one half. The last document taken from a source is the one
    whose size fits the words left best. Draws depend on ids and ``seed`` only, so a rerun
    agrees. Null sources form a source; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.regexp_count(text, F.lit(WORD)).cast("long")
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"),
                        (quality_weight(text, size) if weight is None else weight).alias("weight"))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    drawn = session.saved(sized.select(
        "doc_id", "source", "size",
        (-F.log(uniform) / F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.5)).alias("key"),
        F.monotonically_increasing_id().alias("row")), "drawn-keys")

    counted = drawn.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    counted = session.saved(counted, "source-sizes")
    targets = source_targets(counted.drop("n"), weights, share, passes)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = session.saved(
        counted.select("source", F.ceil(F.col("n") / ROWS_PER_RANGE).alias("ranges"))
        .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .withColumn("whole", whole).withColumn("left", F.col("target") - F.col("whole") * F.col("source_size")),
        "source-plan")

    ranged = _with_source(drawn, plan).withColumn(
        "range", F.floor((1 - F.exp(-F.col("key"))) * F.col("ranges")))
    steps = _steps(ranged, plan.select("source", F.col("left").alias("gap")))
    within = F.exists("steps", lambda s: (F.col("size") <= s["gap"]) & (F.struct(*ORDER) <= s["cut"]))
    summed = session.saved(
        _with_source(ranged, steps, "left").withColumn("first", F.coalesce(within, F.lit(False)))
        .select("doc_id", "source", "size", "key", "row", "source_size", "target", "whole", "left", "first"),
        "first-documents")

    gaps = summed.groupBy("source").agg(
        (F.first("left") - F.coalesce(F.sum(F.when(F.col("first"), F.col("size"))), F.lit(0))).alias("gap"))
    misfit = F.abs(F.col("size") - F.col("gap"))
    closing = _with_source(summed.filter("not first"), gaps).filter(misfit < F.col("gap")) \
        .groupBy("source").agg(F.min(F.struct(misfit.alias("misfit"), "key", "row"))["row"].alias("closing"))
    return _with_source(summed, closing, "left").select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * (F.col("whole") + (F.col("first") | F.coalesce(F.col("row") == F.col("closing"), F.lit(False)))
                          .cast("long"))).alias("taken"))


def _steps(ranged: DataFrame, gaps: DataFrame) -> DataFrame:
    """``source, steps``: a document is taken if it is no longer than the ``gap`` of one of its
    source's steps and not after that step's ``cut``.

    That is the same as going through a source in order and taking all that still fits. A
    step goes on to the first document that doesn't; the next one leaves out all that are
    longer than the words still left.
    """
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    to_here = Window.partitionBy("source", "range").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    documents = ranged.select("source", "range", "size", F.struct(*ORDER).alias("order")).filter("size > 0")
    state = gaps.withColumn("cut", F.lit(None).cast(documents.schema["order"].dataType))
    done = []
    while True:
        fitting = _with_source(documents, state).filter(
            (F.col("size") <= F.col("gap")) & (F.col("cut").isNull() | (F.col("order") > F.col("cut"))))
        ranges = session.saved(
            fitting.groupBy("source", "range", "gap").agg(F.sum("size").alias("words"), F.max("order").alias("last"))
            .withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0))), "range-sums")
        if ranges.isEmpty():
            break
        over = F.col("start") + F.col("words") > F.col("gap")
        split = ranges.filter(over & (F.col("start") < F.col("gap"))) \
            .select(F.col("source").alias("s"), F.col("range").alias("r"), "start")
        inside = fitting.join(split, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r"))) \
            .withColumn("sum", F.col("start") + F.sum("size").over(to_here)).filter("sum <= gap")
        step = ranges.filter(~over).select("source", "gap", F.col("last").alias("cut"), (F.col("start") + F.col("words")).alias("sum")) \
            .union(inside.select("source", "gap", F.col("order").alias("cut"), "sum")) \
            .groupBy("source", "gap").agg(F.max("cut").alias("cut"), F.max("sum").alias("sum"))
        step = session.saved(step, "steps")
        done.append(step.select("source", "gap", "cut"))
        state = step.select("source", (F.col("gap") - F.col("sum")).alias("gap"), "cut")
    taken = reduce(DataFrame.union, done, state.limit(0))
    return taken.groupBy("source").agg(F.collect_list(F.struct("gap", "cut")).alias("steps"))


def _with_source(rows: DataFrame, by_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the source, null meeting null."""
    named = by_source.withColumnRenamed("source", "its_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("its_source")), how).drop("its_source")
