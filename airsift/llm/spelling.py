"""Spelling variants: frequent words one edit apart, found by asymmetric q-chunks.

A word of ``L`` letters contributes two disjoint chunks, its first and last ``L // 2`` letters.
One inserted, deleted or replaced letter leaves at least one of them whole, at most one place
further on. So the other word contributes its positional grams of that length, and words that share
a chunk within a shift of one are compared in full. Only the vocabulary is joined, never
the occurrences. A vocabulary grows with its texts and packs into small files, so these joins sort
and merge: sent whole to every executor, it would first have to fit the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airsift import session

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 6
LEAST_COUNT = 5
# How many times as frequent the usual form of a word must be.
DOMINANCE = 5


def words_of(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a row and column ``word`` for each run of letters; only A-Z are lower-cased.

    Letters are A-Z, a-z and U+00C0 to U+00FF. Null and empty texts have no words.
    """
    runs = F.regexp_extract_all(F.translate(F.col(text_col), UPPER, LOWER), F.lit("[a-z\\u00C0-\\u00FF]+"), F.lit(0))
    others = [F.col(c) for c in docs.columns if c not in (text_col, "word")]
    return docs.select(*others, F.explode(runs).alias("word"))


def _key(length: Column, last: int, gram: Column) -> Column:
    """Stands for a chunk: the length of its word, which end it is from, and its letters."""
    return F.xxhash64(length, F.lit(last), gram)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``: all pairs of words, in both orders, that differ by exactly one letter.

    ``words(word)`` holds each word once, with two letters at least.
    """
    length, half = F.length("word"), F.floor(F.length("word") / 2).cast("int")
    chunks = words.select(F.col("word").alias("near"), F.explode(F.array(
        _key(length, 0, F.substring("word", 1, half)), _key(length, 1, F.substring("word", length - half + 1, half))
    )).alias("key"))

    # Grams are taken for each length that the other word may have. Of all places in the word, only
    # those within one of the chunk's own can match, so no others are made.
    other = F.col("other")
    q = F.floor(other / 2).cast("int")
    place = F.when(F.col("last") == 0, 1).otherwise(other - q + 1) + F.col("shift")
    grams = words.withColumn("other", F.explode(F.array(length - 1, length, length + 1))) \
        .withColumn("last", F.explode(F.array(F.lit(0), F.lit(1)))) \
        .withColumn("shift", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))) \
        .withColumn("place", place).filter((F.col("place") >= 1) & (F.col("place") + q - 1 <= length)) \
        .select("word", F.xxhash64("other", "last", F.substring("word", F.col("place"), q)).alias("key"))
    found = grams.join(chunks.hint("merge"), "key") \
        .filter((F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    pairs = found.select("word", "near").distinct()
    return pairs.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"),
                                                                           F.col("word").alias("near")))).alias("p")).select("p.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms(word, form)``: each word's form, its form's form and so on.

    Every pass doubles the way followed; a form is several times as frequent as its word, so
    ways are short and never closed.
    """
    roots = session.saved(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = session.saved(roots.join(further.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = step.drop("moved")
        if step.filter("moved").isEmpty():
            return roots


def spelling_variants(occurrences: DataFrame) -> DataFrame:
    """The usual form of each frequent word: word, form, root, n, n_near, form_n.

    ``occurrences`` has one row per occurrence in column ``word``; null words are left out. Words
    of six letters or more that occur five times or more (``n``) are compared. A word's form is its
    most frequent near word (the first by code point if several are), if that is at least five
    times as frequent; ``root`` follows forms to the last one. Words without near ones have themselves as
    root and NULL as form. An empty table gives no rows.
    """
    words = session.saved(
        occurrences.filter(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= LEAST_COUNT), "words")
    near = near_words(words.select("word")).join(words.toDF("near", "near_n").hint("merge"), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= DOMINANCE * F.col("n")
    forms = session.saved(words.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.n")).alias("form_n")), "forms")
    return forms.join(_roots(forms).hint("merge"), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
