"""Pattern matches with their places in the text, as column expressions.

A span is ``struct<start, end, value>`` with offsets in code points, the end exclusive.
Matches are leftmost and don't overlap, as ``find`` gives them one after the other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,value:string>"


def find_spans(text: Column, pattern: str, needs: str | None = None) -> Column:
    """All matches of a Java ``pattern`` that can't be empty; an empty array for null texts.

    ``needs`` is a character that every match contains; texts without it are passed over fast.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if needs:
        found = F.when(F.contains(text, F.lit(needs)), found)
    # The texts between the matches give the places.
    between = F.split(text, pattern, -1)

    def follow(done, pair):
        start = done["at"] + F.length(pair["before"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found,
                       lambda before, match: F.struct(before.alias("before"), match.alias("match")))
    empty = F.array().cast(f"array<{SPAN}>")
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), follow,
                        lambda done: done["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(empty)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of an array of structs with these fields, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])
