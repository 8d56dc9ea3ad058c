"""Personal data in whole texts, by rules and a weakly supervised span classifier.

E-mail and IP addresses, card numbers and international phone numbers are taken by rule.
Looser patterns propose further spans (disguised e-mail addresses, national phone numbers,
identity numbers, names after a form of address). Three kinds of labelers vote on every
proposal: its form, word lists, and the words before it. Expectation-maximisation over the
counts of vote combinations estimates how reliable each labeler is, without any labelled
text; a logistic classifier is then trained on the votes' verdicts and decides.

All work on rows is done by built-in functions. The driver only sees the counts, at most one
for each combination of kind, votes and features (a few hundred, whatever the input).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airsift import session
from airsift.llm.spans import SPAN, find_spans, listed, overlaps

KINDS = ("email", "ip", "card", "phone")

_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
# Possessive and anchored at the first character that can start a match, so that long runs
# of matching characters take linear time; the matches are those of the plain patterns.
BASE = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=[0-9])(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSED = {
    "email": r"(?i)(?<![\w.-])[a-z0-9][a-z0-9._-]{1,40} ?[\[({]at[\])}] ?[a-z0-9-]{2,40}"
             r"(?: ?(?:[\[({]dot[\])}]|\.) ?[a-z0-9-]{2,20}){1,4}",
    "phone": r"(?=[0-9(])(?<![\w+.-])(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
    "id_number": r"(?=[0-9A-Z])(?<![\w-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7})(?![\w-])",
    "name": r"(?=[DFHMPS])\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Madame|Monsieur|Señor|Señora)\.? \p{Lu}\p{Ll}{1,20}(?: \p{Lu}\p{Ll}{1,20})?",
}
# A character without which there is no match.
NEEDS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
ALL_KINDS = (*KINDS, "id_number", "name")

# Words just before a span that speak for and against personal data.
FOR = r"(?i)(?:e-?mail|mail|contact|write|call|tel|phone|fax|mobile|cell|ssn|social security|iban|account|passport|name|dear|signed)\W*(?:\w+\W+)?$"
AGAINST = r"(?i)(?:order|invoice|version|isbn|issn|serial|part|item|sku|ref|reference|ticket|model|chapter|page)\W*(?:no\W*|number\W*|#)?$"
# Common given names and mail providers, and values that only serve as examples.
KNOWN = (r"(?i)\b(?:james|mary|john|anna|maria|peter|paul|michael|thomas|sarah|laura|david|robert|jose|juan|carlos|"
         r"marie|jean|pierre|hans|klaus|gmail|yahoo|hotmail|outlook|gmx|icloud|proton)\b")
EXAMPLE = r"(?i)000-00-0000|123-45-6789|(?:555[ .-]01[0-9]{2}$)|\bexample\b|\btest\b|\bfoo\b"
CONTEXT = 40
LABELERS = ("form", "gazetteer", "context")


def base_spans(text: Column, kind: str) -> Column:
    """The spans that the rule for ``kind`` accepts."""
    def digits(s):
        return F.regexp_replace(s["value"], "[^0-9]", "")

    accepts = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: F.forall(F.split(s["value"], r"\."),
                                 lambda part: part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")),
        "card": lambda s: F.call_function("luhn_check", digits(s)),
        "phone": lambda s: F.length(digits(s)).between(9, 15),
    }
    return F.filter(find_spans(text, BASE[kind], NEEDS[kind]), accepts[kind])


def _votes(text: Column, kind: str, s: Column) -> list[Column]:
    """1 for personal, 0 against, -1 for no opinion."""
    before = F.substring(text, F.greatest(s["start"] - CONTEXT + 1, F.lit(1)), F.least(s["start"], F.lit(CONTEXT)))
    digits = F.regexp_replace(s["value"], "[^0-9]", "")
    varied = F.size(F.array_distinct(F.split(digits, "")))
    form = F.lit(1) if kind in ("email", "name") else F.when(varied < 4, 0).otherwise(1)
    return [form,
            F.when(s["value"].rlike(EXAMPLE), 0).when(s["value"].rlike(KNOWN), 1).otherwise(-1),
            F.when(before.rlike(AGAINST), 0).when(before.rlike(FOR), 1).otherwise(-1)]


def proposals(text: Column, kind: str) -> Column:
    """Further spans with the labelers' votes and whether the value is long for its kind."""
    def described(s):
        votes = F.array(*[v.cast("int") for v in _votes(text, kind, s)])
        return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                        votes.alias("votes"), (F.length(s["value"]) > 16).cast("int").alias("long"))

    spans = find_spans(text, PROPOSED[kind])
    if kind == "email":  # few texts hold a disguised address at all
        spans = F.when(text.rlike(r"(?i)[\[({]at[\])}]"), spans).otherwise(F.array().cast(f"array<{SPAN}>"))
    return F.transform(spans, described)


def reliabilities(counts: dict[tuple, int], rounds: int = 50) -> tuple[float, list[tuple[float, float]], dict]:
    """The share of true spans, each labeler's P(vote 1) for true and for false spans, and
    P(true) by vote combination, by expectation-maximisation.

    ``counts`` has the number of spans by votes. Pseudo-counts (labelers that are right four
    times in five) keep the estimates sensible on few spans and fix which class is which.
    """
    share, rates = 0.5, [(0.8, 0.2)] * len(LABELERS)
    truth: dict[tuple, float] = {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = share, 1 - share
            for vote, (if_true, if_false) in zip(votes, rates):
                if vote >= 0:
                    yes *= if_true if vote else 1 - if_true
                    no *= if_false if vote else 1 - if_false
            truth[votes] = yes / (yes + no)
        total = sum(counts.values())
        share = (5 + sum(n * truth[v] for v, n in counts.items())) / (10 + total)
        rates = []
        for i in range(len(LABELERS)):
            voted = [(v[i], n, truth[v]) for v, n in counts.items() if v[i] >= 0]
            rates.append(((8 + sum(n * t for x, n, t in voted if x)) / (10 + sum(n * t for _, n, t in voted)),
                          (2 + sum(n * (1 - t) for x, n, t in voted if x)) / (10 + sum(n * (1 - t) for _, n, t in voted))))
    return share, rates, truth


def _inputs(kind: str, votes: tuple, is_long: int) -> list[float]:
    return [1.0, *(float(v == 1) for v in votes), *(float(v == 0) for v in votes), float(is_long),
            *(float(kind == k) for k in PROPOSED)]


def classifier(counts: dict[tuple, int], steps: int = 400) -> list[float]:
    """Weights of a logistic classifier on kind, votes and length, trained on the verdicts of
    the labelers. ``counts`` is keyed by ``(kind, votes, long)``."""
    by_votes: dict[tuple, int] = {}
    for (_, votes, _), n in counts.items():
        by_votes[votes] = by_votes.get(votes, 0) + n
    truth = reliabilities(by_votes)[2]
    total = sum(counts.values())
    rows = [(_inputs(*key), truth[key[1]], n / total) for key, n in counts.items()]
    weights = [0.0] * len(_inputs("", (-1,) * len(LABELERS), 0))
    for _ in range(steps):
        slope = [1e-3 * w for w in weights]
        for x, target, share in rows:
            miss = 1 / (1 + math.exp(-sum(a * b for a, b in zip(weights, x)))) - target
            for i, value in enumerate(x):
                slope[i] += share * miss * value
        weights = [w - 2.0 * g for w, g in zip(weights, slope)]
    return weights


def _accepted(s: Column, weights: list[float]) -> Column:
    votes = len(LABELERS)
    total = F.lit(weights[0]) + s["long"] * weights[1 + 2 * votes]
    for i in range(votes):
        vote = F.get(s["votes"], F.lit(i))
        total += F.when(vote == 1, weights[1 + i]).when(vote == 0, weights[1 + votes + i]).otherwise(0.0)
    for i, kind in enumerate(PROPOSED):
        total += F.when(s["kind"] == kind, weights[2 + 2 * votes + i]).otherwise(0.0)
    return total >= 0


def _place(s: Column) -> Column:
    return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))


def _placed_as(kind: str):
    return lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, base, added``, one row per input row, from the whole text.

    ``base`` and ``added`` are arrays of ``kind, start, end`` (code points, end exclusive): the
    spans taken by rule and those that the classifier accepts besides them, which never
    overlap the former. Both are in the order of ``ALL_KINDS``, then by start. Null and empty
    texts have none; repeated rows and null ids are kept as they are.
    """
    text = F.col("text")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # What is found is small beside the texts, so they are read once.
    found = session.saved(docs.select(
        "doc_id", F.concat(*[F.transform(base_spans(text, kind), _placed_as(kind))
                              for kind in KINDS]).alias("base"),
        F.concat(*[proposals(text, kind) for kind in PROPOSED]).alias("proposed")), "personal-data")
    combined = found.select(F.explode("proposed").alias("s")).groupBy("s.kind", "s.votes", "s.long").count()
    counts = {(r.kind, tuple(r.votes), r.long): r["count"] for r in combined.collect()}
    if not counts:
        return found.select("doc_id", "base", F.slice("base", 1, 0).alias("added"))
    weights = classifier(counts)
    new = F.filter("proposed", lambda s: _accepted(s, weights) & ~F.exists("base", lambda b: overlaps(s, b)))
    return found.select("doc_id", "base", F.transform(new, _place).alias("added"))


def personal_data_digest(found: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the spans taken by rule, and all spans as text."""
    def of_kind(spans, kind):
        return F.filter(spans, lambda s: s["kind"] == kind)

    every = F.concat("base", "added")
    in_order = F.flatten(F.array(*[F.array_sort(of_kind(every, kind)) for kind in ALL_KINDS]))
    return found.select("doc_id", *[F.size(of_kind("base", k)).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(in_order).alias("spans"))
