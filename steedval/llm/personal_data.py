"""Personal data: e-mail and IP addresses, card and phone numbers, found with code-point positions and masked.

Strict patterns with checks (number ranges, digit counts, Luhn sums) always count.  Looser candidates, such as phone
numbers without a country code or addresses written with "(at)", are judged by weak supervision: simple labelers
vote on each, expectation-maximisation estimates how far to trust every labeler, and a logistic classifier trained
on the resulting probabilities decides.  Only counts per vote pattern reach the driver, a few hundred rows at most;
texts are handled by built-in expressions.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from steedval.llm.columns import let

#: In this order spans are listed.
KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and look-behinds find the same leftmost matches as the plain patterns, in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
IN_RANGE = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"

#: Candidates that the classifier may add, by kind.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9A-Za-z+.,$€£#/=-])\(?[0-9]{2,5}\)?[\x20./-][0-9][0-9\x20./-]{3,16}[0-9](?![0-9A-Za-z%€$£])",
}
#: Words before a span that speak for personal data, and words that speak against it.
CUES = r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|whatsapp|sms|contact|mail|email|e-mail|write|telefon|handy|anruf|appel|t[eé]l[eé]phone|tel[eé]fono|llama|correo|courriel)\b[^A-Za-z]*(?:\w+[^A-Za-z]+)?$"
COUNTER_CUES = r"(?i)\b(?:order|invoice|isbn|issn|page|pages|version|section|no|nr|number|article|id|ref|total|year|years|date|between|from|rechnung|seite|factura|p[aá]gina|facture)\b[^A-Za-z]*$"
LAYOUT = r"^(?:\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}|0[0-9]{1,4}[\x20/-][0-9\x20-]{5,11}|0[0-9](?:[\x20.][0-9]{2}){4}|.*[\[(]at[\])].*)$"
#: Where candidates are looked up: ends of mail domains, and the digits that phone numbers of a country start with.
MAIL_ENDS = "com net org edu gov info biz io eu uk us ca au de at ch fr be nl es mx ar it pt pl se no dk fi".split()
DIAL_STARTS = (
    "015 016 017 030 040 069 089 01 02 03 04 05 06 07 08 09 "  # German area and mobile codes, and French ones
    "6 7 91 93 95 96 "  # Spanish mobile and area codes
    "201 202 206 212 213 214 303 305 310 312 323 404 415 416 503 512 514 602 604 612 617 702 713 718 800 818 855 866 877 888 917"  # North American ones
).split()
CONTEXT = 40
LABELERS = ("layout", "length", "cue", "surroundings", "gazetteer")


def located(text: Column, pattern: str, present: Column) -> Column:
    """Matches of ``pattern`` as ``array<struct<start, end, value>>``, in code points; searched where ``present``."""
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def placed(values: Column) -> Column:
        between = F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece))

        def step(done: Column, part: Column) -> Column:
            start = done["at"] + part["gap"]
            end = start + F.length(part["value"])
            span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        parts = F.zip_with(F.slice(between, 1, F.size(values)), values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
        return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])

    values = F.when(present, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    return let(values, lambda v: F.when(F.coalesce(F.size(v), F.lit(0)) > 0, placed(v)).otherwise(none))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    def weighed(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    total = F.aggregate(F.transform(F.split(F.reverse(_digits(value)), ""), weighed), F.lit(0), lambda a, b: a + b)
    return F.length(_digits(value)).between(16, 19) & (total % 10 == 0)


CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(IN_RANGE),
    "card": lambda value: F.when(F.length(_digits(value)).between(16, 19), _luhn(value)).otherwise(False),
    "phone": lambda value: F.length(_digits(value)).between(8, 15),
}


def _of_kind(kind: str, spans: Column) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")),
    )


def strict_spans(text: Column) -> Column:
    """Spans ``(kind, start, end, value)`` of the strict patterns whose checks pass; ``kind`` counts up ``KINDS``."""
    digits = text.rlike("[0-9]")
    found = []
    for kind in KINDS:
        present = text.contains("@") if kind == "email" else digits & text.contains(NEEDS[kind])
        check = CHECKS[kind]  # every filter is built before the next kind's check is set
        found.append(_of_kind(kind, F.filter(located(text, PATTERNS[kind], present), lambda s: check(s["value"]))))
    return F.concat(*found)


def candidates(text: Column, strict: Column) -> Column:
    """Looser spans that touch no strict one, with the labelers' votes: 1 for personal data, -1 against it, 0 for neither."""
    present = {"email": text.rlike(r"[(\[]at[)\]]"), "phone": text.rlike("[0-9]")}
    loose = F.concat(*(_of_kind(kind, located(text, LOOSE[kind], present[kind])) for kind in LOOSE))
    free = F.filter(loose, lambda s: ~F.exists(strict, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))

    def voted(s: Column) -> Column:
        before = F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(F.lit(CONTEXT), s["start"]))
        after = F.substring(text, s["end"] + 1, F.lit(12))
        email, n = s["kind"] == KINDS.index("email"), F.length(_digits(s["value"]))
        votes = {
            "layout": F.when(s["value"].rlike(LAYOUT), 1).otherwise(-1),
            "length": F.when(email, 0).when(n.between(9, 12), 1).otherwise(-1),
            "cue": F.when(before.rlike(CUES), 1).when(before.rlike(COUNTER_CUES), -1).otherwise(0),
            "surroundings": F.when(after.rlike(r"^\x20?(?:%|[€$£]|kg|km|mm|cm|px|=|\*|\+)") | before.rlike(r"[=*+^_<>\[{]\x20?$"), -1).otherwise(0),
        }
        ending = F.lower(F.regexp_extract(s["value"], r"([A-Za-z0-9-]+)$", 1))
        digits = _digits(s["value"])
        listed = F.when(email, ending.isin(MAIL_ENDS)).otherwise(F.substring(digits, 1, 3).isin(DIAL_STARTS) | F.substring(digits, 1, 2).isin(DIAL_STARTS) | F.substring(digits, 1, 1).isin(DIAL_STARTS))
        votes["gazetteer"] = F.when(listed, 1).otherwise(-1)
        return F.struct(s["kind"], s["start"], s["end"], s["value"], *(v.alias(name) for name, v in votes.items()))

    return F.transform(free, voted)


def _features(kind: int, votes: tuple[int, ...]) -> list[float]:
    return [1.0, float(kind == KINDS.index("email")), *(float(v) for v in votes)]


def label_probabilities(counts: dict[tuple[int, ...], float], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Expectation-maximisation over vote patterns: the probability that each pattern marks personal data.

    Starts from the mean vote, then alternates between the labelers' vote rates per class and the class
    probabilities.  Smoothed rates keep rare votes from deciding alone.
    """
    truth = {votes: 1 / (1 + math.exp(-2 * sum(votes))) for votes in counts}
    for _ in range(rounds):
        total = {1: 1.0, 0: 1.0}
        rate: dict[tuple, float] = defaultdict(lambda: 1.0)
        for votes, n in counts.items():
            for y, p in ((1, truth[votes]), (0, 1 - truth[votes])):
                total[y] += n * p
                for labeler, vote in enumerate(votes):
                    rate[labeler, vote, y] += n * p
        for votes in counts:
            odds = math.log(total[1] / total[0])
            for labeler, vote in enumerate(votes):
                odds += math.log(rate[labeler, vote, 1] / (total[1] + 2)) - math.log(rate[labeler, vote, 0] / (total[0] + 2))
            truth[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return truth


def fit_classifier(docs: DataFrame) -> list[float]:
    """Weights of the span classifier: bias, e-mail kind, then one per labeler.

    Fitted on the candidates of all documents, counted per vote pattern.  Without candidates every weight is zero and
    nothing is added.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    found = docs.select(F.explode(let(strict_spans(text), lambda strict: candidates(text, strict))).alias("s"))
    rows = found.groupBy("s.kind", *(f"s.{name}" for name in LABELERS)).count().collect()  # at most 2 x 3 ** 5 patterns
    counts: dict[tuple[int, ...], float] = defaultdict(float)
    for r in rows:
        counts[tuple(r[name] for name in LABELERS)] += r["count"]
    truth = label_probabilities(dict(counts))
    weights = [0.0] * (2 + len(LABELERS))
    size = sum(counts.values()) or 1.0
    for _ in range(2000):
        slope = [0.02 * w for w in weights]
        for r in rows:
            votes = tuple(r[name] for name in LABELERS)
            x = _features(r["kind"], votes)
            p = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x))))
            for i, v in enumerate(x):
                slope[i] += r["count"] / size * (p - truth[votes]) * v
        weights = [w - 0.5 * g for w, g in zip(weights, slope)]
    return weights


def personal_spans(text: Column, weights: list[float], least: float = 0.5) -> Column:
    """A struct of two arrays of spans ``(kind, start, end)`` in list order: ``strict``, and ``spans`` with what the classifier adds.

    A candidate is added when its probability exceeds ``least``.
    """
    text = F.coalesce(text, F.lit(""))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    def likely(s: Column) -> Column:
        odds = F.lit(weights[0]) + F.when(s["kind"] == KINDS.index("email"), F.lit(weights[1])).otherwise(0.0)
        for name, weight in zip(LABELERS, weights[2:]):
            odds += s[name] * F.lit(weight)
        return odds > math.log(least / (1 - least))

    def both(strict: Column) -> Column:
        added = F.filter(candidates(text, strict), likely)
        return F.struct(plain(strict).alias("strict"), F.sort_array(F.concat(plain(strict), plain(added))).alias("spans"))

    return let(strict_spans(text), both)


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the number of strict spans per kind, and ``strict`` and ``spans``.

    Null text counts as empty.  Positions count code points, the end is exclusive.
    """
    weights = fit_classifier(docs)
    found = docs.select("doc_id", personal_spans(docs["text"], weights).alias("found"))
    kinds = F.transform("found.strict", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, "found.strict", "found.spans")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, such as ``[EMAIL]``; all columns and rows stay."""
    text = docs["text"]

    def masked(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found["spans"], lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
        marks = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))

        def cut(spans: Column) -> Column:
            # A span that starts inside an earlier one only extends it.
            def step(done: Column, s: Column) -> Column:
                gap = F.greatest(s["start"] - done["at"], F.lit(0))
                text_before = F.substring(text, done["at"] + 1, gap)
                mark = F.when(s["start"] >= done["at"], F.get(marks, s["kind"])).otherwise("")
                return F.struct(F.greatest(s["end"], done["at"]).alias("at"), F.concat(done["parts"], F.array(text_before, mark)).alias("parts"))

            start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
            return F.aggregate(spans, start, step, lambda d: F.concat(F.array_join(d["parts"], ""), F.substring(text, d["at"] + 1, F.length(text))))

        return F.when(F.size(ordered) > 0, let(ordered, cut)).otherwise(text)

    return docs.withColumn("text", let(personal_spans(text, fit_classifier(docs)), masked))
