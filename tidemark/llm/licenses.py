"""Licence notices in whole texts, found by ordered signatures inside Spark's own expressions."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.license_rules import Rule, rules
from tidemark.llm.text import parts_between

#: A word: ASCII letters and digits, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
#: Phrases that count wherever their words stand one after the other, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Trust in a text's best signature, by rank.
SCORES = (1.0, 0.8, 0.5)

#: Every signature needs one of these, or a short form of Creative Commons; most texts have none and end there.
HINTS = ("licen", "spdx", "reserved", "domain", "commons", "confidential", "permission", "redistribution", "wtfpl", ".org/", ".com/", ".net/", ".eu/", ".co/", ".info/")

SPAN = "struct<begin:int,back:int,rank:int,label:string>"
#: Items of an array that are taken together, so that no step copies all that the steps before it have found.
TOGETHER = 128


def _phrase(phrase: str) -> str:
    return f"(?i)(?<!{WORD})" + f"{BREAK}+".join(phrase.split()) + f"(?!{WORD})"


def _words(text: Column) -> Column:
    return parts_between(text, BREAK).cast("long")


def _gathered(items: Column, carry: Column, carry_type: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """The spans that ``step`` gives for the items, in order.

    From what the items before have left and an item, ``step`` makes what is left then, and an array of one span or none.
    """
    state, none = f"struct<carry:{carry_type},spans:array<{SPAN}>>", F.array().cast(f"array<{SPAN}>")

    def begun(carry: Column) -> Column:
        return F.struct(carry.alias("carry"), none.alias("spans")).cast(state)

    def taken(done: Column, item: Column) -> Column:
        carry, span = step(done["carry"], item)
        return F.struct(carry.alias("carry"), F.concat(done["spans"], span).alias("spans")).cast(state)

    last = F.floor((F.greatest(F.size(items), F.lit(1)) - 1) / TOGETHER).cast("int")
    parts = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(items, k * TOGETHER + 1, F.lit(TOGETHER)))
    return F.aggregate(
        parts, F.array(begun(carry)), lambda done, part: F.concat(done, F.array(F.aggregate(part, begun(F.element_at(done, -1)["carry"]), taken))),
        lambda done: F.flatten(F.transform(done, lambda p: p["spans"])),
    )


def _spans(text: Column, rule: Column) -> Column:
    """Where a rule's pattern matches: the lengths of what lies between the matches, and of the matches, add up."""
    between = F.transform(F.split(text, rule["pattern"], -1), F.length)
    matches = F.transform(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), F.length)

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        begin = at + pair["between"]
        end = begin + pair["matches"]
        span = F.array(F.struct(begin.alias("begin"), (-end).alias("back"), rule["rank"].alias("rank"), rule["label"].alias("label")))
        return F.coalesce(end, at), F.when(end.isNull(), F.array().cast(f"array<{SPAN}>")).otherwise(span.cast(f"array<{SPAN}>"))

    return _gathered(F.arrays_zip(between.alias("between"), matches.alias("matches")), F.lit(0), "int", step)


def _unsuppressed(spans: Column) -> Column:
    """Spans that don't lie within a span of the same or a better rank.

    They come by begin, the longest first, so it is enough to know how far the spans of each rank have reached.
    """
    def step(reach: Column, span: Column) -> tuple[Column, Column]:
        inside = F.array_max(F.slice(reach, 1, span["rank"])) >= -span["back"]
        further = F.transform(reach, lambda r, k: F.when(k + 1 == span["rank"], F.greatest(r, -span["back"])).otherwise(r))
        return further, F.when(inside, F.array().cast(f"array<{SPAN}>")).otherwise(F.array(span))

    return _gathered(F.array_sort(spans), F.array(*[F.lit(-1)] * len(SCORES)), "array<int>", step)


def license_notices(docs: DataFrame, text_column: str = "text", signatures: list[Rule] | None = None, phrases: dict[str, str] | None = None) -> DataFrame:
    """``docs`` with the licence notices of each text.

    New columns: ``_words`` (all words), ``_places`` (how often a phrase stands in the text), ``_first_word`` and
    ``_last_word`` (where the first and last of them begin, in words from 0), ``_phrase_labels``, ``_notices`` (begin, end,
    rank and label of each signature's match that no other match suppresses), ``_labels`` (of both, sorted) and ``_score``.
    Letters A to Z match in either case. Null counts as empty; a text without notices has no labels and score 0. No row
    is moved.
    """
    signatures, phrases = signatures or rules(), phrases or PHRASES
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    any_phrase = "|".join(map(_phrase, phrases))
    keywords = sorted({r.keyword for r in signatures})
    listed = json.dumps([r._asdict() | {"pattern": "(?i)" + r.pattern} for r in signatures])
    table = F.from_json(F.lit(listed), "array<struct<keyword:string,pattern:string,rank:int,label:string>>")
    none = F.array().cast(f"array<{SPAN}>")
    marked = docs.withColumns({"_text": text, "_words": _words(text)}).withColumn("_lower", F.lower("_text"))
    low = F.col("_lower")

    def places(phrase: str) -> Column:
        return F.when(F.contains(low, F.lit(max(phrase.split(), key=len))), F.regexp_count("_text", F.lit(_phrase(phrase)))).otherwise(0)

    hinted = reduce(or_, (F.contains(low, F.lit(h)) for h in HINTS), low.rlike(r"\bcc[\s\p{Punct}]*(?:by|0)"))
    present = F.filter(F.array(*map(F.lit, keywords)), lambda k: F.contains(low, k))
    gated = marked.withColumns({"_places": sum(map(places, phrases), F.lit(0)).cast("long"), "_keywords": F.when(hinted, present)})
    tried = F.filter(table, lambda r: F.array_contains(F.col("_keywords"), r["keyword"]))
    found = gated.withColumn("_spans", F.when(F.size("_keywords") > 0, F.flatten(F.transform(tried, lambda r: _spans(F.col("_text"), r)))).otherwise(none))
    kept = found.withColumn("_kept", F.when(F.size("_spans") > 0, _unsuppressed(F.col("_spans"))).otherwise(none))
    has = F.col("_places") > 0
    base = F.array_compact(F.array(*(F.when(F.col("_text").rlike(_phrase(p)), F.lit(label)) for p, label in phrases.items())))

    def score(span: Column) -> Column:
        return F.element_at(F.array(*map(F.lit, SCORES)), span["rank"])

    return kept.withColumns({
        "_first_word": F.when(has, _words(F.element_at(F.split("_text", any_phrase, 2), 1))),
        "_last_word": F.when(has, _words(F.regexp_extract("_text", f"(?s)^(.*)(?:{any_phrase})", 1))),
        "_phrase_labels": F.when(has, F.array_sort(F.array_distinct(base))).otherwise(F.array().cast("array<string>")),
        "_notices": F.transform("_kept", lambda s: F.struct(s["begin"].alias("begin"), (-s["back"]).alias("end"), s["rank"].alias("rank"), s["label"].alias("label"))),
    }).withColumns({
        "_labels": F.array_sort(F.array_union("_phrase_labels", F.transform("_kept", lambda s: s["label"]))),
        "_score": F.coalesce(F.array_max(F.transform("_kept", score)), F.when(has, F.lit(SCORES[-1])), F.lit(0.0)),
    }).drop("_text", "_lower", "_keywords", "_spans", "_kept")
