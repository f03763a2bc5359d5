"""Credentials in text, with weak parts reported only beside the parts that complete them.

Assigned secrets, cloud access identifiers and long hexadecimal strings count by themselves. Mixed
random strings, account names and service addresses are common in clean text, so each is joined
to complementary parts near it: a random string needs an identifier or an address, a name
needs a secret, and an address needs both a name and a secret. Built-in expressions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.expressions import chunks, first_from, once, search_steps

#: Most characters between the end of a part and the start of another that belongs to it.
SCOPE_CHARS = 200
SPAN = "struct<start:int,rank:int,kind:string,end:int>"


@dataclass(frozen=True)
class Part:
    """A kind of credential part: its pattern, and the group that must have `least` characters."""

    kind: str
    rank: int
    pattern: str
    group: int
    least: int
    #: A cheaper pattern or text that occurs wherever the part does.
    hint: str


BASE_PARTS = (
    Part("assign", 0, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, r"(?i)(?:passw(?:or)?d|secret|token|api_?key)[\x20\"':=]"),
    Part("access", 1, r"AKIA[A-Z0-9]+", 0, 20, "AKIA"),
    Part("hex", 2, r"[0-9a-f]{24,}", 0, 24, r"[0-9a-f]{24}"),
)
RANDOM = Part("random", 3, r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}+", 0, 32, r"[A-Za-z0-9+/]{32}")
NAME = Part("name", 4, r"(?i)\b(?:user|username|login|account|client_?id)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9@._-]+)", 1, 3, r"(?i)(?:user|username|login|account|client_?id)[\x20\"':=]")
ADDRESS = Part("address", 5, r"[a-z][a-z0-9+.-]{1,15}://[A-Za-z0-9@:%._-]+", 0, 8, "://")


def part_spans(text: Column, part: Part) -> Column:
    """Leftmost non-overlapping matches of one part as an array of spans in code points."""
    pattern = F.lit(part.pattern)
    # The text between matches gives their places: patterns are evaluated once, outside the lambdas.
    pieces = F.arrays_zip(
        F.transform(F.split(text, part.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(part.group)), F.length).alias("value"),
    )
    # arrays_zip names fields by position where its inputs are expressions.
    pieces = pieces.cast("array<struct<gap:int,size:int,value:int>>")
    placed = once(pieces, lambda found: once(chunks(found), lambda parts: _placed(part, parts)))
    hinted = text.contains(part.hint) if part.hint.isalnum() or part.hint == "://" else text.rlike(part.hint)
    return F.when(hinted, placed).otherwise(F.array().cast(f"array<{SPAN}>"))


def _placed(part: Part, parts: Column) -> Column:
    """The spans of chunks of pieces, each chunk placed after the sizes of those before it."""
    sizes = F.transform(parts, lambda pieces: F.aggregate(pieces, F.lit(0), lambda total, piece: total + piece["gap"] + F.coalesce(piece["size"], F.lit(0))))

    def spans(pieces: Column, at: Column) -> Column:
        return F.aggregate(
            pieces,
            F.struct(at.alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")),
            lambda done, piece: F.struct(
                (done["at"] + piece["gap"] + F.coalesce(piece["size"], F.lit(0))).alias("at"),
                F.when(piece["value"] >= part.least, F.concat(done["spans"], F.array(_span(part, done["at"] + piece["gap"], piece["size"])))).otherwise(done["spans"]).alias("spans"),
            ),
            lambda done: done["spans"],
        )

    def after(sizes: Column, i: Column) -> Column:
        return F.aggregate(F.slice(sizes, F.lit(1), i), F.lit(0), lambda total, size: total + size)

    return once(sizes, lambda known: F.flatten(F.transform(parts, lambda pieces, i: spans(pieces, after(known, i)))))


def _span(part: Part, start: Column, size: Column) -> Column:
    return F.struct(start.alias("start"), F.lit(part.rank).alias("rank"), F.lit(part.kind).alias("kind"), (start + size).alias("end")).cast(SPAN)


def _near(spans: Column, others: Column) -> Column:
    """The spans that have one of the others before or after them within the scope.

    An interval join: both ends of each scope are looked up among the sorted places of the others.
    """
    places = F.struct(
        F.sort_array(F.transform(others, lambda s: s["start"])).alias("starts"), F.sort_array(F.transform(others, lambda s: s["end"])).alias("ends"), search_steps(F.size(others)).alias("steps")
    )

    def within(ordered: Column, steps: Column, least: Column) -> Column:
        return F.coalesce(first_from(ordered, steps, least) <= least + SCOPE_CHARS, F.lit(False))

    return once(places, lambda at: F.filter(spans, lambda s: within(at["starts"], at["steps"], s["end"]) | within(at["ends"], at["steps"], s["start"] - SCOPE_CHARS)))


def find_credentials(documents: DataFrame) -> DataFrame:
    """The documents with `base_spans` and `spans`: arrays of start, rank, kind and end.

    `base_spans` holds the parts that count alone, `spans` also the weak parts that are linked to
    complementary ones within SCOPE_CHARS. Starts and ends count code points of the whole text,
    ends are exclusive, and both arrays are sorted by start. A null or empty text has none.
    Repeated rows and other columns stay; columns of these two names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    parts = {part.kind: part_spans(text, part) for part in (*BASE_PARTS, RANDOM, NAME, ADDRESS)}
    found = documents.drop("base_spans", "spans").withColumn("credential_parts", F.struct(*[column.alias(kind) for kind, column in parts.items()]))
    part = {kind: F.col("credential_parts")[kind] for kind in parts}
    secrets, names = F.concat(part["assign"], part["hex"], part["random"]), F.concat(part["access"], part["name"])
    weak = F.concat(
        _near(part["random"], F.concat(names, part["address"])),
        _near(part["name"], secrets),
        _near(_near(part["address"], secrets), names),
    )
    base = F.sort_array(F.concat(*[part[p.kind] for p in BASE_PARTS]))
    # Most texts hold no part at all: nothing is joined or sorted for them.
    nothing = F.array().cast(f"array<{SPAN}>")
    some = F.size(base) + F.size(part["random"]) + F.size(part["name"]) > 0
    return found.withColumns({"base_spans": base, "spans": F.when(some, F.sort_array(F.concat(base, weak))).otherwise(nothing)}).drop("credential_parts")


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_credentials(documents: DataFrame) -> DataFrame:
    """The documents with every reported span of their text replaced by [REDACTED].

    Overlapping spans are replaced together. Other columns and all rows stay as they are.
    """
    # Under numbered names no column can clash with those of the spans.
    names = [name if name == "text" else f"column_{i}" for i, name in enumerate(documents.columns)]
    found = find_credentials(documents.toDF(*names))
    cut = once(chunks(F.col("spans")), lambda parts: once(_outlines(parts), lambda outlines: F.array_join(F.transform(parts, lambda spans, i: _without(F.col("text"), outlines, spans, i)), "")))
    return found.withColumn("text", F.when(F.size("spans") > 0, cut).otherwise(F.col("text"))).select(names).toDF(*documents.columns)


def _outlines(parts: Column) -> Column:
    """First start and last end of each chunk of spans."""
    return F.transform(parts, lambda spans: F.struct(F.get(spans, F.lit(0))["start"].alias("start"), F.array_max(F.transform(spans, lambda s: s["end"])).alias("end")))


def _without(text: Column, outlines: Column, spans: Column, i: Column) -> Column:
    """The text from the first span of chunk `i` (at first: from its beginning) to that of the next, with spans replaced."""
    first = F.when(i == 0, F.lit(0)).otherwise(F.get(outlines, i)["start"])
    last = F.coalesce(F.get(outlines, i + 1)["start"], F.length(text))
    before = F.aggregate(F.slice(outlines, F.lit(1), i), F.lit(0), lambda end, others: F.greatest(end, others["end"]))
    section = F.struct(first.alias("first"), F.greatest(first, before).alias("end"), F.substring(text, first + 1, last - first).alias("text"))

    def kept(part: Column, end: Column, size: Column) -> Column:
        return F.substring(part["text"], end - part["first"] + 1, size)

    # A span that starts before the last one's end extends it: one may lie within another.
    return once(section, lambda part: F.aggregate(
        spans,
        F.struct(F.lit("").alias("head"), part["end"].alias("end")),
        lambda done, s: F.struct(
            F.when(s["start"] >= done["end"], F.concat(done["head"], kept(part, done["end"], s["start"] - done["end"]), F.lit("[REDACTED]"))).otherwise(done["head"]).alias("head"),
            F.greatest(s["end"], done["end"]).alias("end"),
        ),
        lambda done: F.concat(done["head"], kept(part, done["end"], F.length(part["text"]))),
    ))
