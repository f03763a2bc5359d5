"""Document fingerprints from the words that follow common ones.

Each common word (an anchor) and the next two content words after it form a signature, whatever
common words stand between. Headings, menus and link lists hold few anchors, so each pair of
neighbouring words is a signature too, in texts of every length: a text and its shortened copy are
described alike. The set of a text's signatures is its fingerprint. Built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.llm.expressions import once

#: Frequent words of English, French, German and Spanish.
ANCHORS = (
    "a and are as at be by for from in is it of on that the this to was with "
    "au ce dans des du est et il la le les pas pour que qui sur un une "
    "auf das den der die ein eine ist mit nicht und von zu "
    "con de del el en los no para por se su y"
).split()
#: Common words skipped before each content word at most.
SKIPPED = 6
#: Fingerprints whose sizes rule out this likeness are not compared.
LEAST_LIKENESS = 0.1
_PAIR = r"(?<= )(?=([^ ]++ [^ ]++) )"


def _chain_pattern() -> str:
    anchor = f"(?:{'|'.join(ANCHORS)}) "
    content = f"(?:{anchor}){{0,{SKIPPED}}}+[^ ]++ "
    return f"(?<= )(?=({anchor}{content}{content}))"


def signatures(text: Column) -> Column:
    """Sorted array of the 32-bit hashes of a text's signatures.

    Case, punctuation and spacing don't matter. A null text equals an empty one; equal texts
    have equal arrays; no array is empty.
    """
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))

    def hashes(words: Column, pattern: str) -> Column:
        return F.transform(F.regexp_extract_all(words, F.lit(pattern), F.lit(1)), lambda found: F.hash(found))

    def chosen(chains: Column, pairs: Column, whole: Column) -> Column:
        # A text of one word or none has no pair.
        return F.when(F.size(pairs) > 0, F.array_distinct(F.concat(chains, pairs))).otherwise(F.array(whole))

    found = once(plain, lambda words: F.struct(hashes(words, _chain_pattern()).alias("chains"), hashes(words, _PAIR).alias("pairs"), F.hash(F.trim(words)).alias("whole")))
    return F.sort_array(once(found, lambda f: chosen(f["chains"], f["pairs"], f["whole"])))


def likeness(one: Column, other: Column) -> Column:
    """Jaccard similarity of two fingerprints; 0 where their sizes alone keep it under LEAST_LIKENESS."""
    small, large = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    shared = F.size(F.array_intersect(one, other))
    return F.when(small < LEAST_LIKENESS * large, F.lit(0.0)).otherwise(once(shared, lambda both: both / (small + large - both)))


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each signature, in order."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF).cast("long"))), 8, "0")), "")
