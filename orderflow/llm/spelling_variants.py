"""Groups spelling variants: words one letter apart, found through an index of variable-length grams.

A word is taken apart into grams of two to four letters: the longest known one from each letter
on, without those that lie inside another. Only common grams of three and four letters are known, so
common grams grow longer and more telling, and the dictionary is bounded.

One edit changes few grams of a word. That number is counted for each word, and words one edit apart
then share one of the rarest grams beyond it. So only the lists of those few grams are merged, each
by the word's length and the gram's place. The edit distance confirms what they yield.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.sources.tables import stage

#: Least letters and occurrences of a word.
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: How much more frequent a word must be to count as the right form of another.
FORM_FACTOR = 5
LONGEST_GRAM = 4
#: Of all grams of one length, the part that a known one makes up at least. At most its inverse are known.
GRAM_SHARE = 1 / 50_000
_RUN_END = "[^a-zÀ-ÿ]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column) -> Column:
    """Unbroken runs of letters up to U+00FF, with A-Z in lower case. An empty string may stand at either end."""
    return F.split(F.translate(text, _CAPITALS, _CAPITALS.lower()), _RUN_END)


def known_grams(words: DataFrame) -> dict[str, int]:
    """Common grams of three and four letters and the number of words' places that hold them."""
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    size = F.explode(F.array(*map(F.lit, range(3, LONGEST_GRAM + 1))))
    sized = words.select(marked.alias("word"), size.alias("size")).where("length(word) >= size")
    grams = sized.select("size", F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - F.col("size") + 1), lambda i: F.substring(F.col("word"), i, F.col("size")))).alias("gram"))
    totals = {r["size"]: r["count"] for r in grams.groupBy("size").count().collect()}
    least = F.lit(0.0)
    for length, total in totals.items():
        least = F.when(F.col("size") == length, total * GRAM_SHARE).otherwise(least)
    return {r["gram"]: r["count"] for r in grams.groupBy("size", "gram").count().where(F.col("count") >= least).collect()}


def gram_lists(word: str, known: dict[str, int]) -> list[tuple[str, int]]:
    """The grams and places of a word in whose lists every word one edit away from it can be found."""
    marked = f"^{word}$"
    grams, reach = [], 0
    for at in range(len(marked) - 1):
        size = next((n for n in range(LONGEST_GRAM, 2, -1) if marked[at : at + n] in known), 2)
        if at + size > reach:
            grams.append((at, size))
            reach = at + size
    # An edit can change a gram only from where a longer one could begin to where its own could end.
    changed = [0] * (len(marked) + LONGEST_GRAM)
    for at, size in grams:
        for letter in range(max(0, at + size - LONGEST_GRAM), at + LONGEST_GRAM):
            changed[letter] += 1
    most = max(changed[1 : len(marked) - 1])
    rarest = sorted((known.get(marked[at : at + size], 0), marked[at : at + size], at) for at, size in grams)
    return [(gram, at) for _, gram, at in rarest[: most + 1]]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near) of words that differ by one inserted, deleted or replaced letter, each both ways.

    `words` has distinct words of LEAST_LETTERS or more in `word`.
    """
    known = known_grams(words)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(w, gram, at, len(w)) for w in batch["word"].to_pylist() for gram, at in gram_lists(w, known)]
            columns = zip(*rows, strict=True) if rows else [()] * 4
            kinds = [pa.string(), pa.string(), pa.int32(), pa.int32()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["word", "gram", "place", "letters"])

    lists = words.select("word").mapInArrow(listed, "word string, gram string, place int, letters int")
    # The other word is as long, or has one letter more, before the gram or after it.
    moves = F.explode(F.array(*[F.struct(F.lit(p).alias("p"), F.lit(n).alias("n")) for p, n in ((0, 0), (0, 1), (1, 1))])).alias("move")
    sought = lists.select(F.col("word").alias("near"), "gram", "place", "letters", moves).select("near", "gram", (F.col("place") + F.col("move.p")).alias("place"), (F.col("letters") + F.col("move.n")).alias("letters"))
    longer = F.length("word") > F.length("near")
    # Spark takes the lists to be as small as the words they come from, and would send them all to every task.
    found = lists.join(sought.hint("merge"), ["gram", "place", "letters"]).where((longer | (F.col("near") < F.col("word"))) & (F.levenshtein("word", "near", 1) == 1))
    pairs = found.select("word", "near").distinct()
    both = F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) of each (word, form): the last one reached from form to form. Each pass doubles the steps."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = stage(reached.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        reached = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return reached


def spelling_variants(occurrences: DataFrame) -> DataFrame:
    """word, n, n_near, form, form_n and root of every distinct word of an occurrence table.

    `occurrences` has a row with `word` for each place where a word stands; nulls and other columns
    don't count. Words of fewer than LEAST_LETTERS letters or LEAST_COUNT occurrences are left out.
    n_near is the number of words one edit away. The form is the most frequent of them, the first in
    code-point order among equals, if it is FORM_FACTOR times as frequent as the word, else null. The
    root is reached by going on from form to form; a word without a form is its own root. Tables of
    words grow with the text, and a file of a few MB holds a million of them, so all are joined by sorting.
    """
    words = stage(occurrences.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT), "words")
    counted = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    near = counted.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    right = -F.col("best.n") >= FORM_FACTOR * F.col("n")
    formed = words.join(near.hint("merge"), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(right, F.col("best.form")).alias("form"), F.when(right, -F.col("best.n")).alias("form_n"))
    formed = stage(formed, "word-forms")
    return formed.join(roots(formed.where("form IS NOT NULL")).hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))
