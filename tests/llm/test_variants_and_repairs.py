"""Spelling variants and conversation repair, against searches that try everything. All input is made up."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderflow.llm.conversation_repair import cheapest_repair, repair_conversations
from orderflow.llm.spelling_variants import letter_runs, near_words, spelling_variants


def edited(word, letters):
    """All words one edit away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters} - {word}


@pytest.fixture(scope="module")
def counted():
    """Counts of words that share many common parts, and of their edits."""
    rng = random.Random(7)
    parts = ["ing", "tion", "re", "an", "aaa", "é", "st", "ß", "ana", "b"]
    words = Counter()
    for _ in range(500):
        word = "".join(rng.choices(parts, k=rng.randint(2, 6)))
        words[word] += rng.choice([1, 4, 5, 30, 150])
        for near in rng.sample(sorted(edited(word, "aéntz")), 4):
            words[near] += rng.choice([4, 5, 6, 30])
    return words


def test_variants_equal_brute_force(spark, counted):
    rows = [(w,) for w, n in counted.items() for _ in range(n)] + [(None,), ("",)]
    found = {r["word"]: r.asDict() for r in spelling_variants(spark.createDataFrame(rows, "word string").repartition(4)).collect()}
    kept = {w: n for w, n in counted.items() if len(w) >= 6 and n >= 5}
    assert found.keys() == kept.keys() and len(kept) > 800
    letters = set("".join(kept))
    near = {w: edited(w, letters) & kept.keys() for w in kept}
    form = {w: min(near[w], key=lambda x: (-kept[x], x), default=None) for w in kept}
    form = {w: f if f and kept[f] >= 5 * kept[w] else None for w, f in form.items()}
    assert len([w for w in kept if form[w] and form[form[w]]]) > 5
    for word, n in kept.items():
        root = word
        while form[root]:
            root = form[root]
        assert found[word] == {"word": word, "n": n, "n_near": len(near[word]), "form": form[word], "form_n": kept.get(form[word]), "root": root}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([("short",), (None,)], "word string")).collect() == []
    pairs = near_words(spark.createDataFrame([("aaaaaa",), ("aaaaaaa",), ("aaaaab",)], "word string")).collect()
    assert sorted(map(tuple, pairs)) == [("aaaaaa", "aaaaaaa"), ("aaaaaa", "aaaaab"), ("aaaaaaa", "aaaaaa"), ("aaaaab", "aaaaaa")]


def test_runs_of_letters(spark):
    text = "ABCdéÉ9xÀÿŁİ_z\n"
    row = spark.createDataFrame([(text,), (None,)], "text string").select(letter_runs("text").alias("runs")).collect()
    assert [x for x in row[0]["runs"] if x] == ["abcdéÉ", "xÀÿ", "z"] and row[1]["runs"] is None


def plain_repair(turns):
    """The least (cost, audit) over all edit lists with up to four insertions."""
    best = None
    for size in range(len(turns) + 5):
        for audit in itertools.product("DIKR", repeat=size):
            if size - audit.count("I") != len(turns):
                continue
            cost, roles, left, legal = 0, "", iter(turns), True
            for edit in audit:
                turn = "" if edit == "I" else next(left)
                cost += {"D": 4, "I": 3, "K": 0, "R": 3}[edit] + 3 * (edit in "KR" and turn.isupper())
                legal &= edit == "D" or turn != "x"
                roles += "" if edit == "D" else turn.lower() if edit == "K" else "a" if roles.endswith("u") else "u"
            body = roles.removeprefix("s")
            if legal and (not roles or (body and body == "ua" * (len(body) // 2))):
                best = min(best or (cost, "".join(audit)), (cost, "".join(audit)))
    return best


def test_cheapest_repair_equals_all_edit_lists():
    for size in range(4):
        for turns in itertools.product("sSuUaAox", repeat=size):
            assert cheapest_repair("".join(turns)) == plain_repair("".join(turns)), turns
    assert cheapest_repair("u" * 20_000) == (30_000, "KR" * 10_000)


def test_conversations(spark):
    rows = [
        (1, 5, "user", "Hello."), (1, 7, "assistant", "Yes!"), (1, 7, "assistant", "Yes!"), (1, None, "system", "Be brief."),
        (2, 1, "user", "cut off"), (2, 2, "user", " \n"), (2, 3, "tool", "x."),
        (None, None, None, None),
        (3, 1, "assistant", "Hi."),
    ]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {r["conv_id"]: tuple(r)[1:8] + ([tuple(t) for t in r["repaired"]],) for r in repair_conversations(documents).collect()}
    assert found == {
        1: (1, 0, 1, 0, 1, 4, "KKKD", [("system", "Be brief."), ("user", "Hello."), ("assistant", "Yes!")]),
        2: (0, 1, 0, 1, 2, 10, "KDR", [("user", "cut off"), ("assistant", "x.")]),
        None: (0, 1, 0, 0, 0, 4, "D", []),
        3: (0, 0, 0, 0, 0, 3, "IK", [("user", ""), ("assistant", "Hi.")]),
    }
    assert repair_conversations(documents.limit(0)).collect() == []


def test_no_table_of_words_is_sent_whole_to_every_task(spark):
    """Spark's own choice for tables this small would be to broadcast them."""
    words = spark.createDataFrame([("letter", 50), ("leter", 5), ("better", 7), ("latter", 6), ("mutter", 5)], "word string, times int")
    found = spelling_variants(words.select("word", F.explode(F.sequence(F.lit(1), "times"))))
    for table in (near_words(words.select("word")), found):
        table.collect()
        assert "BroadcastExchange" not in table._jdf.queryExecution().executedPlan().toString()
