"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from crashlake.llm import spelling


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, least_length=6, least_count=5, ratio=5):
    counts = Counter(w.encode().lower().decode() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    around = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(around[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, n, len(around[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}


def rows(found):
    return {tuple(x) for x in found.select("word", "n", "n_near", "form", "form_n", "root").collect()}


def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 7)  # many blocks and parts
    draw = random.Random(8)
    texts = [None, "", "short words", "a" * 3000, "a" * 2999 + " " + "a" * 3000]
    for word in ["banana", "Éclair", "éclairs", "letters", "mixture", "zzzzzz", "straße", "abcabcabc"]:
        for level in range(3):
            texts += [f"{word}, x-{word.upper() if level else word}"] * 5 ** (3 - level)
            at = draw.randrange(len(word))
            word = draw.choice([word[:at] + word[at + 1 :], word[:at] + "q" + word[at:], word[:at] + "ö" + word[at + 1 :]])
    texts += ["".join(draw.choices("aé", k=draw.randint(6, 8))) for _ in range(4000)]
    texts += ["a" * 3000 + "." + "a" * 2999] * 30 + ["a" * 3000] * 200
    docs = spark.createDataFrame([(t, "theirs") for t in texts], "text string, word string").repartition(5)
    found = rows(spelling.spelling_variants(docs))
    assert found == expected(texts) and len(found) > 300
    assert any(root not in (word, form) for word, _, _, form, _, root in found)


def test_texts_without_words_give_no_rows(spark):
    docs = spark.createDataFrame([(None,), ("",), ("12 34",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.where(F.lit(False))).count() == 0


def test_words_are_never_broadcast(spark, tmp_path, capsys):
    spark.createDataFrame([("letters", 9), ("lettres", 5)], "word string, n long").write.parquet(str(tmp_path / "words"))
    spelling.near_pairs(spark.read.parquet(str(tmp_path / "words"))).explain()
    spelling.spelling_variants(spark.createDataFrame([("letters letterz " * 9,)], "text string")).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
