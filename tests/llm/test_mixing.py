"""Mixes of sources against plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crashlake.llm import mixing


def highest_quotients(votes, seats):
    quotients = sorted(((-v / (2 * k - 1), name, k) for name, v in votes.items() if v > 0 for k in range(1, seats + 1)))
    return Counter(name for _, name, _ in quotients[:seats])


def test_seats_go_to_the_highest_quotients(spark):
    draw = random.Random(4)
    groups = {
        "equal": (dict.fromkeys("abcdefg", 10), 17), "one": ({"a": 3}, 9), "few seats": ({c: draw.randint(1, 9) for c in "abcdefghij"}, 3),
        "very uneven": ({"a": 100_000, **{c: draw.randint(1, 50) for c in "bcdefghijklm"}}, 211), "some without votes": ({"a": 0, "b": 5, "c": 7}, 6),
        "none": ({"a": 4, "b": 4}, 0), "random": ({c: draw.randint(0, 1000) for c in "abcdefghijklmnopqrstuvwxyz"}, 300),
    }
    rows = [(g, n, name, v) for g, (votes, n) in groups.items() for name, v in votes.items()]
    table = spark.createDataFrame(rows, "g string, n long, name string, votes long")
    found = defaultdict(Counter)
    for row in mixing.apportion(table, "votes", "n", ["g"], "name").collect():
        found[row.g][row.name] += row.seats
    for g, (votes, n) in groups.items():
        assert +found[g] == highest_quotients(votes, n), g


def targets(sizes, weights, most=3):
    """Share by weight, and share what exceeds the bounds again until nothing does."""
    full = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(w for s, w in weights.items() if s not in full)
        shares = {s: most * sizes[s] if s in full else left * w / open_weight for s, w in weights.items()}
        over = {s for s in sizes if shares[s] > most * sizes[s] * (1 + 1e-12)}
        if not over:
            return shares
        full |= over


@pytest.fixture(scope="module")
def sources(spark):
    """Made-up documents of a large, a middle, a small and a nameless source, some repeated or without words."""
    draw = random.Random(6)
    rows = [(i, " ".join("w" * draw.randint(1, 5) for _ in range(draw.randint(0, 90))), "abc"[min(2, i % 11)]) for i in range(700)]
    rows = [(i, t, "b" if i % 97 == 5 else "a" if s == "c" else s) for i, t, s in rows]
    rows += [(9000, "x y\tz\n" * 9000, "a"), (9001, None, "a"), (9002, "", None), (9003, " few  words ", None), (9003, " few  words ", None), (None, "one two", "a"), (None, None, None), (9004, "  ", "empty")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("taken", F.lit("theirs"))


def test_sources_come_near_their_targets_and_no_document_is_overused(spark, sources):
    weights = {"a": 1, "b": 5, None: 40, "empty": 2}
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    found = mixing.mix_sources(sources, table).collect()
    size_of = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert Counter((x.doc_id, x.source, x["size"]) for x in found) == Counter((x.doc_id, x.source, size_of(x.text)) for x in sources.collect())
    sizes, taken = Counter(dict.fromkeys(weights, 0)), Counter()
    for x in found:
        sizes[x.source] += x["size"]
        taken[x.source] += x.taken
        assert x.passes * x["size"] <= x.taken <= min(3, x.passes + 1) * x["size"]
    expected = targets(sizes, weights)
    assert all(abs(x.target - expected[x.source]) < 1e-6 and x.source_size == sizes[x.source] for x in found)
    assert all(abs(taken[s] - expected[s]) <= 2 * mixing.BLOCK_WORDS for s in weights)


def test_reruns_agree_whatever_the_partitions(spark, sources):
    weights = spark.createDataFrame([("a", 1), ("b", 5), (None, 4), ("empty", 2)], "source string, weight int")
    runs = [Counter(map(tuple, mixing.mix_sources(docs, weights).collect())) for docs in (sources, sources.repartition(7))]
    assert runs[0] == runs[1]


def test_many_shards_meet_the_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 1500)
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 23).cast("int")).alias("text"), F.when(F.col("id") % 9 == 0, "small").otherwise("large").alias("source"))
    weights = spark.createDataFrame([("small", 1), ("large", 3)], "source string, weight int")
    totals = mixing.mix_sources(docs, weights).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(x.taken / x.target - 1) < 0.02 for x in totals) and len(totals) == 2


def test_no_documents_give_no_rows(spark, sources):
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert mixing.mix_sources(sources.limit(0), weights).count() == 0
