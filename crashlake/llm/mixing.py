"""Mix documents of several sources to target weights by Sainte-Laguë apportionment.

A mix is dealt in blocks of equally many words. Each source gets as many blocks as it
wins among the highest quotients of its target by 1, 3, 5 and so on. Its blocks are
dealt to its shards in the same way. A shard's documents stand in a seeded random order,
and its blocks are taken from that line of words: as often whole as they go, and then
evenly spaced blocks from a seeded start. All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlake.llm.storage import stored

#: Words are runs of anything but a space, a tab and the line breaks.
WORD = r"[^\x20\x09-\x0D]+"
#: Words of a block, and about as many words of a shard.
BLOCK_WORDS = 32
SHARD_WORDS = 1 << 20
#: The rows of a source are dealt over so many keys to meet the source's target.
_SPREAD = 32


def apportion(parties: DataFrame, votes: str, seats: str, within: list[str], name: str) -> DataFrame:
    """Add column ``seats``: the seats of each party by the Sainte-Laguë method.

    Among the rows that share the columns ``within``, ``seats`` (equal in all of them)
    go to the highest quotients of ``votes`` by 1, 3, 5 and so on; of equal quotients the
    party of the least ``name`` is first. Parties without votes get none. A party's seats lie
    close to its share, so only the quotients around it are compared: about two for each party.
    """
    group = Window.partitionBy(*within)
    total, half = F.sum(votes).over(group), F.count(F.when(F.col(votes) > 0, 1)).over(group) / 2

    def near(goal: Column) -> Column:
        return F.floor(F.col(votes) * goal / F.col("_total") + 0.5)

    known = parties.withColumn("_total", total).withColumn("_half", half)
    sure = F.when(F.col(votes) > 0, F.greatest(F.lit(0), near(F.col(seats) - F.col("_half")) - 1)).otherwise(0).cast("long")
    most = F.when(F.col(votes) > 0, near(F.col(seats) + F.col("_half")) + 1).otherwise(0).cast("long")
    known = known.withColumn("_sure", sure).withColumn("_most", most).withColumn("_left", F.col(seats) - F.sum("_sure").over(group))
    asked = known.where("_most > _sure").select(*within, name, "_left", votes, F.explode(F.sequence(F.col("_sure") + 1, "_most")).alias("_seat"))
    order = Window.partitionBy(*within).orderBy((F.col(votes) / (2 * F.col("_seat") - 1)).desc(), name, "_seat")
    won = asked.withColumn("_place", F.row_number().over(order)).where("_place <= _left").groupBy(*within, name).agg(F.count("*").alias("_won"))
    keys = [F.col(f"known.{key}").eqNullSafe(F.col(f"won.{key}")) for key in (*within, name)]
    joined = known.alias("known").join(won.alias("won"), keys, "left")
    return joined.select(*(F.col(f"known.{c}") for c in parties.columns), (F.col("_sure") + F.coalesce("_won", F.lit(0))).alias("seats"))


def source_targets(sources: DataFrame, most_repeats: int) -> DataFrame:
    """Add column ``target``: the words that a mix should take from each source.

    ``sources``: ``source_size`` and ``weight``, one row a source. All sizes together are shared
    by weight; no target exceeds ``most_repeats`` times its source's size, and what is left
    over goes to the others by weight. The targets are ``weight`` times one common level or that bound: with sources
    ordered by the level at which they reach their bound, the common level is the highest one that
    sharing the rest among the last sources gives.
    """
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("_bound") / F.col("weight"), "source")
    bounded = sources.withColumn("_bound", F.col("source_size") * F.lit(most_repeats))
    before = F.coalesce(F.sum("_bound").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    behind = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / behind
    found = bounded.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
    return found.withColumn("target", F.least(F.col("_bound").cast("double"), F.col("weight") * F.col("_level"))).drop("_bound", "_level")


def _taken_before(place: Column) -> Column:
    """How many of a shard's first ``place`` words are in the blocks taken once more."""
    block = F.floor(place / BLOCK_WORDS)

    def chosen(upto: Column) -> Column:
        return F.floor((upto + F.col("_start")) * F.col("_some") / F.col("_blocks"))

    whole = chosen(block) - chosen(F.lit(0))
    return whole * BLOCK_WORDS + (chosen(block + 1) - chosen(block)) * (place - block * BLOCK_WORDS)


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 1, most_repeats: int = 3) -> DataFrame:
    """How many words a mix takes from each document.

    ``docs``: ``doc_id``, ``text`` and ``source``; other columns are ignored. ``weights``: ``source`` and ``weight``, a
    row for each source (null is one) with a positive weight; documents of other sources are left out. The mix has as many
    words as all its documents, shared by weight; no source and no document gives more than ``most_repeats`` times its words.

    Returns for each document ``doc_id``, ``source``, ``size`` (its words; 0 for a null text), ``source_size``, ``target``
    (the words wanted from its source), ``passes`` (how often the mix takes the whole text) and ``taken`` (the words it takes,
    repeats counted). A text of which the mix takes a part has a ``taken`` that is no multiple of its size.
    The same rows give the same mix in any order and partitioning. Rows equal in ``doc_id`` and ``text`` may swap places.
    The table of sources, a row each, is ordered in a single task.
    """
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = stored(docs.select("doc_id", "source", place.alias("_place"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size")).alias("s")
    weighed = sizes.join(weights.select("source", "weight").alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).select("s.*", "w.weight")
    wanted = source_targets(weighed, most_repeats).withColumn("_all", F.ceil(F.sum("source_size").over(Window.partitionBy(F.lit(0))) / BLOCK_WORDS))
    sources = apportion(wanted, "target", "_all", ["_all"], "source").select(
        "source", "source_size", "target", F.col("seats").alias("_source_blocks"), F.greatest(F.lit(1), F.ceil(F.col("source_size") / SHARD_WORDS)).alias("_shards")
    )
    sources = stored(sources, "sources")

    spread = sources.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1)))).alias("s")
    dealt = sized.withColumn("_part", F.pmod("_place", F.lit(_SPREAD)).cast("int")).alias("d").join(
        spread, F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d._part") == F.col("s._part"))
    ).select("d.doc_id", "d.source", "d.size", "d._place", "source_size", "target", "_source_blocks",
             F.pmod(F.xxhash64("d._place"), F.col("_shards")).alias("_shard"))
    shards = dealt.groupBy("source", "_source_blocks", "_shard").agg(F.sum("size").alias("_words"))
    quotas = apportion(shards, "_words", "_source_blocks", ["source", "_source_blocks"], "_shard")
    # Whole passes first; the rest in blocks, evenly spaced from a seeded start.
    passes = F.coalesce(F.least(F.lit(most_repeats), F.floor(F.try_divide(F.col("seats") * BLOCK_WORDS, "_words"))), F.lit(0)).cast("long")
    quotas = quotas.withColumn("passes", passes).withColumn("_blocks", F.greatest(F.lit(1), F.ceil(F.col("_words") / BLOCK_WORDS)))
    rest = F.when(F.col("passes") < most_repeats, F.round(F.col("seats") - F.col("passes") * F.col("_words") / BLOCK_WORDS)).otherwise(0).cast("long")
    quotas = quotas.withColumn("_some", F.least("_blocks", rest)).withColumn("_start", F.pmod(F.xxhash64(F.lit(seed), "source", "_shard"), "_blocks"))
    quotas = quotas.select("source", "_shard", "passes", "_blocks", "_some", "_start").alias("q")
    line = Window.partitionBy("source", "_shard").orderBy("_place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("_end", F.sum("size").over(line)).alias("d")
    joined = placed.join(quotas, F.col("d.source").eqNullSafe(F.col("q.source")) & (F.col("d._shard") == F.col("q._shard")))
    taken = F.col("passes") * F.col("size") + _taken_before(F.col("_end")) - _taken_before(F.col("_end") - F.col("size"))
    return joined.select("doc_id", "d.source", "size", "source_size", "target", "passes", taken.cast("long").alias("taken"))
