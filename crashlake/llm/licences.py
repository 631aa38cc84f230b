"""Find licence notices in texts with a trained paragraph classifier.

A logistic regression on word n-grams names the licence family of a paragraph, or
none. What it predicts counts only if the paragraph also shares enough of its
word pairs with a notice of that family. All work on texts is done by Spark's own
functions and models.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.llm.storage import literal_table, stored

#: Customary notices of each licence family. SPDX tags stand without their first word, which
#: all have in common: with it, a tag of any other licence would be too much like them.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "You may not use this file except in compliance with the License."),
    ("apache", "License-Identifier: Apache-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("bsd", "This code is distributed under the BSD 3-Clause License."),
    ("bsd", "License-Identifier: BSD-3-Clause"),
    ("creative_commons", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("creative_commons", "Licensed under CC BY-NC 4.0."),
    ("creative_commons", "Licensed under CC BY-SA 4.0."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License."),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("mit", "License-Identifier: MIT"),
    ("mozilla", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
#: A wrapped notice has at most so many lines, and after its first one so many characters, indents and comment signs included.
MOST_LINES = max(len(x.split()) for _, x in NOTICES)
REACH = 3 * max(len(x) for _, x in NOTICES)
NONE = "none"
_PAIR = " "


@dataclass(frozen=True)
class LicenceModel:
    """N-gram vocabulary, regression, names of its classes, and the n-grams that speak for a licence."""

    words: CountVectorizerModel
    regression: LogisticRegressionModel
    families: list[str]
    telling: list[str]


def grams(paragraph: Column) -> Column:
    """The words of a paragraph, in lower case and without punctuation, then its word pairs."""
    words = F.filter(F.split(F.lower(paragraph), "[^a-z0-9]+"), lambda x: x != "")

    def with_pairs(held: Column) -> Column:
        pairs = F.transform(held, lambda x, i: F.concat(x, F.lit(_PAIR), F.get(held, i + 1)))
        return F.concat(held, F.array_compact(pairs))

    # Within transform() the words are computed once, however often they are used.
    return F.transform(F.array(words), with_pairs)[0]


def lines(docs: DataFrame) -> DataFrame:
    """``key`` (names the row by id and text), ``place`` (from 0) and ``line``, in lower case, of each line with words."""
    found = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.posexplode(F.split(F.lower("text"), "\n")).alias("place", "line"))
    return found.where(F.rlike("line", F.lit("[a-z0-9]")))


def stretches(docs: DataFrame, alike: float) -> DataFrame:
    """Each line that may begin a notice, ``alone`` and once more with the lines after it: ``key``, ``place``, ``alone`` and ``line``.

    Only lines of the same paragraph are joined; a line without words ends it. Places of neighbouring lines follow each other.
    """
    parts = F.split(F.lower("text"), r"\n(?:[^a-z0-9\n]*+\n)++")
    found = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.posexplode(parts).alias("part", "paragraph")).where(may_hold(F.col("paragraph"), alike))

    def with_next(held: Column) -> Column:
        after = lambda i: F.substring(F.array_join(F.slice(held, i + 2, F.lit(MOST_LINES)), "\n"), 1, REACH)
        return F.transform(held, lambda x, i: F.struct(i.alias("at"), x.alias("line"), after(i).alias("after")))

    # Each line takes along only what follows it nearby, not the whole paragraph.
    found = found.select("key", "part", F.inline(F.transform(F.array(F.split("paragraph", "\n")), with_next)[0]))
    both = F.array(F.struct(F.lit(True).alias("alone"), F.col("line")), F.struct(F.lit(False).alias("alone"), F.concat("line", F.lit("\n"), "after").alias("line")))
    kinds = F.when(F.col("after") != "", both).otherwise(F.slice(both, 1, 1))
    place = F.expr("shiftleft(cast(part as long), 32) + at").alias("place")
    return found.select("key", place, F.inline(kinds)).where(may_hold(F.col("line"), alike))


def may_hold(line: Column, alike: float) -> Column:
    """Whether a line can have the share ``alike`` of a notice's word pairs.

    Of any pairs that are one more than a line may lack, it has at least one. So
    the words of a notice's longest pairs, which few other lines hold, tell which lines
    have to be cut into words; no notice is lost.
    """
    found = F.lit(False)
    for _, notice in NOTICES:
        words = re.findall("[a-z0-9]+", notice.lower())
        pairs = sorted(set(zip(words, words[1:])), key=lambda x: (-len(x[0] + x[1]), x))
        lacking = int(len(pairs) * (1 - alike) + 1e-9)
        for one, two in pairs[: lacking + 1]:
            found = found | (F.contains(line, F.lit(one)) & F.contains(line, F.lit(two)))
    return found


def likeness(grams: Column, notice: Column) -> Column:
    """The share of a notice's word pairs that a paragraph has."""
    pairs = F.filter(notice, lambda x: F.contains(x, F.lit(_PAIR)))
    return F.size(F.array_intersect(pairs, grams)) / F.greatest(F.size(F.array_distinct(pairs)), F.lit(1))


def notices(spark: SparkSession) -> DataFrame:
    return literal_table(spark, NOTICES, ["family", "notice"]).select("family", grams(F.col("notice")).alias("notice"))


def fit_licences(docs: DataFrame, plain: int = 6000) -> LicenceModel:
    """Learn from the notices, whole and in halves, and from ``plain`` paragraphs of documents.

    The paragraphs are those of the least hashes, so that they are the same on every
    run; any that hold half of a notice's word pairs, or that have half of their own from
    a notice, as lines of a wrapped one do, are left out. Together they form the class
    without licence, which outweighs the others unless n-grams speak for one.
    """
    spark = docs.sparkSession
    known = notices(spark)
    size = F.size("notice")
    parts = [F.col("notice"), F.slice("notice", 1, F.greatest(size / 2, F.lit(1)).cast("int")), F.slice("notice", (size / 3).cast("int") + 1, size)]
    good = known.select(F.col("family"), F.explode(F.array(*parts)).alias("grams"))
    told = [row["notice"] for row in known.collect()]
    known_pairs = [F.array(*map(F.lit, x)) for x in told]
    clean = F.greatest(*(likeness(F.col("grams"), x) for x in known_pairs), *(likeness(x, F.col("grams")) for x in known_pairs)) < 0.5
    picked = lines(docs).orderBy(F.xxhash64("key", "place"), "key", "place").limit(plain)
    other = picked.select(F.lit(NONE).alias("family"), grams(F.col("line")).alias("grams")).where(clean)
    families = [NONE, *sorted({x for x, _ in NOTICES})]
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    weight = F.when(F.col("family") == NONE, 1.0).otherwise(20.0)
    # The sample is small: few partitions keep the many short steps of the fit short.
    rows = stored(good.union(other).select(number.cast("double").alias("label"), weight.alias("weight"), "grams").coalesce(2), "licence-sample").coalesce(2).cache()
    words = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=2, vocabSize=20_000).fit(rows)
    regression = LogisticRegression(weightCol="weight", regParam=0.002, elasticNetParam=0.5, maxIter=30, family="multinomial").fit(words.transform(rows))
    weights = regression.coefficientMatrix.toArray()
    speaks = (weights[1:] - weights[0]).max(axis=0) > 1e-6
    return LicenceModel(words, regression, families, [x for x, y in zip(words.vocabulary, speaks, strict=True) if y])


def licence_paragraphs(docs: DataFrame, model: LicenceModel, least: float = 0.5, alike: float = 0.6) -> DataFrame:
    """The licence notices in texts: ``key``, ``place`` (of the first line), ``family``, ``probability`` and ``likeness``.

    A notice is a line, or several of a paragraph over which it is wrapped. A family counts if
    its probability is ``least`` or more and the lines have
    the share ``alike`` of a notice's word pairs. Lines without any n-gram that
    speaks for a licence can't reach that and aren't scored.
    """
    # Lines joined may hold more than the notice: what no notice says has no say in its family.
    told = sorted({x for row in notices(docs.sparkSession).collect() for x in row["notice"]})
    some = stretches(docs, alike).select("key", "place", "alone", grams(F.col("line")).alias("grams"))
    some = some.withColumn("grams", F.when(F.col("alone"), F.col("grams")).otherwise(F.array_intersect("grams", F.array(*map(F.lit, told)))))
    some = some.where(F.arrays_overlap("grams", F.array(*map(F.lit, model.telling)).cast("array<string>")))
    # Once stored, the model meets these lines alone: Spark can't move its work below the tests above.
    some = stored(some, "licence-lines")
    scored = model.regression.transform(model.words.transform(some)).withColumn("chances", vector_to_array("probability"))
    families = F.array(*map(F.lit, model.families))
    named = scored.select("key", "place", "alone", "grams", families[F.col("prediction").cast("int")].alias("family"), F.array_max("chances").alias("probability"))
    close = named.where((F.col("family") != NONE) & (F.col("probability") >= least)).join(notices(docs.sparkSession), "family")
    best = close.groupBy("key", "place", "alone", "family", "probability").agg(F.max(likeness(F.col("grams"), F.col("notice"))).alias("likeness")).where(F.col("likeness") >= alike)
    # A line that is a notice by itself counts. Lines joined count if the notice isn't also found from the next line on.
    best = best.groupBy("key", "place", "family").agg(F.max("alone").alias("alone"), F.max_by(F.struct("probability", "likeness"), "alone").alias("best"))
    after = F.lead("place").over(Window.partitionBy("key", "family").orderBy("place"))
    whole = best.withColumn("after", after).where(F.col("alone") | F.col("after").isNull() | (F.col("after") > F.col("place") + 1))
    return whole.select("key", "place", "family", "best.probability", "best.likeness")


def document_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """For each row ``doc_id``, ``families`` (sorted), ``n_notices`` and the highest ``probability``.

    ``docs``: ``doc_id`` and ``text``; others are ignored. A text that is null, empty or without
    notices has an empty list, zero notices and a null probability.
    """
    found = licence_paragraphs(docs, model).dropDuplicates(["key", "place"]).groupBy("key")
    found = found.agg(F.array_sort(F.collect_set("family")).alias("families"), F.count("*").alias("n_notices"), F.max("probability").alias("probability"))
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key")).join(found, "key", "left").select(
        "doc_id", F.coalesce("families", F.array().cast("array<string>")).alias("families"), F.coalesce("n_notices", F.lit(0)).alias("n_notices"), "probability"
    )
