"""License notices in documents, found by diagonal voting with DataFrame operations only.

Every pair of neighbouring words of a document votes for the places in license
templates where the same pair stands.  A vote's diagonal is the position in the
document minus that in the template, so the votes of one copy of a template
agree on it.  Words added or left out shift the diagonal a little; votes on
neighbouring diagonals are therefore merged for longer templates.  A span is
reported when its votes cover enough of the template.  Votes are found by hash,
and count only if the words are the same.

The library's own templates are few, so they are broadcast.  A table of other
templates, such as whole license texts, is broadcast only if its files are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiflow.llm.words import LETTER_GAP
from mobiflow.session import stored

#: Short phrases that count only where all their words stand consecutively, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Notices of common licenses, and their labels.  A copy may differ from them in some words.
NOTICES = {
    "licensed under the apache license version 2.0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2.0",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

SHIFT = 3  # words by which neighbouring votes for a notice may be apart
COVERAGE = 0.7  # of a notice's word pairs


def _words(text: Column) -> Column:
    # lower() also changes letters beyond A-Z; of these only the Kelvin sign becomes a letter that templates have (k).
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), LETTER_GAP), "")


def _pairs(words: str) -> Column:
    """All neighbouring words of an array column, with their hashes."""
    last = F.size(words) - 1
    return F.zip_with(F.slice(words, 1, F.greatest(last, F.lit(0))), F.slice(words, 2, F.greatest(last, F.lit(0))),
                      lambda a, b: F.struct(F.xxhash64(a, b).alias("hash"), F.concat_ws(" ", a, b).alias("said")))


def own_templates(spark: SparkSession) -> DataFrame:
    """The library's templates: ``text``, ``label`` and whether it is a ``phrase``, which allows no changed words."""
    rows = [(text, label, text in PHRASES) for text, label in [*PHRASES.items(), *NOTICES.items()]]
    return spark.createDataFrame(rows, "text string, label string, phrase boolean").coalesce(1)


def _template_pairs(templates: DataFrame) -> DataFrame:
    """One row per word pair of each template, and one that every document matches once, at position 0."""
    pairs = (templates.select(F.monotonically_increasing_id().alias("template"), "label", "phrase", _words(F.col("text")).alias("words"))
             .withColumn("n", F.size("words") - 1)
             .select("template", "label", "phrase", "n", F.posexplode(_pairs("words")).alias("at", "pair"))
             .select("template", "label", "phrase", "n", "at", "pair.*"))
    return pairs.union(templates.sparkSession.createDataFrame([(-1, None, False, 1, 0, 0, "")], pairs.schema))


def scan_licenses(documents: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """One row per distinct document with the license spans in it.

    Columns: ``doc_id``, ``key`` (hash of the text), ``rows`` (how often the row
    repeats), ``n_words`` and ``spans``, an array of structs ``label, phrase,
    first_word, last_word, coverage``.  Null texts are empty.  Other columns
    than ``doc_id`` and ``text`` are not read.

    ``templates`` has the columns of :func:`own_templates`, which it replaces.
    Templates of one word are never found.
    """
    if templates is None:
        pairs = F.broadcast(_template_pairs(own_templates(documents.sparkSession)))
    else:
        pairs = stored(_template_pairs(templates), "license-templates")
    words = documents.select("doc_id", F.xxhash64("text").alias("key"), _words(F.col("text")).alias("words"))
    voters = words.select("doc_id", "key", F.size("words").alias("n_words"),
                          F.concat(F.array(F.struct(F.lit(0).cast("long").alias("hash"), F.lit("").alias("said"))), _pairs("words"))
                          .alias("pairs"))
    votes = (voters.select("doc_id", "key", "n_words", F.posexplode("pairs").alias("place", "pair"))
             .select("doc_id", "key", "n_words", "place", "pair.*"))
    # Position 0 of the array is the row's own mark, so word i stands at i + 1.
    document = ["doc_id", "key", "n_words"]
    hits = (votes.join(pairs, ["hash", "said"])
            .where((F.col("template") >= 0) == (F.col("place") > 0))
            .groupBy(*document, "template", "label", "phrase", "n", (F.col("place") - 1 - F.col("at")).alias("diagonal"), "at")
            .agg(F.count(F.lit(1)).alias("rows")))
    along = Window.partitionBy(*document, "template").orderBy("diagonal", "at")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("phrase"), 0).otherwise(SHIFT)
    spans = (hits.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
             .withColumn("span", F.sum("apart").over(along))
             .groupBy(*document, "template", "label", "phrase", "n", "span")
             .agg(F.max("rows").alias("rows"), F.min(F.col("diagonal") + F.col("at")).alias("first_word"),
                  F.max(F.col("diagonal") + F.col("at") + 1).alias("last_word"), F.count_distinct("at").alias("covered")))
    coverage = F.col("covered") / F.col("n")
    found = (F.col("template") >= 0) & (coverage >= F.when(F.col("phrase"), 1.0).otherwise(COVERAGE))
    span = F.struct("label", "phrase", F.col("first_word").cast("long").alias("first_word"),
                    F.col("last_word").cast("long").alias("last_word"), coverage.alias("coverage"))
    return spans.groupBy(*document).agg(F.max(F.when(F.col("template") < 0, F.col("rows"))).alias("rows"),
                                        F.collect_list(F.when(found, span)).alias("spans"))


def license_report(documents: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """One row per document: places of the fixed phrases, labels of phrases and notices, and a score.

    The score is the largest share of a phrase or notice found, 0 without any.
    """
    scanned = scan_licenses(documents, templates)
    base = F.filter("spans", lambda s: s["phrase"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["first_word"])
    return (scanned.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(base).cast("long").alias("n_base"),
                    F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                    labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                    F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score")))
