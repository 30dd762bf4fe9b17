"""License phrases and notices in text, by diagonal voting.

Every run of words of a document is looked up among the positions of the
license templates with one join on hashes of word pairs; longer templates also
compare the two words after the pair, so that everyday pairs find nothing. A
hit lies on a diagonal: its place in the text minus its place in the template.
The hits of a diagonal vote together, diagonals next to each other (words were
added or left out) are merged, and a span counts if it holds enough of the
template's runs, each compared word by word.

All of it is DataFrame operations: the text is read in place, the templates are
a few hundred rows, and only hits, which are narrow and rare, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from order_mart.llm.common import documents, written

# Phrases that name a license outright, and their labels.
PHRASES = [
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
]
# Further names of licenses, then the words by which their notices are known.
NOTICES = [
    ("bsd license", "bsd"),
    ("2 clause bsd", "bsd"),
    ("3 clause bsd", "bsd"),
    ("mozilla public license", "mpl"),
    ("isc license", "isc"),
    ("boost software license", "bsl"),
    ("eclipse public license", "epl"),
    ("cc by 4 0", "cc-by"),
    ("cc by sa", "cc-by-sa"),
    ("cc by nc", "cc-by-nc"),
    ("cc by nd", "cc-by-nd"),
    ("creative commons attribution", "cc-by"),
    (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files, to deal in the Software without restriction",
        "mit",
    ),
    (
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "apache",
    ),
    (
        "This program is free software: you can redistribute it and/or modify it under the terms of the",
        "gpl",
    ),
    (
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
        "bsd",
    ),
    (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
        " is hereby granted",
        "isc",
    ),
    ("This is free and unencumbered software released into the public domain", "unlicense"),
]

# Words compared at each place; the join key is the hash of the first two.
GRAM = 4
# Words by which neighbouring diagonals of one notice may lie apart.
DRIFT = 3
# Share of a template's runs of GRAM words that a span must hold.
MIN_COVER = 0.6

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KELVIN = "\u212a"  # the one character beyond A-Z whose lower case is an ASCII letter


def words(text: Column) -> Column:
    """Runs of digits, letters and everything beyond ASCII, with A-Z in lower case, and an empty word at the end.

    If the text starts with something else, an empty word comes first. Other
    letters are lowered too, which changes neither the number of words nor a
    match, as the templates are ASCII.
    """
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN), F.lit("\ufffd")))
    return F.split(F.concat(lowered, F.lit(" ")), BETWEEN_WORDS)


def _grams(texts: DataFrame, place: str, pair: str) -> DataFrame:
    """Each place of ``words`` with the hash of the two words from it on."""
    placed = texts.select("*", F.posexplode_outer("words").alias(place, "word"))
    return placed.withColumn(pair, F.xxhash64("word", F.get("words", F.col(place) + 1))).drop("word")


def template_grams(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """One row for each place of a template where GRAM words (or the whole template) begin."""
    listed = F.array(
        *[
            F.struct(
                F.lit(i).alias("template"),
                F.lit(label).alias("label"),
                F.lit(i < len(phrases)).alias("base"),
                words(F.lit(text)).alias("words"),
            )
            for i, (text, label) in enumerate([*phrases, *notices])
        ]
    )
    length = F.size("words") - 1
    rows = spark.range(1).select(F.inline(listed)).withColumns(
        {"length": length, "runs": F.greatest(length - (GRAM - 1), F.lit(1))}
    )
    run = F.slice("words", F.col("template_at") + 1, F.least("length", F.lit(GRAM))).alias("run")
    places = _grams(rows, "template_at", "template_pair").where("template_at < runs")
    return places.select("template", "label", "base", "length", "runs", "template_at", "template_pair", run)


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
) -> DataFrame:
    """License spans of every row of ``docs``: its id, ``n_words`` and ``spans``.

    ``phrases`` and ``notices`` are (text, label) pairs of two words or more.
    ``spans`` is an array of (first, last, label, base, cover), sorted: the
    first and last word, whether a phrase was found, and the share of the
    template that was. Missing and empty texts have no words and no spans; rows
    that repeat an id or a whole row each get their own result, rows without an
    id too. Other columns are left out.
    """
    texts = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.xxhash64(F.col(f"`{text_col}`")).alias("text_hash"), words(F.col(f"`{text_col}`")).alias("words")
    )
    # Few places share a pair of words with a template; these compare the whole run.
    same = (F.col("pair") == F.col("template_pair")) & (F.slice("words", F.col("at") + 1, F.size("run")) == F.col("run"))
    lead = (F.get("words", F.lit(0)) == "").cast("int")
    count = F.size("words") - 1
    # The templates are a constant of this module or the caller's list, never a table.
    looked_up = _grams(texts, "at", "pair").join(F.broadcast(template_grams(docs.sparkSession, phrases, notices)), same, "left")
    template = ["template", "label", "base", "length", "runs"]
    # Each document's last, empty word matches nothing and stays to stand for the document.
    scanned = written(
        looked_up.where(F.col("template").isNotNull() | (F.col("at") == count)).select(
            "id", "text_hash", *template, "template_at", (F.col("at") - lead).alias("at"), (count - lead).alias("n_words")
        ),
        "license_hits",
    )

    key = ["id", "text_hash"]
    diagonals = (
        scanned.where("template IS NOT NULL")
        .groupBy(*key, *template, (F.col("at") - F.col("template_at")).alias("diagonal"))
        .agg(
            F.collect_set("template_at").alias("found"),  # at most the template's length
            F.min("at").alias("first"),
            F.max(F.col("at") + F.least("length", F.lit(GRAM)) - 1).alias("last"),
        )
    )
    along = Window.partitionBy(*key, "template").orderBy("diagonal")
    # A template of one run stands wherever it is found; only longer ones have neighbours to merge.
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("runs") > 1, F.lit(DRIFT)).otherwise(F.lit(0))
    merged = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("place", F.sum("apart").over(along))
        .groupBy(*key, *template, "place")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            (F.size(F.array_distinct(F.flatten(F.collect_list("found")))) / F.col("runs")).alias("cover"),
        )
        .where((F.col("cover") >= MIN_COVER) & (F.col("last") - F.col("first") < 2 * F.col("length")))
    )
    spans = merged.groupBy(F.col("id").alias("found_id"), F.col("text_hash").alias("found_hash")).agg(
        F.array_sort(F.collect_list(F.struct("first", "last", "label", "base", "cover"))).alias("spans")
    )
    same_text = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return (
        scanned.where("template IS NULL")
        .join(spans, same_text, "left")
        .select(F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), F.coalesce("spans", none).alias("spans"))
    )


def _labels(spans: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named or quoted in every document."""
    base = F.filter("spans", lambda s: s["base"])
    return find_licenses(documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda s: s["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform(base, lambda s: s["first"])).cast("long").alias("last_word"),
        _labels(base).alias("base_labels"),
        _labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0)).alias("score"),
        "spans",
    )
