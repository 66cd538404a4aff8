"""Licence notices in documents, found by a trained classifier and confirmed by templates.

Every paragraph is read in short overlapping windows, so a notice stands out in a line of any
length.  A logistic regression scores those words and word pairs of each window that notices use.  The
model has a class for windows without a notice, learned from all documents.
Every family is judged by its own chance against that class, so a choice of licences
gives each of them.  A family counts only when its chance passes a threshold set on windows the model
has not seen, and when the window shares enough word pairs with one of the family's notices
and a term that no other family uses, or names several licences by their abbreviations.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import stored, table

# Names of each licence family, and the short forms that they stand in.
NAMES = {
    "AGPL": ["AGPL", "AGPLv3", "AGPL-3.0", "GNU AGPL", "GNU Affero General Public License"],
    "Apache": ["Apache", "Apache-2.0", "Apache License 2.0", "Apache License, Version 2.0"],
    "Artistic": ["Artistic", "Artistic-2.0", "Artistic License 2.0"],
    "BSD": ["BSD", "BSD-2-Clause", "BSD-3-Clause", "3-clause BSD", "2-clause BSD", "New BSD", "0BSD"],
    "Boost": ["BSL-1.0", "Boost Software License"],
    "Creative Commons": ["CC BY", "CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0", "CC BY-ND 4.0", "Creative Commons",
                         "Creative Commons Attribution"],
    "EPL": ["EPL", "EPL-2.0", "Eclipse Public License"],
    "GPL": ["GPL", "GPLv2", "GPLv3", "GPL v2", "GPL v3", "GPL-2.0", "GPL-3.0", "GNU GPL", "GNU General Public License"],
    "ISC": ["ISC"],
    "LGPL": ["LGPL", "LGPLv3", "LGPL v3", "LGPL-2.1", "GNU LGPL", "GNU Lesser General Public License"],
    "MIT": ["MIT", "MIT/X11", "Expat"],
    "MPL": ["MPL", "MPL-2.0", "MPL v2", "Mozilla Public License", "Mozilla Public License 2.0"],
    "Public domain": ["CC0", "CC0-1.0", "Unlicense", "public domain dedication"],
    "zlib": ["zlib", "zlib/libpng"],
}
FORMS = ["SPDX-License-Identifier: {}", "License: {}", "Licence: {}", "{} License", "{} licence", "{} licensed", "under {}",
         "Licensed under the {}", "Released under the {} license", "Available under the terms of the {}"]
# Usual longer notices.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
    ],
    "BSD": [
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ],
    "Creative Commons": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Available under the Creative Commons Attribution-ShareAlike License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
    ],
    "Public domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ],
    "zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software.",
    ],
}
NOTICES = {family: NOTICES.get(family, []) + [form.format(name) for name in names for form in FORMS]
           for family, names in NAMES.items()}
UNKNOWN = "unknown"
# Abbreviations that hardly mean anything but a licence where those of two families stand together.
ABBREVIATIONS = {
    "AGPL": ["agpl", "agplv3"], "Apache": ["apache"], "BSD": ["bsd", "0bsd"], "Boost": ["bsl"], "Creative Commons": ["cc"],
    "EPL": ["epl"], "GPL": ["gpl", "gplv2", "gplv3"], "ISC": ["isc"], "LGPL": ["lgpl", "lgplv3"], "MIT": ["mit"],
    "MPL": ["mpl"], "Public domain": ["cc0", "unlicense"], "zlib": ["zlib"],
}
# Words that say nothing about a licence; numbers don't either.
ORDINARY = ("a an and any are as at be been by for from has have if in into is it may no not of on or that the this to "
            "under v will with without you your").split()
# Words in a window; the next one begins half a window later.
WINDOW = 32

FEATURES = 1 << 14
# Examples that one task reads in each step of a fit.
EXAMPLES_AT_ONCE = 50_000
# Share of the windows without a notice that may pass the threshold by chance.
FALSE_SHARE = 0.001
# Share of a notice's word pairs, or of the paragraph's if it has fewer, that confirms a family.
ALIKE = 0.6


def words(text: Column) -> Column:
    """The lower-case words of a text: letters and digits between anything else."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def pairs(found: Column) -> Column:
    """Each word joined to the next."""
    return F.zip_with(F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0))),
                      F.slice(found, 2, F.greatest(F.size(found), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))


def paragraphs(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Every line with a word in it: (id, paragraph number from 0, words).

    The words are found before the lines are exploded, so that no later filter or column
    splits a line again.
    """
    lines = F.transform(F.split(text, r"\r?\n"), words)
    return (docs.select(F.col(key).alias("id"), F.posexplode(lines).alias("paragraph", "words"))
            .where(F.size("words") > 0))


def windows(lines: DataFrame) -> DataFrame:
    """Each line as overlapping stretches of ``WINDOW`` words: ``words`` is replaced by theirs."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW // 2, F.lit(1)), F.lit(WINDOW // 2))
    return lines.withColumn("words", F.explode(F.transform(starts, lambda at: F.slice("words", at, WINDOW))))


def telling(term: Column) -> Column:
    """Whether a word or word pair has a word that is neither ordinary nor a number."""
    return F.exists(F.split(term, " "), lambda w: ~w.isin(ORDINARY) & ~w.rlike("^[0-9]+$"))


def notices(spark: SparkSession, known: dict[str, list[str]]) -> DataFrame:
    """The notices as (family, words, template): the telling word pairs are the template."""
    rows = [(family, notice) for family, texts in known.items() for notice in texts]
    found = spark.createDataFrame(rows, "family string, notice string").withColumn("words", words(F.col("notice")))
    return found.select("family", "words", F.filter(pairs(F.col("words")), telling).alias("template"))


def telling_terms(templates: DataFrame) -> list[str]:
    """All telling words and word pairs of the notices."""
    found = templates.select(F.explode(F.concat("words", "template")).alias("term")).distinct().where(telling(F.col("term")))
    return sorted(row["term"] for row in found.collect())


def legal(terms: list[str]) -> Column:
    """Whether ``words`` has a telling word.  A text without any shares no word pair with a template."""
    return F.arrays_overlap("words", F.array(*[F.lit(term) for term in terms if " " not in term]))


def known_terms(terms: list[str]) -> Column:
    """Those of ``terms`` that are among a window's words and word pairs, in order."""
    return F.array_sort(F.array_distinct(F.filter(F.concat("words", pairs(F.col("words"))), lambda t: t.isin(terms))))


def likeness(terms: str, number: Column, template: Column) -> Column:
    """Word pairs in common, as a share of the shorter text's: a template's or the ``number`` of a window's."""
    fewest = F.least(number, F.size(F.array_distinct(template)))
    return F.when(fewest > 0, F.size(F.array_intersect(terms, template)) / fewest).otherwise(0.0)


def scored(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``chances``, one for each class of the model, by the ``terms`` of each row.

    They are exploded from an array of one, so that the model runs once however often they are used.
    """
    found = model.transform(rows)
    return found.withColumn("chances", F.explode(F.array(vector_to_array("probability")))).drop(
        "terms", "features", "rawPrediction", "probability", "prediction")


def own_chances(families: int) -> Column:
    """The chance of each family against no notice, whatever other families a window names."""
    unknown = F.get("chances", F.lit(families))
    return F.transform(F.slice("chances", 1, families), lambda chance: chance / (chance + unknown))


def without_notices(docs: DataFrame, templates: DataFrame, terms: list[str], key: str, text: str) -> DataFrame:
    """All windows that don't resemble a notice, counted by their terms: (terms, half, n).

    Equal windows belong to the same half.  Either half has a window without terms, also if there are no documents.
    """
    number = F.size(F.array_distinct(pairs(F.col("words"))))
    nothing = F.array().cast("array<string>")
    read = windows(paragraphs(docs, key, text)).select(
        F.when(legal(terms), known_terms(terms)).otherwise(nothing).alias("terms"),
        F.when(legal(terms), number).otherwise(0).alias("number"), F.pmod(F.xxhash64("words"), F.lit(2)).alias("half"))
    every = templates.agg(F.collect_set("template").alias("templates"))
    alike = F.when(F.exists("terms", lambda t: t.contains(" ")),
                   F.array_max(F.transform("templates", lambda t: likeness("terms", F.col("number"), t)))).otherwise(0.0)
    counted = (read.groupBy("terms", "number", "half").agg(F.count("*").alias("n"))
               .crossJoin(F.broadcast(every)).where(alike < ALIKE / 2).select("terms", "half", "n"))
    empty = docs.sparkSession.range(2).select(nothing.alias("terms"), F.col("id").alias("half"), F.lit(1).cast("long").alias("n"))
    return counted.unionByName(empty).groupBy("terms", "half").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, known: dict[str, list[str]] = NOTICES, key: str = "doc_id",
          text: str = "text") -> tuple[PipelineModel, float]:
    """Fit the classifier on the notices and on all windows of the documents.

    Windows that resemble a notice teach nothing.  The others train the class of unknown texts, which together weigh
    as much as the notices.  They also set the threshold, which is the second result: each half of them is judged by
    a model that has only seen the other half.
    """
    templates = notices(docs.sparkSession, known)
    terms = telling_terms(templates)
    others = stored(without_notices(docs, templates, terms, key, text).hint("rebalance"), "no-notices")
    number = F.array_position(F.array(*[F.lit(f) for f in known]), F.col("family")) - 1
    positive = templates.select(number.cast("double").alias("label"), known_terms(terms).alias("terms"))
    hashed = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    examples = positive.withColumns({"half": F.lit(None).cast("long"), "n": F.lit(1).cast("long")}).unionByName(
        others.withColumn("label", F.lit(float(len(known)))))
    examples = stored(hashed.transform(examples).drop("terms").hint("rebalance"), "notice-features")
    counted = examples.groupBy("half").agg(F.sum("n").alias("n"), F.count("*").alias("rows")).collect()
    sizes = {row["half"]: row["n"] for row in counted}
    # Every step of a fit reads all examples, so they lie in few partitions of a fair size.
    examples = examples.coalesce(2 + sum(row["rows"] for row in counted) // EXAMPLES_AT_ONCE)

    def fitted(*halves: int) -> PipelineModel:
        share = sizes[None] / sum(sizes[half] for half in halves)
        rows = examples.where(F.col("half").isNull() | F.col("half").isin(*halves)).withColumn(
            "weight", F.when(F.col("half").isNull(), 1.0).otherwise(F.col("n") * share))
        return PipelineModel([hashed, LogisticRegression(family="multinomial", regParam=0.001, maxIter=30,
                                                         weightCol="weight").fit(rows)])

    # Rounded chances are few, so that counting them needs little room.
    best = F.round(F.array_max(own_chances(len(known))), 4).alias("best")
    judged = [scored(others.where(F.col("half") == half), fitted(1 - half)).select(best, "n") for half in (0, 1)]
    unseen = judged[0].unionByName(judged[1]).agg(F.percentile("best", F.lit(1 - FALSE_SHARE), F.col("n"))).first()[0]
    return fitted(0, 1), max(0.5, unseen)


def find_licenses(docs: DataFrame, model: PipelineModel, threshold: float, known: dict[str, list[str]] = NOTICES,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every licence notice: (``key``, paragraph, family, chance, likeness).

    Null and empty texts have none, nor has an empty table.  A paragraph is listed once for each family found in
    it; rows with equal keys count as one document.
    """
    templates = notices(docs.sparkSession, known)
    terms = telling_terms(templates)
    read = (windows(paragraphs(docs, key, text).where(legal(terms))).where(legal(terms))
            .withColumns({"pairs": pairs(F.col("words")), "terms": known_terms(terms)}))
    named = lambda family: F.arrays_overlap("words", F.array(*[F.lit(a) for a in ABBREVIATIONS.get(family, [""])]))
    judged = F.arrays_zip(F.array(*[F.lit(f) for f in known]).alias("family"), own_chances(len(known)).alias("chance"),
                          F.array(*[named(f) for f in known]).alias("named"))
    found = (scored(read, model)
             .where(F.exists(own_chances(len(known)), lambda chance: chance >= threshold))
             .withColumn("judged", F.explode(F.array(F.filter(judged, lambda j: j["chance"] >= threshold))))
             .withColumn("several", F.size(F.filter("judged", lambda j: j["named"])) > 1)
             .select("id", "paragraph", "words", "pairs", "several", F.inline("judged")))
    marks = (templates.select("family", F.explode(F.concat("words", "template")).alias("term")).distinct()
             .groupBy("term").agg(F.count("*").alias("n"), F.min("family").alias("family"))
             .where((F.col("n") == 1) & telling(F.col("term"))).groupBy("family").agg(F.collect_list("term").alias("marks")))
    templates = templates.groupBy("family").agg(F.collect_set("template").alias("templates")).join(marks, "family")
    number = F.size(F.array_distinct("pairs"))
    alike = F.array_max(F.transform("templates", lambda t: likeness("pairs", number, t)))
    return (found.join(F.broadcast(templates), "family")
            .where(F.arrays_overlap(F.concat("words", "pairs"), "marks")).withColumn("likeness", alike)
            .where((F.col("likeness") >= ALIKE) | (F.col("several") & F.col("named")))
            .groupBy(F.col("id").alias(key), "paragraph", "family")
            .agg(F.max("chance").alias("chance"), F.max("likeness").alias("likeness")))


def document_licenses(spark: SparkSession, path: str) -> DataFrame:
    """All licence notices in all documents."""
    docs = table(spark, path, "documents")
    return find_licenses(docs, *train(docs))
