"""Finding licence statements in documents with a trained paragraph classifier.

A sparse logistic regression over word n-grams scores every paragraph. It tells licence families
apart and has a class for unknown text, trained on other licences and on paragraphs of the corpus
itself; how sure it must be of a family is set on paragraphs that it was not trained on. A family
counts as confirmed if the paragraph also shares enough n-grams with one of that family's
templates. Everything runs as DataFrame and Spark ML operations in the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.session import materialize

#: Usual statements of each licence family: templates, and training texts too.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ],
    "mit": [
        "Released under the MIT License.",
        "This software is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "The software is provided as is, without warranty of any kind, express or implied.",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Licensed under the GPL v3.",
    ],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "public-domain": ["This work is in the public domain.", "Dedicated to the public domain under CC0 1.0."],
    "all-rights-reserved": ["All rights reserved.", "Copyright. All rights reserved. No part may be reproduced without permission."],
}
#: Names of each family's licences; with PHRASES they make more training texts.
NAMES = {
    "apache": ["Apache License 2.0", "Apache-2.0", "Apache License, Version 2.0", "Apache 2.0 license"],
    "mit": ["MIT License", "MIT licence", "MIT/X11 license"],
    "bsd": ["BSD License", "BSD 2-Clause License", "BSD-3-Clause", "3-clause BSD license"],
    "gpl": ["GPL", "GPL v3", "GPL v2", "GPLv3", "GPL-3.0", "GNU GPL", "GNU General Public License", "GNU Lesser General Public License", "LGPL v3"],
    "mozilla": ["Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0"],
    "cc-by": ["CC BY 4.0", "CC BY 3.0", "Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["CC BY-SA 4.0", "CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc": ["CC BY-NC 4.0", "CC BY-NC 3.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "public-domain": ["CC0 1.0", "CC0", "public domain"],
    # Licences of no family above.
    "unknown": [
        "European Union Public Licence", "EUPL 1.2", "Eclipse Public License 2.0", "Artistic License 2.0", "zlib License", "ISC License", "Boost Software License 1.0",
        "Open Software License 3.0", "company's own license", "Example Software License, Version 2.0", "General Terms of Use", "Public License of the city", "new rules", "terms of the contract",
    ],
}
PHRASES = ["{}", "{}.", "License: {}", "Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "Distributed under {}.", "This work is licensed under the {}.", "This project is available under the terms of the {}."]
#: Corpus paragraphs with any of these words may state a licence, so they do not train the unknown class.
LICENCE_WORDS = r"(?i)licen[cs]|copyright|\brights\b|permission|redistribut|public domain|free software|warranty|\b(?:l?gpl|apache|bsd|mozilla|mpl|cc0|cc[ -]by|creative commons)"
#: Sentences that use licence words without stating a licence; they train the unknown class.
OTHER_USES = [
    "You need a driving licence to rent a car.", "The rights of workers were discussed in the meeting.", "He asked for permission to leave the room.",
    "The copyright office is closed on Mondays.", "A licence to operate the station was refused.", "Human rights groups criticised the decision.",
    "She has a license for fishing in the lake.", "They redistribute food to poor families.", "Reserved seats are on the left.", "The version of the story differs.",
]
#: Corpus paragraphs that the unknown class is trained on at most, and as many to set the threshold.
BACKGROUND = 1_000
#: Share of the corpus paragraphs without a licence that may be taken for one.
FALSE_ALARMS = 0.001


def _with_grams(rows: DataFrame, text: str) -> DataFrame:
    """Adds grams, the distinct word n-grams (one to three words) of the column ``text``."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # Padding gives every word a pair and a triple to start; joined ends are trimmed off.
    rows = rows.withColumn("words", words).withColumn("next", F.concat(F.slice("words", 2, 1 << 30), F.array(F.lit("")))).withColumn("third", F.concat(F.slice("words", 3, 1 << 30), F.array(F.lit(""), F.lit(""))))
    pairs = F.zip_with("words", "next", lambda a, b: F.concat_ws(" ", a, b))
    rows = rows.withColumn("pairs", pairs)
    triples = F.zip_with("pairs", "third", lambda a, b: F.concat_ws(" ", a, b))
    grams = F.array_distinct(F.transform(F.concat("words", "pairs", triples), lambda g: F.rtrim(g)))
    return rows.withColumn("grams", grams).drop("words", "next", "third", "pairs")


def _statements(spark: SparkSession) -> DataFrame:
    """One row per template: family, template."""
    rows = F.array(*[F.struct(F.lit(family).alias("family"), F.lit(text).alias("template")) for family, texts in TEMPLATES.items() for text in texts])
    return spark.range(1).select(F.explode(rows).alias("row")).select("row.*")


def paragraphs(docs: DataFrame) -> DataFrame:
    """Lines of ``docs`` that are not blank: doc_id, paragraph (from 0), text."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    return lines.select("doc_id", "paragraph", F.trim("line").alias("text")).where("text != ''")


def _training_texts(spark: SparkSession) -> DataFrame:
    """One row per training text that does not come from the corpus: family, text."""
    named = [(family, phrase.format(name)) for family, names in NAMES.items() for name in names for phrase in PHRASES]
    texts = [*named, *[("unknown", text) for text in OTHER_USES]]
    rows = F.array(*[F.struct(F.lit(family).alias("family"), F.lit(text).alias("text")) for family, text in texts])
    return spark.range(1).select(F.explode(rows).alias("row")).select("row.*").union(_statements(spark))


def _family(classes: list[str]) -> list[Column]:
    """The likeliest family of a scored paragraph and its probability (columns family, confidence)."""
    chances = F.slice(vector_to_array("probability"), 2, len(classes) - 1)
    best = F.array_max(chances)
    return [F.get(F.array(*map(F.lit, classes[1:])), F.array_position(chances, best).cast("int") - 1).alias("family"), best.alias("confidence")]


def train(docs: DataFrame) -> tuple[PipelineModel, list[str], float]:
    """The fitted classifier, its classes (the first is unknown) and the least probability of a family.

    That is at least a half, and more if paragraphs without a licence, kept out of the training,
    would reach it too often.
    """
    spark = docs.sparkSession
    classes = ["unknown", *TEMPLATES]
    label = F.array_position(F.array(*map(F.lit, classes)), F.col("family")).cast("double") - 1
    stated = _training_texts(spark).select(label.alias("label"), "text", F.lit(1.0).alias("weight"), F.lit(False).alias("held_out"), F.lit(True).alias("stated"))
    # Whole documents picked by a hash of their id: some ten lines of each.
    every = max(1, docs.count() * 10 // (2 * BACKGROUND))
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    lines = paragraphs(picked).where(~F.col("text").rlike(LICENCE_WORDS)).select("text").distinct()
    lines = lines.orderBy(F.xxhash64("text"), "text").limit(2 * BACKGROUND)
    background = lines.select(F.lit(0.0).alias("label"), "text", F.lit(0.3).alias("weight"), (F.pmod(F.crc32("text"), F.lit(2)) == 1).alias("held_out"), F.lit(False).alias("stated"))
    rows = materialize(stated.union(background).coalesce(1))
    # The features are the n-grams of the texts above; other words of a paragraph say nothing of licences.
    grams = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        NGram(n=2, inputCol="words", outputCol="pairs"), NGram(n=3, inputCol="words", outputCol="triples"),
        SQLTransformer(statement="SELECT *, concat(words, pairs, triples) AS word_grams FROM __THIS__"),
        CountVectorizer(inputCol="word_grams", outputCol="features", binary=True),
    ]).fit(rows.where("stated"))
    classifier = LogisticRegression(regParam=0.002, maxIter=25, family="multinomial", weightCol="weight")
    model = PipelineModel([*grams.stages, classifier.fit(grams.transform(rows.where("NOT held_out")))])
    unseen = model.transform(rows.where("held_out")).select(*_family(classes))
    reached = unseen.agg(F.percentile("confidence", F.lit(1 - FALSE_ALARMS))).first()[0]
    return model, classes, max(0.5, reached or 0.0)


def find_licenses(docs: DataFrame, least_similarity: float = 0.5) -> DataFrame:
    """Licence statements in ``docs`` (doc_id, text).

    Every paragraph is scored. Rows: doc_id, paragraph, text, family, confidence, similarity,
    confirmed. family is the likeliest one; paragraphs too likely to be of none are left out. similarity is the share of n-grams that the
    paragraph has in common with the family's nearest template, of the smaller of the two;
    confirmed says whether it reaches ``least_similarity``. Null and empty texts have none.
    """
    model, classes, least_confidence = train(docs)
    scored = model.transform(paragraphs(docs)).select("doc_id", "paragraph", "text", *_family(classes))
    scored = _with_grams(scored.where(F.col("confidence") > least_confidence), "text")
    templates = _with_grams(_statements(docs.sparkSession), "template").groupBy("family").agg(F.collect_list("grams").alias("templates"))
    shared = F.transform("templates", lambda t: F.size(F.array_intersect("grams", t)) / F.least(F.size("grams"), F.size(t)))
    scored = scored.join(F.broadcast(templates), "family")
    return scored.withColumn("similarity", F.array_max(shared)).select(
        "doc_id", "paragraph", "text", "family", "confidence", "similarity", (F.col("similarity") >= least_similarity).alias("confirmed")
    )
