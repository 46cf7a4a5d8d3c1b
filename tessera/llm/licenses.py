"""Licence notices in documents, recognised by their word pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import scan_table

#: Licence and the wording of a notice or of the first paragraph of its text.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("all rights reserved", "All rights reserved."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
]


def _normal_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def _word_pairs(words: list[str]) -> list[str]:
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _telling_words(words: list[str], least: float) -> set[str]:
    """Long words of a template, of which every passage of at least ``least`` similarity holds one.

    Such a passage has ``least / (2 - least)`` of the template's pairs, so the words that touch more than the rest do.
    """
    pairs, telling = _word_pairs(words), set()
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if sum(not telling.isdisjoint(pair.split()) for pair in pairs) > len(pairs) * (1 - least / (2 - least)):
            break
        telling.add(word)
    return telling


def _template_pairs(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """One row per template and word pair: ``pair, template, license, n_pairs, reach``, the last being its words less two."""
    rows = []
    for number, (name, text) in enumerate(templates):
        words = _normal_words(text)
        pairs = _word_pairs(words)
        rows.append(F.struct(F.lit(number).alias("template"), F.lit(name).alias("license"), F.lit(len(pairs)).alias("n_pairs"),
                             F.lit(len(words) - 2).alias("reach"), F.array(*map(F.lit, pairs)).alias("pairs")))
    return spark.range(1).select(F.inline(F.array(*rows))).select("*", F.explode("pairs").alias("pair")).drop("pairs")


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.75,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every passage that reads like a licence notice, across line breaks and inside longer lines.

    Texts and templates compare by pairs of neighbouring words, in lower case without punctuation. A passage begins
    and ends with a pair of the template and is no longer than the template; its Dice coefficient counts a repeated
    pair once if the template has it. Returns ``doc_id, first_word`` (from 0), ``n_words, license`` and ``dice``. Of passages that
    overlap, the one with most pairs in common stays; on a tie that of higher ``dice``, then the last licence by name.
    A null or empty text has no notice. Rows with one id count as one text each only if ids are unique. A very long
    text is one array of words in its task, and only its matching pairs move. ``templates`` become part of the
    plan and need two words each, so they should be some dozens, not thousands.
    """
    telling = sorted(set().union(*(_telling_words(_normal_words(text), least) for _, text in templates)))
    words = docs.select(docs[id_col].alias("doc_id"), F.split(F.lower(F.regexp_replace(
        docs[text_col], r"^[^\p{L}\p{N}]+", "")), r"[^\p{L}\p{N}]+").alias("words"))
    # Outer, as Spark would otherwise split every text once more to see whether it has pairs.
    pairs = words.select("doc_id", F.posexplode_outer(F.when(
        F.arrays_overlap("words", F.array(*map(F.lit, telling))),
        F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b)))).alias("at", "pair"))
    hits = pairs.join(F.broadcast(_template_pairs(docs.sparkSession, templates)), "pair")

    # Places are scaled so that every template is equally long, and one frame serves them all.
    unit = 1_000_000
    along = Window.partitionBy("doc_id", "template").orderBy("place")
    ahead, around = along.rangeBetween(0, unit), along.rangeBetween(-unit // 2, unit // 2)
    common = F.size(F.collect_set("pair").over(ahead))
    passages = hits.withColumn("place", F.floor(F.col("at").cast("long") * unit / F.greatest("reach", F.lit(1)))).select(
        "doc_id", "template", "license", "n_pairs", "place", "at", common.alias("common"),
        F.max("at").over(ahead).alias("last"), F.count("pair").over(ahead).alias("n_hits"))
    own_pairs = F.col("last") - F.col("at") + 1 - F.col("n_hits") + F.col("common")
    scored = passages.withColumn("dice", 2 * F.col("common") / (own_pairs + F.col("n_pairs"))).where(F.col("dice") >= least)
    rank = F.struct("dice", -F.col("at"))
    best = scored.withColumn("best", F.max(rank).over(around)).where(F.col("best") == rank)

    by_place = Window.partitionBy("doc_id").orderBy("at", "last", "template")
    before = F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    apart = best.withColumn("new", F.coalesce((F.col("at") > before).cast("int"), F.lit(1)))
    return apart.withColumn("passage", F.sum("new").over(by_place)).groupBy("doc_id", "passage").agg(
        F.max(F.struct("common", "dice", "license", "at", "last")).alias("top")).select(
        "doc_id", F.col("top.at").alias("first_word"), (F.col("top.last") - F.col("top.at") + 2).alias("n_words"),
        "top.license", "top.dice")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the corpus, by document and place."""
    return find_licenses(scan_table(spark, data_dir, "documents"))
