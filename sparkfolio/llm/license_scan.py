"""Licence notices in texts, found by how alike their word pairs are to known wordings.

Texts are compared with templates by the Dice coefficient of their sets of neighbouring
words: twice what they share over what they have.  A match must share two thirds of a
template's word pairs, so it holds one of any larger third.  Where a text has one of
these telling pairs, the stretch around it is compared with the template, wherever
sentences, lines and comment signs begin or end.  Stretches whose number of word pairs
cannot reach the threshold are dropped before that.

Wordings of different licences can differ by a single word.  A match must therefore
also have the template's word pairs with a number or with the name of a licence.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Least Dice coefficient of a match.
THRESHOLD = 0.8
#: Lengths of the compared stretches, as shares of the template's: words may have been left out or added.
LENGTHS = (0.8, 1.0, 1.25)
#: Word pairs that tell licences and their versions apart.
NAMING = re.compile(r"\d|^(mit|apache|gnu|lesser|affero|mozilla|attribution|identifier) |^distribution this$")

#: Common wordings of licence notices, by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                 "(at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
                 "(at your option) any later version."),
    ("BSD-2-Clause", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                     "following disclaimer in the documentation and/or other materials provided with the distribution. THIS "
                     "SOFTWARE IS PROVIDED BY"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
)

#: Lines that name a licence by its identifier, as source files have them.
IDENTIFIER_LINES = tuple((name, f"SPDX-License-Identifier: {name}") for name in dict(NOTICES))


def word_pairs(text: str) -> list[str]:
    """The neighbouring words of a template in their order, in lower case and without punctuation."""
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def telling_pairs(template: list[str], threshold: float = THRESHOLD) -> list[str]:
    """So many of the template's longest word pairs that every match has one of them."""
    pairs = sorted(set(template), key=lambda pair: (-len(pair), pair))
    least_shared = threshold * len(pairs) / (2 - threshold)
    return pairs[: int(len(pairs) - least_shared) + 1]


def find_licenses(docs: DataFrame, notices=NOTICES + IDENTIFIER_LINES, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, license, dice and notices for every licence named in ``docs`` (doc_id, text).

    ``dice`` is that of the closest wording and ``notices`` counts the places that
    match, those that overlap as one.  Documents without a notice, with NULL or empty
    text among them, have no row; rows that repeat a doc_id are counted together.
    """
    templates = [(name, word_pairs(text)) for name, text in notices]
    reach = max(int(len(template) * max(LENGTHS)) for _, template in templates) + 1
    known = docs.sparkSession.createDataFrame(
        [(pair, name, template.index(pair), round(len(template) * share), sorted(set(template)), sorted({p for p in template if NAMING.search(p)}))
         for name, template in templates for pair in telling_pairs(template, threshold) for share in LENGTHS],
        "pair string, license string, ahead int, length int, template array<string>, naming array<string>")
    telling = sorted({pair for _, template in templates for pair in telling_pairs(template, threshold)})

    words = F.filter(F.split(F.lower(F.coalesce(docs["text"].cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.zip_with(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1), lambda a, b: F.concat_ws(" ", a, b))
    texts = (docs.select(docs["doc_id"].alias("doc_id"), words.alias("words")).where(F.size("words") >= 2)
             .select("doc_id", pairs.alias("pairs")).where(F.arrays_overlap("pairs", F.array(*map(F.lit, telling)))))
    spots = F.filter(F.transform("pairs", lambda pair, i: F.struct(pair.alias("pair"), i.alias("place"))), lambda spot: spot["pair"].isin(telling))
    first = lambda spot: F.greatest(spot["place"] - reach, F.lit(0))
    near = F.transform(spots, lambda spot: F.struct(
        spot["pair"].alias("pair"), spot["place"].alias("place"), first(spot).alias("first"),
        F.slice("pairs", first(spot) + 1, 2 * reach).alias("near")))

    start = F.col("place") - F.col("ahead")
    inside = F.greatest(start, F.lit(0))  # a text may begin within the template's length
    stretch = F.array_distinct(F.slice("near", inside - F.col("first") + 1, F.col("length") - (inside - start)))
    smaller, larger = (pick(F.size("stretch"), F.size("template")) for pick in (F.least, F.greatest))
    dice = 2 * F.size(F.array_intersect("stretch", "template")) / (smaller + larger)
    found = (texts.select("doc_id", F.inline(near)).join(F.broadcast(known), "pair").where(F.col("length") > inside - start)
             .select("doc_id", "license", inside.alias("start"), (start + F.col("length")).alias("end"), stretch.alias("stretch"), "template", "naming")
             .where(2 * smaller >= threshold * (smaller + larger))
             .where(F.size(F.array_except("naming", "stretch")) == 0)
             .select("doc_id", "license", "start", "end", dice.alias("dice")).where(F.col("dice") >= threshold))
    earlier = Window.partitionBy("doc_id", "license").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("start") >= F.max("end").over(earlier), F.lit(True))
    return (found.withColumn("apart", apart).groupBy("doc_id", "license")
            .agg(F.max("dice").alias("dice"), F.count_if("apart").alias("notices")))


def find_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences named in each document."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
