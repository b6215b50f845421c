"""Which licence each file of a tree is under.

Passages of every file are compared with licence notices by the cosine of their
TF-IDF vectors.  A file without a notice inherits the licence file of its nearest
ancestor directory.

Words weigh by how few licences use them, so that "Lesser" or "Affero" tells
notices apart that are otherwise alike, and a file's licence doesn't depend on
what other files there are.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import whole_text

#: What licences are called in notices, by SPDX id.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
#: How notices name a licence.
FORMS = [
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This project is licensed under the {}. See LICENSE for details.",
]

_GNU = (
    "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
    "Foundation, either version {} of the License, or (at your option) any later version."
)
#: Wording that licences prescribe for file headers, the titles of their texts, and passages of those texts.
WORDING = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at",
    ],
    "GPL-2.0": ["GNU GENERAL PUBLIC LICENSE Version 2, June 1991", _GNU.format("program", "General Public License", "2")],
    "GPL-3.0": ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", _GNU.format("program", "General Public License", "3")],
    "LGPL-2.1": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", _GNU.format("library", "Lesser General Public License", "2.1")],
    "LGPL-3.0": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", _GNU.format("library", "Lesser General Public License", "3")],
    "AGPL-3.0": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", _GNU.format("program", "Affero General Public License", "3")],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:",
    ],
    # The clause that the shorter licence lacks; the rest of the two is the same.
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
}
TEMPLATES = {
    licence: [form.format(name) for name in names for form in FORMS] + [f"SPDX-License-Identifier: {licence}"] + WORDING.get(licence, [])
    for licence, names in NAMES.items()
}
#: Least cosine of a notice.
ALIKE = 0.75
#: Weight of a template term that every licence uses; rarer ones weigh up to three more.
COMMON_TERM = 2.5
#: Weight of a word that no template has.
OTHER_WORD = 3.0
LICENCE_FILE = r"(?i)^(?:licen[cs]e|copying|unlicense)(?:[.-][^/]*)?$"


def _terms(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def _words(text: Column) -> Column:
    return F.split(F.lower(text), "[^a-z0-9]+")


def _term_weights() -> dict[str, float]:
    """Inverse document frequency of each template term, with licences as the documents."""
    licences = [{t for text in texts for t in _terms(text)} for texts in TEMPLATES.values()]
    users = Counter(t for terms in licences for t in terms)
    return {t: math.log((1 + len(licences)) / (1 + n)) + COMMON_TERM for t, n in sorted(users.items())}


def _notice_scores(files: DataFrame) -> DataFrame:
    """(path, licence, score) of the notice that each file with one is most like.

    A term counts once in a passage, however often it comes.  So a passage's length
    follows from its template terms and the number of its other words, and those
    too long or too foreign for any template are left out before terms are joined.
    """
    templates = [(name, set(_terms(text))) for name, texts in TEMPLATES.items() for text in texts]
    idf = _term_weights()
    lengths = [math.hypot(*(idf[t] for t in terms)) for _, terms in templates]
    weights = [(t, place, idf[t] ** 2 / lengths[place]) for place, (_, terms) in enumerate(templates) for t in sorted(terms)]
    template_terms = F.broadcast(files.sparkSession.createDataFrame(weights, "term string, template int, weight double"))
    squares = F.create_map(*[F.lit(x) for t, w in idf.items() for x in (t, w * w)])

    # Lines hold short notices; what stands between lines without words holds wrapped ones.
    passages = F.array_distinct(F.concat(F.split("_text", "\n"), F.split("_text", r"\n[^A-Za-z0-9\n]*\n")))
    known = F.filter("_words", lambda w: w.isin(*idf))
    others = (F.size("_words") - F.size(known)) * OTHER_WORD**2
    alike = (
        files.select("path", F.posexplode(F.transform(passages, lambda p: F.array_distinct(F.filter(_words(p), lambda w: w != "")))).alias("passage", "_words"))
        # Unlike a projection, inline works its columns out once, before the filters.
        .select("path", "passage", F.inline(F.array(F.struct(known.alias("_known"), others.alias("_others")))))
        .where(F.size("_known") * max(idf.values()) ** 2 * (1 - ALIKE**2) >= F.col("_others") * ALIKE**2)
        .withColumn("_own", F.aggregate("_known", F.lit(0.0), lambda sum_, t: sum_ + F.element_at(squares, t)))
        .where((F.col("_own") * (1 - ALIKE**2) >= F.col("_others") * ALIKE**2) & (F.col("_own") + F.col("_others") <= (max(lengths) / ALIKE) ** 2))
        .select("path", "passage", F.sqrt(F.col("_own") + F.col("_others")).alias("_norm"), F.explode("_known").alias("term"))
    )
    names = F.array(*[F.lit(name) for name, _ in templates])
    return (
        alike.join(template_terms, "term")
        .groupBy("path", "passage", "_norm", "template")
        .agg(F.sum("weight").alias("_dot"))
        .withColumn("score", F.col("_dot") / F.col("_norm"))
        .where(F.col("score") >= ALIKE)
        .withColumn("licence", F.element_at(names, F.col("template") + 1))
        .groupBy("path")
        .agg(
            F.max(F.struct("score", "licence")).alias("_most"),
            F.max(F.when(F.col("licence") == "BSD-3-Clause", F.struct("score", "licence"))).alias("_longer"),
        )
        .withColumn("_best", F.when(F.col("_most.licence") == "BSD-2-Clause", F.coalesce("_longer", "_most")).otherwise(F.col("_most")))
        .select("path", "_best.licence", "_best.score")
    )


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def file_licences(files: DataFrame, path_column: str = "path", text_column: str = "text") -> DataFrame:
    """For each file: its path, ``licence``, ``score``, ``origin`` and ``licence_path``.

    ``origin`` is 'own' for a file with a notice, 'inherited' for one under a
    directory whose licence file has one (the nearest counts), else NULL, as are
    then the other columns.  Of several notices or licence files in a place, the
    most alike counts, then the greater licence name and path.  NULL and empty
    texts have no notice; NULL paths get NULLs; rows that repeat a path give a
    row each, and share what their texts show.
    """
    files = files.select(F.col(path_column).alias("path"), whole_text(text_column).alias("_text"))
    own = _notice_scores(files.where(F.col("path").isNotNull())).checkpoint()
    given = (
        own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE))
        .groupBy(_directory(F.col("path")).alias("_above"))
        .agg(F.max(F.struct("score", "licence", "path")).alias("_given"))
    )
    parts = F.split("_directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (
        files.select(_directory(F.col("path")).alias("_directory"))
        .distinct()
        .select("_directory", F.explode(F.array_distinct(above)).alias("_above"))
        .join(given, "_above")
        .groupBy("_directory")
        .agg(F.max_by("_given", F.length("_above")).alias("_given"))
    )
    return (
        files.select("path", _directory(F.col("path")).alias("_directory"))
        .join(own, "path", "left")
        .join(inherited, "_directory", "left")
        .select(
            F.col("path").alias(path_column),
            F.coalesce("licence", "_given.licence").alias("licence"),
            F.coalesce("score", "_given.score").alias("score"),
            F.when(F.col("licence").isNotNull(), "own").when(F.col("_given").isNotNull(), "inherited").alias("origin"),
            F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("_given.path")).alias("licence_path"),
        )
    )
