"""Which licence each file is under: from its own notice, or from the nearest licence file above it.

An SPDX line says it outright. Otherwise sentences that speak of a licence are
compared with notice templates, and whole licence files and licences quoted in
full with licence texts, by the cosine of sparse TF-IDF vectors. A word's weight
comes from the number of documents that have it; words that no template has weigh
like the rarest. Files without a notice inherit from the licence file of their
nearest directory that has one; if that isn't recognised, they have no licence.

Everything here is built from DataFrame expressions and joins.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notices by SPDX identifier, as files and licence texts word them.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software under the MIT License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("Apache-2.0", 'The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "This project is licensed under the terms of the MIT license"),
    *(
        (f"{short}-{version}", f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation; either version {version.removesuffix('.0')} of the License, or (at your option) any later version.")
        for short, version, work, name in (
            ("GPL", "2.0", "program", "General Public License"),
            ("GPL", "3.0", "program", "General Public License"),
            ("LGPL", "2.1", "library", "Lesser General Public License"),
            ("LGPL", "3.0", "library", "Lesser General Public License"),
            ("AGPL", "3.0", "program", "Affero General Public License"),
        )
    ),
)
#: Full licence texts, each named by its SPDX identifier; what follows an underscore tells versions apart.
TEXTS = Path(__file__).with_name("licence_texts")
LEAST_COSINE = 0.7
#: The same for full texts, which have many common words in common.
LEAST_TEXT_COSINE = 0.93
NOTICE = r"(?i)licen[sc]|permission is hereby granted|permission to use, copy|redistribution and use in"
SPDX = r"SPDX-License-Identifier:[ \t]*([\w.+():-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+():-]+)*)"
#: Short licences that files quote in full, from their first words to their last.
QUOTED = (
    r"(?is)permission is hereby granted, free.{0,3000}?dealings\W+in\W+the\W+software"
    r"|permission to use, copy.{0,2000}?performance\W+of\W+this\W+software"
    r"|redistribution and use in.{0,4000}?of\W+such\W+damage"
)
#: Files named for a licence, but not program code or data about licences.
LICENCE_FILE = r"(?i)(^|/)(licen[sc]es?|copying)(?![a-z])(?![^/]*\.(py|js|ts|[jt]sx|java|kt|scala|c|h|cc|cpp|hpp|cs|go|rs|rb|php|pl|sh|sql|css|json|ya?ml|toml|xml|csv)$)[^/]*$"


def terms(text: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}]+|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def template_terms(docs: DataFrame) -> DataFrame:
    """(template, licence, full, term, tf) of every template; ``full`` tells licence texts from notices. Some thousand rows."""
    texts = [(path.stem.split("_")[0], path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    # The Affero licence words its terms like the GPL, under its own name.
    texts += [("AGPL-3.0", text.replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")) for name, text in texts if name == "GPL-3.0"]
    rows = [(k, licence, k >= len(TEMPLATES), words) for k, (licence, words) in enumerate([*TEMPLATES, *texts])]
    made = docs.sparkSession.createDataFrame(rows, "template int, licence string, full boolean, words string")
    return made.select("template", "licence", "full", F.explode(terms(F.col("words"))).alias("term")).groupBy("template", "licence", "full", "term").agg(F.count("*").alias("tf"))


def passages(text: Column, whole: Column) -> Column:
    """What to compare of a text: lines, sentences (also wrapped ones), the first licence quoted in full and, if ``whole``, all of it."""
    lines = F.split(text, r"\n|(?<=[.!?])\s+")
    # A paragraph ends with a line that has no words; comment marks don't count as such.
    wrapped = F.flatten(F.transform(F.split(text, r"\n[\s#*/;%-]*\n"), lambda p: F.split(p, r"(?<=[.!?])\s+")))
    sentences = F.filter(F.array_distinct(F.concat(lines, wrapped)), lambda s: s.rlike(NOTICE))
    # The first licence quoted is the file's own; later ones are of parts bundled with it.
    full = F.concat(F.array(F.regexp_extract(text, QUOTED, 0)), F.when(whole, F.array(text)).otherwise(F.array().cast("array<string>")))
    as_passage = lambda full: lambda words: F.struct(F.lit(full).alias("full"), words.alias("words"))
    return F.concat(F.transform(sentences, as_passage(False)), F.transform(F.array_distinct(full), as_passage(True)))


def own_licences(docs: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """(doc_id, licence, cosine) for documents of (doc_id, text, whole) with a notice of their own.

    ``whole`` marks licence files. An SPDX line counts first, with a cosine of 1, then the best
    match of full texts, then that of sentences; of equal ones the first template. A null text has no notice.
    """
    templates = template_terms(docs).checkpoint()
    wanted = F.split(F.lit(" ".join(r.term for r in templates.select("term").distinct().collect())), " ")
    held = docs.select(F.explode(F.array_intersect(terms(F.coalesce("text", F.lit(""))), wanted)).alias("term"))
    having = held.groupBy("term").agg(F.count("*").alias("df"))
    total = docs.agg(F.count("*").alias("total"))  # a single row
    weights = templates.select("term").distinct().join(having, "term", "left").crossJoin(total)
    rarest = F.log1p(F.col("total").cast("double")) + 1
    weights = weights.select("term", (F.log((1 + F.col("total")) / (1 + F.coalesce("df", F.lit(0)))) + 1).alias("idf")).checkpoint()

    weighted = templates.join(weights, "term").withColumn("w", F.col("tf") * F.col("idf"))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("template_norm"))
    weighted = weighted.join(norms, "template").select("term", "full", "template", "licence", (F.col("w") / F.col("template_norm")).alias("share"))

    speaks = docs.where(F.col("text").rlike(NOTICE))
    compared = speaks.select("doc_id", F.explode(passages(F.col("text"), F.col("whole"))).alias("passage"))
    keyed = compared.select("doc_id", "passage.full", F.xxhash64("passage.words").alias("passage"), F.explode(terms(F.col("passage.words"))).alias("term"))
    found = keyed.groupBy("doc_id", "full", "passage", "term").agg(F.count("*").alias("tf"))
    found = found.join(weights, "term", "left").crossJoin(total).withColumn("w", F.col("tf") * F.coalesce("idf", rarest)).checkpoint()
    sizes = found.groupBy("doc_id", "full", "passage").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    dots = found.join(weighted, ["term", "full"]).groupBy("doc_id", "full", "passage", "template", "licence").agg(F.sum(F.col("w") * F.col("share")).alias("dot"))
    scored = dots.join(sizes, ["doc_id", "full", "passage"]).withColumn("cosine", F.round(F.col("dot") / F.col("norm"), 9))
    matched = scored.where(F.col("cosine") >= F.when(F.col("full"), LEAST_TEXT_COSINE).otherwise(least))
    stated = speaks.select("doc_id", F.regexp_extract("text", SPDX, 1).alias("licence")).where("licence <> ''")
    ranked = matched.select("doc_id", F.struct(F.col("full").cast("int").alias("rank"), "cosine", (-F.col("template")).alias("order"), "licence").alias("match"))
    ranked = ranked.unionByName(stated.select("doc_id", F.struct(F.lit(2).alias("rank"), F.lit(1.0).alias("cosine"), F.lit(0).alias("order"), "licence").alias("match")))
    return ranked.groupBy("doc_id").agg(F.max("match").alias("best")).select("doc_id", "best.licence", "best.cosine")


def scan_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, path, licence, cosine, origin) for every row of (doc_id, path, text).

    ``origin`` is ``notice`` for a document's own, ``directory`` for one inherited from
    the nearest licence file, else null with a null licence. Ids should be unique; rows with a
    null id have no notice of their own, those with a null path inherit nothing.
    """
    named = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False))
    own = own_licences(docs.where("doc_id is not null").select("doc_id", "text", named.alias("whole"))).checkpoint()
    placed = docs.select("doc_id", "path").join(own, "doc_id", "left")
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    # A folder whose licence files aren't recognised grants null, which hides the folders above it.
    granted = placed.where(named).groupBy(folder.alias("folder")).agg(F.min_by("licence", F.struct(F.col("licence").isNull(), "path")).alias("granted"))
    # Every directory above a file: its path cut after each of its parts, and the root.
    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    asked = placed.where("licence is null and path is not null").select(F.explode(above).alias("folder"), "path").distinct()
    inherited = asked.join(granted, "folder").groupBy("path").agg(F.max_by("granted", F.length("folder")).alias("granted"))
    out = placed.join(inherited, "path", "left")
    origin = F.when(F.col("licence").isNotNull(), "notice").when(F.col("granted").isNotNull(), "directory")
    return out.select("doc_id", "path", F.coalesce("licence", "granted").alias("licence"), "cosine", origin.alias("origin"))
