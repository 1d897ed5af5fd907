"""License texts, notices and one-line statements inside documents.

Texts are cut into overlapping windows of words. Each window keeps the smallest hashes of
its shingles, a MinHash sketch whose every value is a band of one row; a window that shares
a band with a template retrieves it. The shingles that the window shares with the template
are then counted exactly.

Long notices take shingles of five words, of which a text may lack a fifth. Most documents
only name their license, as in "Licensed under CC BY-NC 4.0.". Such statements are templates
too. They differ from each other by single words, so their shingles have two words and must
all be there, in a row. Everything is a Spark SQL expression.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cirrus.llm.common import let

SHINGLE_WORDS = 5
STATEMENT_SHINGLE_WORDS = 2
MIN_CONTAINMENT = 0.8
#: Bands of a window's sketch. A window at least twice as long as its template shares each
#: band with probability 0.36 or more, so all 24 fail for fewer than 1 in 40,000 matches.
BANDS = 24

#: Public license notices by their SPDX identifiers.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]

#: What stands between two words.
GAP = r"[^\p{L}\p{N}]+"
#: Words that statements of one meaning have or lack; they are left out of texts and templates alike.
FILLERS = ["the", "a", "an", "of", "terms", "conditions", "version", "v"]
#: A text is under a license whose name follows these words.
UNDER = ["under", "under and", "under either", "subject to", "subject to and", "spdx license identifier"]
#: A further license may follow the one before: "under the MIT License or the Apache License".
FURTHER = ["or", "and"]


def _license_names() -> dict[str, list[str]]:
    """Names by SPDX identifier, in lower-case words without fillers; an identifier without a version stands for names without one."""
    names = {
        "MIT": ["mit license", "expat license"],
        "ISC": ["isc license"],
        "Unlicense": ["unlicense"],
        "BSD": ["bsd license", "bsd style license"],
        "BSD-2-Clause": ["bsd 2 clause", "2 clause bsd", "two clause bsd", "simplified bsd", "freebsd license"],
        "BSD-3-Clause": ["bsd 3 clause", "3 clause bsd", "three clause bsd", "new bsd", "modified bsd", "revised bsd"],
        "CC0-1.0": ["cc0", "creative commons zero", "creative commons cc0"],
    }
    for license, titles, versions in [
        ("Apache", ["apache license", "apache software license", "apache"], ["1.1", "2.0"]),
        ("MPL", ["mozilla public license", "mpl"], ["1.1", "2.0"]),
        ("EPL", ["eclipse public license", "epl"], ["1.0", "2.0"]),
        ("GPL", ["gnu general public license", "general public license", "gnu gpl", "gpl"], ["2.0", "3.0"]),
        ("LGPL", ["gnu lesser general public license", "lesser general public license", "gnu lgpl", "lgpl"], ["2.1", "3.0"]),
        ("AGPL", ["gnu affero general public license", "affero general public license", "gnu agpl", "agpl"], ["3.0"]),
    ]:
        names[license] = [t for t in titles if t != "apache"]
        for version in versions:
            numbers = {version.replace(".", " "), version.removesuffix(".0").replace(".", " ")}
            marks = [f"{mark}{n}" for mark, n in product([" ", " v", "v"], numbers)]
            named = [t + m for t, m in product(titles, marks)]
            if "GPL" not in license:
                names[f"{license}-{version}"] = named
                continue
            foundation = [f"{t} as published by the free software foundation" for t in titles]
            either = [f"{t} either {n}" for t, n in product([*titles, *foundation], numbers)]
            later = [n + end for n, end in product(named, [" or later", " or any later", " or at your option any later"])]
            names[f"{license}-{version}-only"] = named + [f"{t} {n}" for t, n in product(foundation, numbers)]
            names[f"{license}-{version}-or-later"] = either + later
    terms = {
        "BY": ["attribution"],
        "SA": ["sharealike", "share alike"],
        "NC": ["noncommercial", "non commercial"],
        "ND": ["noderivatives", "no derivatives", "noderivs", "no derivative works"],
    }
    for parts in ["BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"]:
        short = parts.lower().replace("-", " ")
        written = [" ".join(words) for words in product(*[terms[p] for p in parts.split("-")])]
        titles = [f"cc {short}", *[f"creative commons {t}" for t in [short, *written]]]
        names[f"CC-{parts}"] = titles
        for version in ["1.0", "2.0", "2.5", "3.0", "4.0"]:
            number = version.replace(".", " ")
            names[f"CC-{parts}-{version}"] = [t + m + number for t, m in product(titles, [" ", " license ", " international "])]
    return names


LICENSE_NAMES = _license_names()
#: Names that are words of their own elsewhere count only right after these.
BARE_NAMES = {"MIT": "mit", "ISC": "isc"}
BEFORE_BARE = ["licensed under", "released under", "spdx license identifier"]


def _words(text: Column) -> Column:
    """Words of a text, letters and digits in lower case; "licence" is spelt "license"."""
    plain = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("licence"), F.lit("license"))
    # Marks before the first word and after the last leave empty strings.
    return F.array_remove(F.split(plain, GAP), "")


def _shingles(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words, in order."""
    def hashed(words: Column) -> Column:
        last = F.size(words) - length
        hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)]))
        return F.when(last >= 0, hashes).otherwise(F.array().cast("array<long>"))

    return let(words, hashed)


def notice_shingles(text: Column) -> Column:
    """Shingles by which long notices are compared."""
    return _shingles(_words(text), SHINGLE_WORDS)


def statement_shingles(text: Column) -> Column:
    """Shingles by which one-line statements are compared; they pass over ``FILLERS``."""
    return _shingles(F.filter(_words(text), lambda w: ~w.isin(FILLERS)), STATEMENT_SHINGLE_WORDS)


def _sketch(shingles: Column, bands: int) -> Column:
    return F.slice(F.array_sort(F.array_distinct(shingles)), 1, bands)


def _windows(shingles: str, step: int) -> Column:
    """Windows of two steps that start at every step, as an array of ``(step, start, window)``."""
    last = F.floor((F.size(shingles) - 1) / step).cast("int")
    return F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.struct(F.lit(step).alias("step"), (i * step).alias("start"), F.slice(shingles, i * step + 1, F.lit(2 * step)).alias("window")),
    )


def notice_templates(spark: SparkSession, notices: list[tuple[str, str]] = NOTICES) -> list[dict]:
    """Templates from ``(license, text)`` pairs, and after them one for each license that a text may name.

    Each has a number, a license, the shingles and sketch of a notice, and one-line
    ``statements`` with those that count only as ``further`` ones. A text of fewer than
    ``SHINGLE_WORDS`` words is a statement; one of a single word matches nothing.
    """
    rows = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "template int, license string, text string")
    hashed = rows.select("template", "license", "text", F.array_distinct(notice_shingles(F.col("text"))).alias("shingles"))
    templates = []
    for row in hashed.withColumn("sketch", _sketch(F.col("shingles"), BANDS)).collect():
        template = row.asDict()
        text = template.pop("text")
        templates.append(template | {"statements": [] if row["shingles"] else [text], "further": [], "is_name": False})
    for i, (license, names) in enumerate(LICENSE_NAMES.items(), len(notices)):
        statements = [f"{under} {name}" for under, name in product(UNDER, names)]
        if license in BARE_NAMES:
            statements += [f"{before} {name}" for before, name in product(BEFORE_BARE, [BARE_NAMES[license], *names])]
        further = [f"{before} {name}" for before, name in product(FURTHER, names)]
        templates.append(
            {"template": i, "license": license, "shingles": [], "sketch": [], "statements": statements, "further": further, "is_name": True}
        )
    return templates


def _find_statements(documents: DataFrame, templates: list[dict]) -> DataFrame:
    """``(doc_id, license, template, containment)`` for the one-line statements that a whole text holds.

    Windows are twice as long as the longest statement and start at every multiple of its
    length, so each statement starts in the first half of one window and lies within it.
    Their sketches keep all shingles. As a statement must be held whole, the first band of
    its own sketch then retrieves it with certainty.

    Where statements overlap, the one that starts first counts, and of those the longest.
    A further license counts only right after another statement that does.
    """
    spark = documents.sparkSession
    texts = [(t["template"], t["license"], is_further, text) for t in templates for is_further in (False, True) for text in t["further" if is_further else "statements"]]
    statements = (
        spark.createDataFrame(texts, "template int, license string, is_further boolean, text string")
        .select("template", "license", "is_further", statement_shingles(F.col("text")).alias("shingles"))
        .where(F.size("shingles") > 0)
        .distinct()
        .select("*", F.array_min("shingles").alias("band"), F.size("shingles").alias("length"))
    )
    sizes = statements.agg(F.max("length"), F.collect_set("band")).first()
    step, banded = sizes[0] or 1, sorted(sizes[1])
    windows = (
        documents.select("doc_id", F.xxhash64("text").alias("text_key"), statement_shingles(F.col("text")).alias("held"))
        .where(F.exists("held", lambda x: x.isin(banded)))
        .select("doc_id", "text_key", F.inline(_windows("held", step)))
    )
    met = (
        windows.select("*", F.explode(_sketch(F.col("window"), 2 * step)).alias("band"))
        .where(F.col("band").isin(banded))
        .join(F.broadcast(statements), "band")
        .where(F.size(F.array_except("shingles", "window")) == 0)
    )
    places = F.filter(F.sequence(F.lit(1), F.lit(step)), lambda i: F.slice("window", i, F.col("length")) == F.col("shingles"))
    placed = met.select("*", F.explode(places).alias("place")).select(
        "doc_id",
        "text_key",
        F.struct(
            (F.col("start") + F.col("place")).alias("first"),
            (-F.col("length")).alias("shortness"),
            "is_further",
            F.struct("license", "template").alias("held"),
        ).alias("statement"),
    )
    # No statement follows an end at -1, so a further license cannot open a text.
    nothing = F.struct(F.lit(-1).alias("end"), F.array().cast("array<struct<license:string,template:int>>").alias("found"))

    def read_on(state: Column, statement: Column) -> Column:
        counts = (statement["first"] > state["end"]) & (~statement["is_further"] | (statement["first"] == state["end"] + 1))
        end = statement["first"] - statement["shortness"] + (STATEMENT_SHINGLE_WORDS - 2)
        found = F.array_union(state["found"], F.array(statement["held"]))
        return F.when(counts, F.struct(end.alias("end"), found.alias("found"))).otherwise(state)

    # A text's statements are at most as many as its words, and copies of a text are merged before they meet.
    read = placed.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("statement")).alias("statements"))
    found = F.aggregate("statements", nothing, read_on)["found"]
    return read.select("doc_id", F.inline(found)).withColumn("containment", F.lit(1.0))


def _find_notices(documents: DataFrame, templates: list[dict], min_containment: float) -> DataFrame:
    """``(doc_id, license, template, containment)`` for every template with shingles that a whole text holds.

    A template is held where one window of the text contains at least ``min_containment``
    of its distinct shingles; the greatest share counts. Windows are twice as long as the
    template and start at every multiple of its length, so each run of that length lies
    within one.

    Only a window that holds a band of a template can share one with it, so texts without
    any such shingle are passed over before windows are cut.
    """
    spark = documents.sparkSession
    banded = sorted({x for t in templates for x in t["sketch"]})
    texts = documents.select("doc_id", notice_shingles(F.col("text")).alias("held")).where(
        F.exists("held", lambda x: x.isin(banded))
    )
    known = spark.createDataFrame(
        [(t["template"], t["license"], t["shingles"], t["sketch"], len(t["shingles"])) for t in templates],
        "template int, license string, shingles array<long>, sketch array<long>, step int",
    )
    steps = sorted({len(t["shingles"]) for t in templates})
    windows = texts.select("doc_id", F.inline(F.flatten(F.array(*[_windows("held", step) for step in steps]))))
    bands = known.select("template", "step", F.explode("sketch").alias("band"))
    met = (
        windows.select("doc_id", "step", "window", F.explode(_sketch(F.col("window"), BANDS)).alias("band"))
        .where(F.col("band").isin(banded))
        .join(F.broadcast(bands), ["step", "band"])
    )
    share = F.size(F.array_intersect("window", "shingles")) / F.col("step")
    return (
        met.join(F.broadcast(known.drop("step", "sketch")), "template")
        .select("doc_id", "license", "template", share.alias("containment"))
        .where(F.col("containment") >= min_containment)
    )


def find_licenses(documents: DataFrame, templates: list[dict], min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``(doc_id, license, template, containment)`` for every license notice or statement in a whole text.

    A notice is held where a text has at least ``min_containment`` of its shingles; a
    statement only as a whole. The name of a license is not reported beside a notice of the
    same license, which mostly holds it. Documents without a match, null texts among them,
    give no row. Rows that repeat an id count as one document.
    """
    notices = [t for t in templates if t["shingles"]]
    short = [t for t in templates if t["statements"]]
    parts = [_find_notices(documents, notices, min_containment)] if notices else []
    parts += [_find_statements(documents, short)] if short else []
    if not parts:
        return documents.sparkSession.createDataFrame([], "doc_id long, license string, template int, containment double")
    held = reduce(DataFrame.unionByName, parts).groupBy("doc_id", "license", "template").agg(F.max("containment").alias("containment"))
    named = F.col("template").isin([t["template"] for t in short if t["is_name"]])
    has_notice = F.max(~named).over(Window.partitionBy("doc_id", "license"))
    return held.withColumn("has_notice", has_notice).where(~named | ~F.col("has_notice")).drop("has_notice")
