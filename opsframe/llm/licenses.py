"""Find licence notices in texts by their likeness to templates.

Texts and templates are lower-case words; line breaks, comment signs and punctuation do not count. A notice is the run of
words that is most like a template by the Dice coefficient of their sets of neighbouring word pairs: twice the shared
pairs over all pairs of both. It may share its line, paragraph or comment block with other words.

Every run that is like enough shares so many pairs with a template that one of the template's telling pairs is among them.
So each word pair of a text is looked up among the telling pairs of all templates, and only the surroundings of those
found are compared. Where notices overlap, the one with most in common with its template stays.

Everything runs on built-in functions. Only found notices are shuffled, by the row they stand in. Null and empty texts hold
no notice. Repeated rows are scanned alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Word pairs that tell the members of a licence family apart. A notice must have the same ones as its template.
FAMILY = (
    "gnu affero", "gnu lesser", "gnu library", "by nc", "by nd", "by sa", "nc nd", "nc sa", "attribution noncommercial", "attribution non",
    "attribution noderivatives", "attribution no", "attribution sharealike", "attribution share", "noncommercial noderivatives", "noncommercial sharealike",
)
# The first number of a version, which a notice must have too.
_VERSION = re.compile(r"\b(?:version|v|license|gpl|by|sa|nc|nd|attribution|noncommercial|noderivatives|sharealike) (\d+)\b")
# Shorter paragraphs are headings, which say nothing of their own. Texts of up to so many words are also compared as a whole.
_LEAST_WORDS, _SHORT_TEXT = 8, 300


def _notices() -> Iterator[tuple[str, str]]:
    """Licence identifiers with the wordings by which works refer to a licence."""
    yield "MIT", "Released under the MIT License."
    yield "MIT", "This software is licensed under the MIT License."
    yield "Apache-2.0", "Licensed under the Apache License, Version 2.0."
    yield "Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    yield "BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    yield "BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    yield "MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    yield "MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."
    for short, family, version in (
        ("GPL", "", "3"), ("GPL", "", "2"), ("GPL", "", "1"), ("LGPL", "Lesser ", "3"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Library ", "2"), ("AGPL", "Affero ", "3"),
    ):
        name, terms = f"{short}-{version if '.' in version else version + '.0'}", f"GNU {family}General Public License"
        yield name, f"This work is licensed under the {terms}, version {version}."
        yield name, f"This program is free software: you can redistribute it and/or modify it under the terms of the {terms} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
        yield name, f"This program is free software; you can redistribute it and/or modify it under the terms of the {terms} version {version} as published by the Free Software Foundation."
    for kind in ("", "-SA", "-NC", "-ND", "-NC-SA", "-NC-ND"):
        long = kind.replace("SA", "ShareAlike").replace("NC", "NonCommercial").replace("ND", "NoDerivatives")
        for version, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic")):
            yield f"CC-BY{kind}-{version}", f"This work is licensed under a Creative Commons Attribution{long} {version} {scope} License."
            yield f"CC-BY{kind}-{version}", f"Licensed under CC BY{kind} {version}."


def _texts() -> Iterator[tuple[str, str]]:
    """Licence identifiers with all paragraphs of the licences, and with the whole of short ones."""
    for file in sorted((files("opsframe.llm") / "license_texts").iterdir(), key=lambda file: file.name):
        text, name = file.read_text(encoding="utf-8"), file.name.removesuffix(".txt")
        if len(words_of(text)) <= _SHORT_TEXT:
            yield name, text
        yield from ((name, part) for part in re.split(r"\n\s*\n", text) if len(words_of(part)) >= _LEAST_WORDS)


def words_of(text: str) -> list[str]:
    """The words that ``normalised`` leaves of a template."""
    return re.findall(r"[^\W_]+", text.lower())


TEMPLATES = (*_notices(), *_texts())

_INDEX = pa.schema({
    "license": pa.string(), "also": pa.list_(pa.string()), "family": pa.list_(pa.string()), "versions": pa.list_(pa.string()), "rank": pa.int32(), "pairs": pa.list_(pa.string()), "slack": pa.int32(), "first": pa.string(), "second": pa.string(),
    "offset": pa.int32(), "before": pa.string(),
})


def normalised(text: Column) -> Column:
    """Lower-case words of letters and digits, with single spaces between."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def word_pairs(words: Column) -> Column:
    """The pairs of neighbouring words, in order."""
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.concat(a, F.lit(" "), b))


def telling_pairs(pairs: list[str], least: float) -> set[str]:
    """Pairs of which every set that is ``least`` like ``pairs`` holds one: all but fewer than such a set must share.

    Long words are rarer than short ones, so the pairs whose shorter word is longest are taken.
    """
    distinct = sorted(set(pairs), key=lambda pair: (-min(map(len, pair.split(" "))), -len(pair), pair))
    need = ceil(least / (2 - least) * len(distinct) - 1e-9)
    return set(distinct[: len(distinct) - need + 1])


def _index(spark: SparkSession, templates: tuple[tuple[str, str], ...], least: float) -> DataFrame:
    """One row per telling pair of each template, with its ``offset`` and the word before it if that begins a telling pair too."""
    rows, named = [], {}
    for name, wording in templates:
        names = named.setdefault(tuple(words_of(wording)), [])
        if name not in names:
            names.append(name)
    for rank, (words, (name, *also)) in enumerate(named.items()):
        pairs = [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
        telling = telling_pairs(pairs, least) if pairs else ()
        marks = {"family": [p for p in FAMILY if p in pairs], "versions": sorted(set(_VERSION.findall(" ".join(words))))}
        shared = marks | {"license": name, "also": also, "rank": rank, "pairs": pairs, "slack": ceil(2 * (1 - least) / least * len(pairs))}
        for at, pair in enumerate(pairs):
            if pair in telling:
                before = words[at - 1] if at and pairs[at - 1] in telling else None
                rows.append(shared | {"first": words[at], "second": words[at + 1], "offset": at, "before": before})
    return spark.createDataFrame(pa.Table.from_pylist(rows, _INDEX))


def _once(value: Column) -> Column:
    """Generated columns are computed once; a plain expression would be worked out anew wherever it is used."""
    return F.explode(F.array(value))


def _best_run(shared: Column, least: float) -> Column:
    """``start`` and ``end`` of the run of pairs with the largest sum, where shared pairs count 2 - least and others -least.

    A run reaches the coefficient ``least`` exactly if its sum reaches ``least`` times the number of the template's pairs.
    """

    def step(state: Column, hit: Column) -> Column:
        fresh = state["sum"] <= 0
        total = F.when(fresh, 0.0).otherwise(state["sum"]) + F.when(hit, 2 - least).otherwise(-least)
        start = F.when(fresh, state["at"]).otherwise(state["from"])
        better = total > state["best"]
        return F.struct(
            total.alias("sum"), (state["at"] + 1).alias("at"), start.alias("from"), F.greatest(total, state["best"]).alias("best"),
            F.when(better, start).otherwise(state["start"]).alias("start"), F.when(better, state["at"] + 1).otherwise(state["end"]).alias("end"),
        )

    zero = {"sum": 0.0, "at": 0, "from": 0, "best": 0.0, "start": 0, "end": 0}
    return F.aggregate(shared, F.struct(*(F.lit(v).alias(k) for k, v in zero.items())), step)


def _part_of(word: Column, text: Column, breaks: str) -> Column:
    """The number of the part of ``text`` between ``breaks`` in which the given word stands."""
    counts = F.transform(F.split(text, breaks), lambda part: F.size(F.array_remove(F.split(normalised(part), " "), "")))
    ended = F.aggregate(
        counts, F.struct(F.lit(0).alias("words"), F.lit(0).alias("parts")),
        lambda s, n: F.struct((s["words"] + n).alias("words"), (s["parts"] + (s["words"] + n <= word).cast("int")).alias("parts")),
    )
    return ended["parts"]


def _apart(found: Column) -> Column:
    """The notices, best first, without those that share more than half of the shorter one's words with a better one."""

    def same(a: Column, b: Column) -> Column:
        shared = F.least(a["end"], b["end"]) - F.greatest(a["start"], b["start"])
        return 2 * shared > F.least(a["end"] - a["start"], b["end"] - b["start"])

    return F.aggregate(found, F.slice(found, 1, 0), lambda kept, new: F.when(F.exists(kept, lambda old: same(old, new)), kept).otherwise(F.concat(kept, F.array(new))))


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8, text: str = "text") -> DataFrame:
    """One row per licence notice: the other columns of ``docs``, ``unit``, ``position``, ``license``, ``also`` (other
    licences that have this very wording), ``dice`` and ``notice`` (the words found).

    ``unit`` is ``line`` for a notice within one line and else ``paragraph``; ``position`` is the number of the line or
    paragraph in which the notice begins, from 0. ``least`` is the smallest coefficient that counts. Between equally good
    templates the first one wins.
    """
    names = [c for c in docs.columns if c not in (text, "unit", "position", "license", "also", "dice", "notice")]
    own = F.struct(*names) if names else F.lit(None)
    rows = docs.select(own.alias("own"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    words = rows.select("*", _once(F.split(normalised(F.col("text")), " ")).alias("words"))
    pairs = words.select("*", F.posexplode("words").alias("at", "word")).withColumn("key", F.xxhash64("word", F.get("words", F.col("at") + 1)))
    index = _index(docs.sparkSession, templates, least).withColumn("key", F.xxhash64("first", "second")).drop("first", "second")
    # Of telling pairs in a row, the first one is enough.
    hits = pairs.join(F.broadcast(index), "key").filter(~F.coalesce((F.col("at") > 0) & (F.get("words", F.greatest(F.col("at") - 1, F.lit(0))) == F.col("before")), F.lit(False)))

    # The notice lies around the place where the whole template would stand, give or take the pairs that may differ.
    begin = F.col("at") - F.col("offset")
    low = F.greatest(begin - F.col("slack"), F.lit(0))
    around = hits.withColumn("low", low).select("*", _once(F.slice("words", low + 1, begin + F.size("pairs") + 1 + F.col("slack") - low)).alias("around"))

    def shared(pair: Column, i: Column) -> Column:
        # only near its place in the template, so that a neighbouring copy of the notice is not taken for a part of this one
        place = F.col("low") + i - begin
        first = F.greatest(place - F.col("slack"), F.lit(0))
        return F.array_contains(F.slice("pairs", first + 1, F.greatest(place + F.col("slack") + 1 - first, F.lit(0))), pair)

    runs = around.select("*", _once(_best_run(F.transform(word_pairs(F.col("around")), shared), least)).alias("run")).filter("run.best > 0")
    notices = runs.select("*", _once(F.slice("around", F.col("run.start") + 1, F.col("run.end") - F.col("run.start") + 1)).alias("notice"))
    counted = notices.select("*", F.inline(F.array(F.struct(
        F.size(F.array_intersect(word_pairs(F.col("notice")), "pairs")).alias("both"),
        (F.size(F.array_distinct(word_pairs(F.col("notice")))) + F.size(F.array_distinct("pairs"))).alias("all"),
    )))).filter(2 * F.col("both") >= least * F.col("all"))

    # Near-equal wordings of one family differ in few words, and these decide.
    family = F.array_sort(F.array_intersect(F.array(*map(F.lit, FAMILY)), word_pairs(F.col("notice"))))
    counted = counted.filter((family == F.array_sort("family")) & (F.size(F.array_except("versions", "notice")) == 0))

    start, end = F.col("low") + F.col("run.start"), F.col("low") + F.col("run.end")
    line = _part_of(start, F.col("text"), r"\n")
    within = line == _part_of(end, F.col("text"), r"\n")
    found = counted.select("row", F.struct(
        (2 * F.col("both") - least * F.col("all")).alias("common"), (-F.col("rank")).alias("order"), start.alias("start"), (end + 1).alias("end"),
        F.when(within, "line").otherwise("paragraph").alias("unit"),
        F.when(within, line).otherwise(_part_of(start, F.col("text"), r"\n[ \t\r]*\n")).alias("position"),
        "license", "also", (2 * F.col("both") / F.col("all")).alias("dice"), F.array_join("notice", " ").alias("notice"),
    ).alias("found"), "own")
    best = found.groupBy("row").agg(F.first("own").alias("own"), F.sort_array(F.collect_list("found"), asc=False).alias("found"))
    kept = best.select("own", F.explode(_apart(F.col("found"))).alias("found"))
    return kept.select(*(F.col("own")[n].alias(n) for n in names), "found.unit", "found.position", "found.license", "found.also", "found.dice", "found.notice")
