"""Licence notices and licence texts in documents, found by their likeness to templates.

A text's words (lower case, no punctuation) are compared with licence templates,
from notices of a few words to whole licences, by the Dice coefficient of word
bigrams: twice the bigrams in common, divided by all bigrams of both; repeated
bigrams count as often as both have them. A notice may be any run of words: part
of a line, a line, or many lines of a longer text.

A run of ``m`` bigrams that resembles a template of ``n`` by ``t`` at least has
``t(m+n)/2`` of its bigrams or more, so only texts and places with so many are
looked at closely. Everything runs as DataFrame operations inside the JVM, row by
row, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GPL_HEADER = """{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General
Public License as published by the Free Software Foundation, either version {2} of the License, or (at your option) any
later version. {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1}General Public License for more details."""

#: Notices and file headers by which texts state their licence, by SPDX identifier.
NOTICES = {
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.",
                 _GPL_HEADER.format("This program", "Affero ", "3")],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
                   compliance with the License. You may obtain a copy of the License at
                   http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
                   software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
                   CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
                   permissions and limitations under the License."""],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.",
                     "Released under the BSD 3-Clause License."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
                  "Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                _GPL_HEADER.format("This program", "", "2")],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                _GPL_HEADER.format("This program", "", "3")],
    "LGPL-2.1": [_GPL_HEADER.format("This library", "Lesser ", "2.1")],
    "LGPL-3.0": [_GPL_HEADER.format("This library", "Lesser ", "3")],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
                was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""],
}
#: In templates of over so many bigrams, runs are tried at so many places and lengths for each length of the template.
STEPS = 100


def licence_templates() -> dict[str, list[str]]:
    """:data:`NOTICES` and the whole licences in the folder ``licenses``, by SPDX identifier."""
    texts = {f.name.removesuffix(".txt"): [f.read_text("utf-8")] for f in (files(__package__) / "licenses").iterdir()}
    return {name: NOTICES.get(name, []) + texts.get(name, []) for name in sorted(NOTICES.keys() | texts)}


def normalised(text: Column) -> Column:
    """The words of a lower-case text joined by one space; everything but letters and digits separates words."""
    return F.btrim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def bigrams(words: Column) -> Column:
    """The pairs of neighbouring words."""
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)),
                      lambda a, b: F.concat_ws(" ", a, b))


def template_bigrams(notice: str) -> list[str]:
    """The bigrams of a template, which must have two words at least."""
    words = re.sub(r"[\W_]+", " ", notice.lower()).split()
    if len(words) < 2:
        raise ValueError(f"not usable as a licence template: {notice!r}")
    return [" ".join(x) for x in zip(words, words[1:])]


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None,
                  min_likeness: float = 0.8) -> DataFrame:
    """Find licence notices and licence texts in every text.

    Returns ``doc_id, line_no, license, likeness, notice``: one row for each run
    of words that resembles a template, with the line where it starts (from 1)
    and its words in lower case. Of runs that overlap, the one that exceeds
    ``min_likeness`` by most bigrams counts, so a whole licence goes before a
    notice inside it. For templates of over ``STEPS`` bigrams the likeness can
    come out lower by a few hundredths, unless the licence's first words are
    there. Null and empty texts have no notice. Repeated rows are scanned as
    separate documents.
    """
    templates = licence_templates() if templates is None else templates
    known = [(name, template_bigrams(notice)) for name, notices in templates.items() for notice in notices]
    least = [_least_shared(len(grams), min_likeness) for _, grams in known]

    docs = docs.select("doc_id", F.lower("text").alias("text"))
    docs = _computed_once(docs, "plain", normalised(F.col("text")))
    telling = _telling_terms([(grams, k) for (_, grams), k in zip(known, least)])
    docs = docs.where(reduce(Column.__or__, [F.col("plain").contains(term) for term in telling]))
    docs = _computed_once(docs, "words", F.split("plain", " "))
    docs = _computed_once(docs, "grams", bigrams(F.col("words")))
    occurrences = F.array(*[_occurrences(grams) for _, grams in known])
    facts = F.array(*[
        F.struct(F.lit(i).alias("template"), F.lit(len(grams)).alias("size"), F.lit(k).alias("least"),
                 F.lit(max(1, k - len(grams) + len(set(grams)))).alias("least_kinds"),
                 F.lit(grams[0]).alias("first"), F.lit(max(1, len(grams) // STEPS)).alias("step"))
        for i, ((_, grams), k) in enumerate(zip(known, least))])
    near = F.transform(F.filter(facts, lambda t: F.size("grams") >= t["least"]), lambda t: F.struct(
        t.alias("facts"), F.array_intersect("grams", F.get(F.get(occurrences, t["template"]), F.lit(0))).alias("kinds")))
    docs = _computed_once(docs, "near", F.filter(near, lambda t: F.size(t["kinds"]) >= t["facts"]["least_kinds"]))
    docs = _computed_once(docs.where(F.size("near") > 0), "hits", F.transform("near", lambda t: F.struct(
        t["facts"].alias("facts"), _hits(F.col("grams"), t["kinds"]).alias("places"))))
    runs = F.flatten(F.transform(F.filter("hits", lambda t: F.size(t["places"]) >= t["facts"]["least"]),
                                 lambda t: _runs(t["places"], t["facts"], min_likeness)))
    docs = _computed_once(docs, "runs", runs)
    runs = F.transform("runs", lambda r: _judged(r, F.col("grams"), F.get(occurrences, r["template"]), min_likeness))
    runs = F.filter(runs, lambda r: r["likeness"] >= min_likeness)
    docs = _computed_once(docs.where(F.size("runs") > 0), "judged", F.array_sort(runs))
    return docs.select("doc_id", "text", "words", F.explode(_apart(F.col("judged"))).alias("run")).select(
        "doc_id", _line_of(F.col("text"), F.col("run.start")).alias("line_no"),
        F.get(F.array(*[F.lit(name) for name, _ in known]), F.col("run.template")).alias("license"), "run.likeness",
        F.array_join(F.slice("words", F.col("run.start") + 1, F.col("run.size") + 1), " ").alias("notice"))


def _computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later filters read; they would else compute it anew, for rows that earlier ones drop too."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def _least_shared(size: int, min_likeness: float) -> int:
    """Bigrams that any run shares with a template it resembles; a run has no fewer bigrams than it shares."""
    return max(1, math.ceil(min_likeness * size / (2 - min_likeness) - 1e-9))


def _telling_terms(known: list[tuple[list[str], int]]) -> list[str]:
    """Words and bigrams of which a text must hold one to resemble any template.

    ``known`` has each template's bigrams and how many of them a text must share.
    Terms are taken until the bigrams without any are fewer than that. Ordinary texts
    seldom hold a given bigram or long word; long words in many bigrams go first.
    """
    found: set[str] = set()
    for grams, least in sorted(known, key=lambda k: -len(k[0])):
        left = [g for g in grams if not any(term in g for term in found)]
        while len(left) >= least:
            counts = Counter(left + [word for gram in left for word in gram.split() if len(word) > 6])
            term = max(counts, key=lambda t: (counts[t] * len(t), t))
            found.add(term)
            left = [g for g in left if term not in g]
    return sorted(t for t in found if not any(other in t for other in found - {t}))


def _hits(grams: Column, kinds: Column) -> Column:
    """The places that hold one of some bigrams, in order."""
    places = F.transform(grams, lambda gram, at: F.struct(gram.alias("gram"), at.alias("at")))
    return F.filter(places, lambda place: F.array_contains(kinds, place["gram"]))


def _occurrences(grams: list[str]) -> Column:
    """The distinct bigrams, those that occur twice at least, three times at least, and so on."""
    counts = Counter(grams)
    return F.array(*[F.split(F.lit("\n".join(g for g in counts if counts[g] > k)), "\n")
                     for k in range(max(counts.values()))])


def _runs(hits: Column, facts: Column, min_likeness: float) -> Column:
    """Runs between two hits that may resemble a template: for each start, the end that promises most."""
    size, least = facts["size"], facts["least"]
    longest = size * (2 / min_likeness - 1) + 1e-9

    def place(i: Column) -> Column:
        return F.get(hits, i)["at"]

    def promise(i: Column, shared: Column) -> Column:
        length = place(i + shared - 1) - place(i) + 1
        return F.struct((2 * shared - min_likeness * (length + size)).alias("excess"), length.alias("size"))

    def best_end(i: Column) -> Column:
        counts = F.array_append(F.sequence(least, size, facts["step"]), size)
        counts = F.filter(counts, lambda shared: i + shared <= F.size(hits))
        return F.array_max(F.transform(counts, lambda shared: promise(i, shared)))

    starts = F.filter(F.sequence(F.lit(0), F.size(hits) - least), lambda i: (
        (place(i + least - 1) - place(i) < longest)
        & ((i % facts["step"] == 0) | (F.get(hits, i)["gram"] == facts["first"]))))
    found = F.transform(starts, lambda i: F.struct(place(i).alias("start"), facts["template"].alias("template"),
                                                   size.alias("template_size"), best_end(i).alias("end")))
    return F.filter(found, lambda run: run["end"]["excess"] >= -1e-9)


def _judged(run: Column, grams: Column, occurrences: Column, min_likeness: float) -> Column:
    """The run with its coefficient; the runs that exceed the least likeness by most bigrams sort first."""
    size, both = run["end"]["size"], run["end"]["size"] + run["template_size"]
    own = F.array_sort(F.slice(grams, run["start"] + 1, size))
    # Each step counts the distinct bigrams in common, then takes one of each kind away.
    shared = F.aggregate(
        occurrences, F.struct(F.lit(0).alias("shared"), own.alias("left")),
        lambda sofar, kinds: F.struct(
            (sofar["shared"] + F.size(F.array_intersect(sofar["left"], kinds))).alias("shared"),
            F.filter(sofar["left"], lambda gram, i: (i > 0) & (gram == F.get(sofar["left"], i - 1))).alias("left")),
        lambda sofar: sofar["shared"])
    judged = F.transform(F.array(shared), lambda n: F.struct(
        (min_likeness * both - 2 * n).alias("order"), run["start"].alias("start"),
        run["template"].alias("template"), size.alias("size"), (2.0 * n / both).alias("likeness")))
    return judged[0]


def _apart(runs: Column) -> Column:
    """The runs that overlap no earlier one that is kept."""
    def keep(kept: Column, run: Column) -> Column:
        overlaps = F.exists(kept, lambda k: (k["start"] < run["start"] + run["size"])
                            & (run["start"] < k["start"] + k["size"]))
        return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(run)))

    return F.aggregate(runs, F.slice(runs, 1, 0), keep)


def _line_of(text: Column, word: Column) -> Column:
    """The line, from 1, that holds the word of a number from 0."""
    words = F.transform(F.split(text, "\n"), lambda line: F.size(F.filter(F.split(normalised(line), " "),
                                                                          lambda w: w != "")))
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("line"))
    return F.aggregate(words, start, lambda at, n: F.when(at["words"] > word, at).otherwise(
        F.struct((at["words"] + n).alias("words"), (at["line"] + 1).alias("line"))), lambda at: at["line"])
