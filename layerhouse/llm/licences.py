"""Licence notices in texts, found through a positional index of rare words.

A notice is known by its words in order.  The index holds, for the rarest
words of each notice, where they stand in it; rarity is measured over all
texts scanned.  A text's words are looked up, each hit says where a notice
would have to begin, and hits that agree on the place make a candidate.  Its
key phrases must then stand exactly where the notice has them.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.batches import map_texts

# Phrases whose every place is reported, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Wordings that name a GNU licence as the one that applies: file headers, short notices and the licence's own title.
_GNU_WORDINGS = (
    "[under the {name} version {version}]",
    "[under the terms of the {name} version {version}]",
    "[under the terms and conditions of the {name} version {version}]",
    "[under the terms of version {version} of the {name}]",
    "under the terms of the [{name}] as published by the free software foundation either [version {version} of the license] "
    "or at your option any later version",
    "under the terms of the [{name}] as published by the free software foundation [version {version}]",
    "[{name} version {version} {date}]",
)


def gnu_notices(name: str, version: str, date: str) -> str:
    """The wordings for one GNU licence, parted by bars."""
    return "|".join(w.format(name=f"gnu {name} public license", version=version, date=date) for w in _GNU_WORDINGS)


# Creative Commons licences: their short names, and their names in published notices.
CREATIVE_COMMONS = {
    "cc-by": "attribution",
    "cc-by-sa": "attribution sharealike",
    "cc-by-nd": "attribution noderivatives",
    "cc-by-nc": "attribution noncommercial",
    "cc-by-nc-sa": "attribution noncommercial sharealike",
    "cc-by-nc-nd": "attribution noncommercial noderivatives",
}

# Licence identifiers that source files name behind "SPDX-License-Identifier:", with their labels.
IDENTIFIERS = {
    "MIT": "mit", "ISC": "isc", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "Apache-2.0": "apache-2",
    "GPL-2.0": "gpl-2", "GPL-3.0": "gpl-3", "LGPL-2.0": "lgpl-2", "LGPL-2.1": "lgpl-2.1", "LGPL-3.0": "lgpl-3",
    "AGPL-3.0": "agpl-3", "MPL-2.0": "mpl-2", "EPL-1.0": "epl-1", "EPL-2.0": "epl-2", "Unlicense": "unlicense",
    "CC0-1.0": "cc0", "CC-BY-4.0": "cc-by", "CC-BY-SA-4.0": "cc-by-sa", "CC-BY-NC-4.0": "cc-by-nc",
}


def creative_commons_notices(name: str) -> str:
    """The wordings for one Creative Commons licence in its versions, parted by bars."""
    older = name.replace("noderivatives", "noderivs")
    return "|".join([f"[creative commons {name} 4 0]",
                     *(f"[creative commons {older} {version}]" for version in ("3 0", "2 5", "2 0", "1 0"))])


# Opening words of common notices; the parts in brackets must stand in a text word for word.  Bars part other wordings.
NOTICES = {
    "mit": "[permission is hereby granted free of charge to any person obtaining a copy] of this software and "
           "associated documentation files",
    "isc": "[permission to use copy modify and or distribute this software for any purpose with or without fee "
           "is hereby granted]",
    "bsd": "[redistribution and use in source and binary forms with or without modification are permitted] provided "
           "that the following conditions are met",
    "apache-2": "[licensed under the apache license version 2 0] the license you may not use this file except in "
                "compliance with the license",
    "gpl-2": gnu_notices("general", "2", "june 1991"),
    "gpl-3": gnu_notices("general", "3", "29 june 2007"),
    # Many headers give the Lesser licence the version that was still named Library.
    "lgpl-2": gnu_notices("library general", "2", "june 1991") + "|under the terms of the [gnu lesser general public "
              "license] as published by the free software foundation either [version 2 of the license]",
    "lgpl-2.1": gnu_notices("lesser general", "2 1", "february 1999"),
    "lgpl-3": gnu_notices("lesser general", "3", "29 june 2007"),
    "agpl-3": gnu_notices("affero general", "3", "19 november 2007"),
    "mpl-2": "this source code form is [subject to the terms of the mozilla public license v 2 0]",
    "unlicense": "this is [free and unencumbered software released into the public domain]",
    "cc0": "[cc0 1 0 universal]",
    "epl-1": "[eclipse public license v 1 0]|[eclipse public license v1 0]|[eclipse public license version 1 0]",
    "epl-2": "[eclipse public license v 2 0]|[eclipse public license v2 0]|[eclipse public license version 2 0]",
} | {label: creative_commons_notices(name) for label, name in CREATIVE_COMMONS.items()}
NOTICES["cc-by-sa"] += "|[licensed under cc by sa]"
NOTICES["cc-by-nc"] += "|[licensed under cc by nc]"
for _name, _label in IDENTIFIERS.items():
    NOTICES[_label] += "|[spdx license identifier " + re.sub(r"[-.]", " ", _name.lower()) + "]"

# Index words of each notice, and how many of those must agree on its place.
INDEX_WORDS, AGREEING = 3, 2

_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def words_of(text: str | None) -> list[str]:
    """Words of a text: runs of letters a-z, digits and characters beyond ASCII, with A-Z in lower case."""
    if not text:
        return []
    return _WORDS.findall(text.lower() if text.isascii() else text.translate(_LOWER))


@dataclass
class Template:
    """A notice's words, its key phrases as (place, words), and whether it is a reported phrase."""

    label: str
    words: list[str]
    keys: list[tuple[int, list[str]]]
    phrase: bool


def templates(phrases: dict[str, str], notices: dict[str, str]) -> list[Template]:
    made = [Template(label, text.split(), [(0, text.split())], True) for text, label in phrases.items()]
    for label, text in ((label, text) for label, texts in notices.items() for text in texts.split("|")):
        words, keys = [], []
        for part in re.split(r"(\[[^]]*\])", text):
            found = part.strip("[]").split()
            if part.startswith("["):
                keys.append((len(words), found))
            words += found
        made.append(Template(label, words, keys, False))
    return made


class RareWordIndex:
    """Places of the rarest words of each template, by word."""

    def __init__(self, made: list[Template], rarity: dict[str, float]):
        self.templates = made
        self.places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for t, template in enumerate(made):
            # Only words of key phrases: they stand in every notice found.
            able = {(place + i, w) for place, key in template.keys for i, w in enumerate(key)}
            rare = sorted(able, key=lambda p: (-rarity.get(p[1], math.inf), p))[:1 if template.phrase else INDEX_WORDS]
            self.needed.append(min(AGREEING, len(rare)))
            for place, word in rare:
                self.places[word].append((t, place))
        self.known = self.places.keys()

    def scan(self, words: list[str]) -> list[tuple[int, int, float]]:
        """``(template, start, share of its words in place)`` for every notice found."""
        agree: dict[tuple[int, int], int] = defaultdict(int)
        for at, word in enumerate(words):
            if word in self.known:
                for t, place in self.places[word]:
                    agree[t, at - place] += 1
        found = []
        for (t, start), votes in sorted(agree.items()):
            template = self.templates[t]
            if votes >= self.needed[t] and all(
                    start + place >= 0 and words[start + place:start + place + len(key)] == key
                    for place, key in template.keys):
                here = sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(template.words))
                found.append((t, start, here / len(template.words)))
        return found


def word_rarity(documents: DataFrame, made: list[Template], text: str = "text") -> dict[str, float]:
    """Inverse document frequency, over all texts, of each word in a key phrase."""
    wanted = frozenset(w for t in made for _, key in t.keys for w in key)

    def count(rows: pa.RecordBatch) -> dict:
        seen: dict[str, int] = dict.fromkeys(wanted, 0)
        for t in rows.column("text").to_pylist():
            for w in wanted.intersection(words_of(t)):
                seen[w] += 1
        return {"word": [*seen, ""], "n": [*seen.values(), rows.num_rows]}

    counts = map_texts(documents.select(F.col(text).alias("text")), "text", count, "word string, n long")
    counts = {r.word: r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = counts.pop("", 0)
    return {w: math.log((total + 1) / (n + 1)) for w, n in counts.items()}


def scan_licences(documents: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """Licence phrases and notices of every whole text, one row per row of ``documents``.

    Columns: ``key, n_words, n_base, first_word, last_word, base_labels,
    labels, score``.  ``n_base`` counts all places of ``phrases``;
    ``first_word`` and ``last_word`` are the smallest and largest word at
    which one starts (null without any).  ``labels`` adds the notices found.
    Labels are distinct, sorted and joined by commas.  ``score`` is the
    largest share of a found notice's words that stand in place, 0 if none is
    found.  A null text is empty.  Other columns are ignored.
    """
    made = templates(PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    index = RareWordIndex(made, word_rarity(documents, made, text))

    def run(rows: pa.RecordBatch) -> dict:
        out = []
        for t in rows.column("text").to_pylist():
            words = words_of(t)
            found = index.scan(words)
            base = [(made[n].label, start) for n, start, _ in found if made[n].phrase]
            starts = [start for _, start in base]
            labels = sorted({made[n].label for n, _, _ in found})
            out.append((len(words), len(base), min(starts, default=None), max(starts, default=None),
                        ",".join(sorted({label for label, _ in base})), ",".join(labels),
                        max((share for _, _, share in found), default=0.0)))
        columns = zip(*out) if out else [[]] * len(types)
        return {"key": rows.column("key")} | {n: pa.array(c, type=k) for (n, k), c in zip(types.items(), columns)}

    types = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
             "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}
    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_texts(rows, "text", run, f"key {kind}, n_words long, n_base long, first_word long, last_word long, "
                                        "base_labels string, labels string, score double").withColumnRenamed("key", key)
