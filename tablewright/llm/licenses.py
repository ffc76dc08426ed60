"""Find licenses in texts: names that occur, and notices whose binding wording is all there.

A notice is written as a template of words.  ``[...]`` encloses words that may be missing, and
``{n}`` stands for up to ``n`` words of any kind, such as a name, and ``#`` for a number.  Each template
becomes an automaton over words, which accepts a stretch of text only if every other word is there,
in order, with nothing between.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: License names, as words, and the label of each.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Usual notices: short lines as well as the wording that the licenses themselves prescribe.
NOTICES = {
    "apache-notice": "licensed under the apache license version # [#]",
    "cc-by-nc-notice": "licensed under [a] [creative commons] cc by nc [# [#]] [license]",
    "gpl-notice": "licensed under the [terms of the] gnu general public license [version # [#]]",
    "gpl-redistribution": "you can redistribute it and or modify it under the terms of the gnu general public license "
                          "as published by the free software foundation [either] version # [of the license] [or at your option any later version]",
    "isc-text": "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted "
                "provided that the above copyright notice and this permission notice appear in all copies",
    "mit-notice": "[is] [released] [licensed] under the [terms of the] mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of {8} to deal in {8} without restriction "
                "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of",
}

#: Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_SPACES = re.compile(b" +")
_PART = re.compile(r"[\[\]]|\{\d+\}|[^\s\[\]{}]+")


class Automaton:
    """Accepts word sequences that match a template; states are sets of places in it."""

    def __init__(self, template: str):
        self._steps: list[tuple[bytes | None, int]] = []  # a word, or None for any, and the place after it
        self._skips: dict[int, set[int]] = {}  # places that can be reached without a word
        opened = []
        for part in _PART.findall(template):
            here = len(self._steps)
            if part == "[":
                opened.append(here)
            elif part == "]":
                self._skips.setdefault(opened.pop(), set()).add(here)
            elif part[0] == "{":
                n = int(part[1:-1])
                for i in range(n):
                    self._steps.append((None, here + i + 1))
                    self._skips.setdefault(here + i, set()).add(here + n)
            else:
                self._steps.append((part.encode(), here + 1))
        if opened:
            raise ValueError(f"an optional region is not closed in: {template}")
        self.start = self._reach({0})
        self._end = len(self._steps)
        self._known: dict[tuple[frozenset[int], bytes], frozenset[int]] = {}
        if self._end in self.start or {self._steps[p][0] for p in self.start} & {None, b"#"}:
            raise ValueError(f"a template must begin with a word and hold one that is not optional: {template}")

    def _reach(self, places: set[int]) -> frozenset[int]:
        found, left = set(places), list(places)
        while left:
            for place in self._skips.get(left.pop(), ()):
                if place not in found:
                    found.add(place)
                    left.append(place)
        return frozenset(found)

    def after(self, places: frozenset[int], word: bytes) -> frozenset[int]:
        """Where the automaton stands after one more word; nowhere if it can't match."""
        fixed = b"#" if word.isdigit() else word if word in self._vocabulary else b""  # all other words act alike
        if (places, fixed) not in self._known:
            moved = {self._steps[p][1] for p in places if p < self._end and self._steps[p][0] in (None, fixed)}
            self._known[places, fixed] = self._reach(moved)
        return self._known[places, fixed]

    @cached_property
    def _vocabulary(self) -> set[bytes]:
        return {word for word, _ in self._steps if word is not None}

    @cached_property
    def first_words(self) -> set[bytes]:
        return {self._steps[p][0] for p in self.start}

    @cached_property
    def anchor(self) -> bytes:
        """The longest run of words, numbers aside, that every accepted text holds."""
        optional = {p for a, ends in self._skips.items() for end in ends for p in range(a, end)}
        runs, run = [], []
        for place, (word, _) in enumerate(self._steps):
            if place in optional or word == b"#":
                runs, run = [*runs, run], []
            else:
                run.append(word)
        return b" %s " % b" ".join(max([*runs, run], key=len))

    def longest(self, text: bytes, at: int) -> int:
        """End of the longest accepted stretch from the word after the space at ``at``; -1 if none."""
        places, found = self.start, -1
        while places and at + 1 < len(text):
            space = text.index(b" ", at + 1)
            places, at = self.after(places, text[at + 1:space]), space
            if self._end in places:
                found = at
        return found


def normal(text: str | None) -> bytes:
    """The words of a text, lower case, each between single spaces."""
    words = _SPACES.sub(b" ", (text or "").encode().translate(_WORD_BYTES)).strip(b" ")
    return b" %s " % words if words else b" "


def _places(text: bytes, sought: bytes) -> Iterator[int]:
    at = text.find(sought)
    while at >= 0:
        yield at
        at = text.find(sought, at + 1)


def _number(text: bytes, places: list[int]) -> dict[int, int]:
    """The number of the word that follows the space at each place."""
    numbers, n, last = {}, 0, 0
    for place in sorted(places):
        n += text.count(b" ", last, place)
        numbers[place], last = n, place
    return numbers


def named(text: bytes, names: Mapping[str, str]) -> list[dict]:
    found = [(at, label) for name, label in names.items() for at in _places(text, b" %s " % name.encode())]
    numbers = _number(text, [at for at, _ in found])
    return [{"label": label, "word": numbers[at]} for at, label in sorted(found)]


def noticed(text: bytes, automata: Mapping[str, Automaton]) -> list[dict]:
    """Stretches that the automata accept: for each the leftmost and longest, without overlaps."""
    found = []
    for label, automaton in automata.items():
        if automaton.anchor not in text:
            continue
        free = 0
        for at in sorted({at for word in automaton.first_words for at in _places(text, b" %s " % word)}):
            end = automaton.longest(text, at) if at >= free else -1
            if end >= 0:
                found.append((at, end, label))
                free = end
    numbers = _number(text, [place for at, end, _ in found for place in (at, end)])
    return [{"label": label, "word": numbers[at], "end": numbers[end]} for at, end, label in sorted(found)]


def find_licenses(docs: DataFrame, names: Mapping[str, str] = NAMES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """License names and notices in each whole text of ``docs`` (doc_id, text).

    Returns one row for each of ``docs``: doc_id, n_words, names (label, word) and notices (label,
    word, end), where words count from 0 and a notice ends before ``end``.  Words are runs of
    letters and digits; A-Z are lower-cased and all characters beyond ASCII are letters.  A NULL
    text is empty and has no words.  Further columns are ignored, repeated rows stay, and an empty
    table gives no rows.
    """
    automata = {label: Automaton(template) for label, template in notices.items()}
    schema = pa.schema([("n_words", pa.int64()), ("names", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
                        ("notices", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("end", pa.int64())])))])

    def scan(batches):
        for batch in batches:
            rows = []
            for value in batch["text"]:
                text = normal(value.as_py())
                rows.append({"n_words": text.count(b" ") - 1, "names": named(text, names), "notices": noticed(text, automata)})
            found = pa.RecordBatch.from_pylist(rows, schema)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *found.columns], ["doc_id", *schema.names])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, names array<struct<label: string, word: long>>, "
              "notices array<struct<label: string, word: long, end: long>>")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses of all documents: where names occur, all labels, and how far a license is certain.

    The score is 1 where a whole notice stands, 0.5 where licenses are only named, else 0.
    """
    found = find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base, own = F.col("names.label"), F.col("notices.label")
    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min("names.word").alias("first_word"), F.array_max("names.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, own)), ",").alias("labels"),
        F.when(F.size("notices") > 0, 1.0).when(F.size("names") > 0, 0.5).otherwise(0.0).alias("score"))
