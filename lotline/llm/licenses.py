"""Licence notices in texts, matched by a suffix automaton.

The words of all licence templates form one generalised suffix automaton. Streaming
a text through it gives, at every word, the longest run up to there that occurs in
some template. Runs that are long enough are chained, in the order of the template,
into spans; a template that is covered well enough, with the words that tell it from
others, gives its label. Short phrases
that name a licence by themselves count wherever they stand in full.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.words import slices, split_words

#: Phrases that name a licence by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Sentences of licence notices and texts. Words in brackets tell a licence from others and must stand unbroken.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2",
    "you may not use this file except in compliance with the license": "apache-2",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "[provided that the above copyright notice] and this permission notice appear in all copies": "isc",
    "in no event will the authors be held liable for any damages arising from the use of this software "
    "[permission is granted to anyone to use this software]": "zlib",
    "subject to the terms of the [mozilla public license v 2 0]": "mpl-2",
    "distributed under the [boost software license version 1 0]": "bsl-1",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: Licences known by a name and a version, with the words of both.
VERSIONED = {
    "gpl-2": ("gnu general public license", "2"),
    "gpl-3": ("gnu general public license", "3"),
    "lgpl-2.1": ("gnu lesser general public license", "2 1"),
    "lgpl-3": ("gnu lesser general public license", "3"),
    "agpl-3": ("gnu affero general public license", "3"),
    "epl-1": ("eclipse public license", "1 0"),
    "epl-2": ("eclipse public license", "2 0"),
    "mpl-2": ("mozilla public license", "2 0"),
}
#: Conditions of the Creative Commons licences, as their names and their labels put them.
CONDITIONS = {
    "": "", "noncommercial": "-nc", "sharealike": "-sa", "noderivatives": "-nd",
    "noncommercial sharealike": "-nc-sa", "noncommercial noderivatives": "-nc-nd",
}
CC_VERSIONS = ("2 0", "2 5", "3 0", "4 0")
#: Labels by the short names that follow ``SPDX-License-Identifier``.
IDENTIFIERS = {
    "mit": "mit", "apache 2 0": "apache-2", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "isc": "isc", "zlib": "zlib",
    "gpl 2 0": "gpl-2", "gpl 3 0": "gpl-3", "lgpl 2 1": "lgpl-2.1", "lgpl 3 0": "lgpl-3", "agpl 3 0": "agpl-3",
    "mpl 2 0": "mpl-2", "epl 1 0": "epl-1", "epl 2 0": "epl-2", "bsl 1 0": "bsl-1", "unlicense": "unlicense",
}


def standard_notices() -> dict[str, str]:
    """All templates with their labels: the sentences above, and those that follow from names and versions."""
    found = dict(NOTICES)
    for label, (name, version) in VERSIONED.items():
        for form in ("version ", "v ", "v", ""):
            found[f"[{name} {form}{version}]"] = label
        found[
            f"under the terms of the [{name}] as published by the free software foundation "
            f"[either version {version} of the license] or at your option any later version"
        ] = label
    for words, short in CONDITIONS.items():
        for version in CC_VERSIONS:
            found[f"[creative commons {' '.join(['attribution', *words.split()])} {version}]"] = f"cc-by{short}"
            found[f"[spdx license identifier cc by {' '.join([*short.split('-')[1:], version])}]"] = f"cc-by{short}"
    return found | {f"[spdx license identifier {name}]": label for name, label in IDENTIFIERS.items()}


#: Words of the shortest run that counts, the largest gap within a span, and the share of a template it must cover.
LEAST_RUN, GAP, COVERED = 3, 4, 0.8


class Span(NamedTuple):
    """A stretch of a text that covers a template or phrase."""

    start: int
    end: int
    label: str
    share: float
    phrase: bool


class SuffixAutomaton:
    """All runs of words that occur in some of the templates, with the places where they end."""

    def __init__(self, templates: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for k, words in enumerate(templates):
            last = 0
            for i, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].add((k, i + 1))
        by_size = sorted(range(1, len(self.size)), key=self.size.__getitem__)
        for state in reversed(by_size):
            self.ends[self.link[state]] |= self.ends[state]
        #: For each state, the places where its runs or their suffixes end, with the longest such run,
        #: if that is long enough to count.
        self.places: list[dict[tuple[int, int], int]] = [{} for _ in self.size]
        for state in by_size:
            if self.size[state] >= LEAST_RUN:
                self.places[state] = self.places[self.link[state]] | dict.fromkeys(self.ends[state], self.size[state])

    def _state(self, size: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.size.append(size)
        self.ends.append(set())
        return len(self.size) - 1

    def _suffix(self, at: int, word: int) -> int:
        """The state of the longest known run below ``at`` that ``word`` can follow; split off if needed."""
        target = self.next[at][word]
        if self.size[target] == self.size[at] + 1:
            return target
        copy = self._state(self.size[at] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:  # another template has this run
            return self._suffix(last, word)
        state, at = self._state(self.size[last] + 1, 0, {}), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            self.link[state] = self._suffix(at, word)
        return state

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word, the length of the longest known run that ends with it, and its state."""
        state = size = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.size[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            yield size, state


def _bracketed(template: str) -> Iterator[tuple[int, int]]:
    """The first word of each stretch in brackets, and the word after it."""
    at = 0
    for i, part in enumerate(re.split(r"[\[\]]", template)):
        end = at + len(part.split())
        if i % 2:
            yield at, end
        at = end


class Templates:
    """The automaton of some phrases and notices, ready to scan texts."""

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: dict[str, str] | None = None):
        notices = standard_notices() if notices is None else notices
        self.labels = [*phrases.values(), *notices.values()]
        self.phrases = len(phrases)
        split = split_words(pa.array([x.encode() for x in (*phrases, *notices)], pa.large_binary()))
        self.vocabulary, ids = np.unique(split.hash, return_inverse=True)
        self.templates = [ids[a:b].tolist() for a, b in zip(split.first[:-1], split.first[1:], strict=True)]
        #: For each template, the stretches of words that must stand unbroken.
        self.deciding = [list(_bracketed(x)) for x in (*phrases, *notices)]
        self.automaton = SuffixAutomaton(self.templates)
        self.triples = np.unique(np.concatenate([self._triples(np.array(x)) for x in self.templates]))

    def _triples(self, ids: np.ndarray) -> np.ndarray:
        """One number for every three known words in a row, -1 if one is unknown."""
        a, b, c = ids[:-2], ids[1:-1], ids[2:]
        size = self.vocabulary.size
        return np.where((a >= 0) & (b >= 0) & (c >= 0), (a * size + b) * size + c, -1)

    def in_runs(self, ids: np.ndarray) -> np.ndarray:
        """Whether each word belongs to three in a row that occur in some template."""
        inside = np.zeros(ids.size, bool)
        if ids.size >= LEAST_RUN:
            first = np.flatnonzero(np.isin(self._triples(ids), self.triples))
            for k in range(LEAST_RUN):
                inside[first + k] = True
        return inside

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word in the templates' vocabulary, or -1."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), self.vocabulary.size - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)

    def spans(self, words: list[int], start: int = 0) -> Iterator[Span]:
        """The spans in a stretch of known words that begins at word ``start``."""
        runs: dict[int, list[tuple[int, int, int]]] = {}
        before: dict[tuple[int, int], int] = {}
        for i, (size, state) in enumerate([*self.automaton.statistics(words), (0, 0)]):
            now = {place: min(size, most) for place, most in self.automaton.places[state].items()} if size >= LEAST_RUN else {}
            for (k, end), length in before.items():
                if k < self.phrases:
                    if end == len(self.templates[k]) == length:
                        yield Span(start + i - end, start + i, self.labels[k], 1.0, True)
                elif (k, end + 1) not in now:  # the text leaves the template here
                    runs.setdefault(k, []).append((i - length, end - length, length))
            before = now
        for k, parts in runs.items():
            yield from self._chain(k, parts, start)

    def _chain(self, k: int, parts: list[tuple[int, int, int]], start: int) -> Iterator[Span]:
        """Joins runs that follow each other both in the text and in template ``k``."""
        size, chains = len(self.templates[k]), []
        for at, of, length in sorted(parts):
            for chain in chains:
                overlap = max(0, chain["end"] - at, chain["of"] - of)
                if overlap < length and at - chain["end"] <= GAP and of - chain["of"] <= GAP:
                    chain.update(end=at + length, of=of + length, words=chain["words"] + length - overlap)
                    chain["runs"].append((of, of + length))
                    break
            else:
                chains.append({"start": at, "end": at + length, "of": of + length, "words": length, "runs": [(of, of + length)]})
        for chain in chains:
            decided = all(any(a <= begin and end <= b for a, b in chain["runs"]) for begin, end in self.deciding[k])
            if decided and chain["words"] >= COVERED * size:
                yield Span(start + chain["start"], start + chain["end"], self.labels[k], min(1.0, chain["words"] / size), False)


@functools.lru_cache(1)
def _templates() -> Templates:
    return Templates()


def find_spans(texts: pa.Array, templates: Templates) -> tuple[np.ndarray, list[list[Span]]]:
    """The number of words of each text and its licence spans.

    A stretch may hold foreign words up to the allowed gap; only stretches with
    three words in a row of some template go through the automaton.
    """
    words = split_words(texts)
    ids = templates.word_ids(words.hash)
    known = np.concatenate([[False], templates.in_runs(ids), [False]])
    edges = np.flatnonzero(known[1:] != known[:-1])
    begin, end = edges[::2], edges[1::2]
    bounds = words.first
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    if begin.size:
        apart = np.flatnonzero(begin[1:] - end[:-1] > GAP) + 1
        begin, end = begin[np.concatenate([[0], apart])], end[np.concatenate([apart - 1, [begin.size - 1]])]
    row = np.searchsorted(bounds, begin, "right") - 1
    for a, b, i in zip(begin.tolist(), end.tolist(), row.tolist(), strict=True):
        while a < b:  # a stretch may run on into the next texts
            to = min(b, int(bounds[i + 1]))
            if to - a >= LEAST_RUN:
                spans[i] += templates.spans(ids[a:to].tolist(), a - int(bounds[i]))
            a, i = to, i + 1
    return np.diff(words.first), spans


_FOUND = pa.schema(
    [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
    + [("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("share", pa.float64())])))]
)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch, "text"):
            rows = []
            for n, spans in zip(*find_spans(texts, _templates()), strict=True):
                starts = [x.start for x in spans if x.phrase]
                rows.append(
                    {
                        "n_words": int(n),
                        "n_base": len(starts),
                        "first_word": min(starts, default=None),
                        "last_word": max(starts, default=None),
                        "base_labels": ",".join(sorted({x.label for x in spans if x.phrase})),
                        "labels": ",".join(sorted({x.label for x in spans})),
                        "score": max((x.share for x in spans), default=0.0),
                        "spans": [{"start": x.start, "end": x.end, "label": x.label, "share": x.share} for x in sorted(spans)],
                    }
                )
            found = pa.RecordBatch.from_pylist(rows, _FOUND)
            yield pa.RecordBatch.from_arrays([part.column("id"), *found.columns], names=["id", *_FOUND.names])


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licence notices of every text.

    Returns one row per input row: its id, ``n_words``, ``n_base`` (places of the phrases
    in ``PHRASES``), the first and last word where one begins (NULL without any),
    ``base_labels`` and ``labels`` (of phrases, and of all spans; sorted, joined by commas),
    ``score`` (the best share of a template) and ``spans``. Words are runs of letters and
    digits with A-Z lower-cased. NULL and empty texts have no words and no label. Repeated
    rows get equal results; other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    spans = "spans array<struct<start: bigint, end: bigint, label: string, share: double>>"
    found = rows.mapInArrow(
        _scan,
        f"id {rows.schema['id'].dataType.simpleString()}, n_words bigint, n_base bigint, first_word bigint, "
        f"last_word bigint, base_labels string, labels string, score double, {spans}",
    )
    return found.withColumnRenamed("id", id_column)


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence notices of all ``documents``, without their spans."""
    return scan_licenses(spark.read.parquet(f"{base_dir}/documents.parquet")).drop("spans")
