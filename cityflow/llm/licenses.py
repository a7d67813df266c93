"""Licence notices in texts, whole or edited.

The known notices are put into one suffix automaton over words. Reading a text
word by word through it gives, at every word, the longest word sequence ending
there that stands in some notice. Sequences that could not be made longer are
chained: following each other closely in the text and in the same notice, they
cover a notice despite edits. Names of licences are found on the way: a name
ends wherever the current sequence has it as its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from cityflow.llm.workers import worker_state
from cityflow.llm.workspace import bounded_text_batches

# Names that tell a licence, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices that licences ask to be put into files, with the label of the licence.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations
        under the License.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
        General Public License for more details.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "cc-by": """This work is licensed under a Creative Commons Attribution 4.0 International License. To view a copy of
        this license, visit http://creativecommons.org/licenses/by/4.0/.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
}

MIN_MATCH = 4    # words of a sequence that counts for a notice
MAX_GAP = 12     # words between two sequences of one notice, in the text and in the notice
MIN_COVER = 0.6  # covered share of a notice's words from which it counts as found

# Lower case for A-Z; every character that is not a letter, a digit or beyond ASCII parts words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_SLICE = 1 << 20


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """All words of a text in order, a slice of about a megabyte at a time."""
    at = 0
    while at < len(text):
        part = text[at:at + _SLICE].translate(_WORD_BYTES)
        at += len(part)
        while at < len(text) and part[-1] != 32:  # do not cut a word
            more = text[at:at + _SLICE].translate(_WORD_BYTES)
            end = more.find(b" ") + 1 or len(more)
            part, at = part + more[:end], at + end
        yield part.split()


class SuffixAutomaton:
    """All word sequences of several templates; a state stands for sequences that end at the same places."""

    def __init__(self, templates: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]  # (template, words up to and with the last one)
        for number, words in enumerate(templates):
            last = 0
            for place, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.ends[last].append((number, place))
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            if self.link[state] > 0:
                self.ends[self.link[state]] += self.ends[state]

    def _add(self, length: int, edges: dict[bytes, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        self.ends.append([])
        return len(self.link) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the sequence so far with one more word."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None if known is not None else self._add(self.length[last] + 1, {}, 0)
        state = last
        while new is not None and state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state < 0:
            return new
        target = self.next[state][word]
        if self.length[target] > self.length[state] + 1:
            # shorter sequences of the target now end at more places than its longest one
            copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
            self.link[target] = copy
            while state >= 0 and self.next[state].get(word) == target:
                self.next[state][word] = copy
                state = self.link[state]
            target = copy
        if new is None:
            return target
        self.link[new] = target
        return new

    def statistics(self, words: list[bytes], state: int = 0, length: int = 0) -> Iterator[tuple[int, int, int]]:
        """Place, state and length of the longest known sequence that ends there, for every word with one.

        Starts from the state and length reached before these words.
        """
        edges, link, lengths, known = self.next, self.link, self.length, self.next[0]
        at = -1
        for place, word in [(i, w) for i, w in enumerate(words) if w in known]:
            if place != at + 1:
                state = length = 0
            at = place
            while word not in edges[state]:
                state = link[state]
                length = lengths[state]
            state, length = edges[state][word], length + 1
            yield place, state, length


@dataclass
class Chain:
    """Sequences of one notice that follow each other: first and last word in the text, last in the notice."""

    start: int
    end: int
    place: int
    covered: int


@dataclass
class Found:
    """What a text holds: places of names as (word, phrase), and notices as (notice, first word, end, cover)."""

    n_words: int = 0
    names: list[tuple[int, int]] = field(default_factory=list)
    notices: list[tuple[int, int, int, float]] = field(default_factory=list)


class LicenseScanner:
    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        self.phrases = [b" ".join(*words_of(p.encode())).split() for p in phrases]
        texts = [b" ".join(*words_of(" ".join(n.split()).encode())).split() for n in notices.values()]
        self.labels, self.phrase_labels, self.sizes = [*notices], [*phrases.values()], [len(t) for t in texts]
        self.automaton = SuffixAutomaton(texts + self.phrases)
        self.ends = [[(n, p) for n, p in ends if n < len(texts)] for ends in self.automaton.ends]
        self.names = self._names_by_state()

    def _names_by_state(self) -> list[tuple[int, ...]]:
        """For every state the phrases that its longest sequence ends with; a match has those that fit its length."""
        own: dict[int, list[int]] = {}
        for number, words in enumerate(self.phrases):
            state = 0
            for word in words:
                state = self.automaton.next[state][word]
            own.setdefault(state, []).append(number)
        names: list[tuple[int, ...]] = [()] * len(self.automaton.link)
        for state in sorted(range(1, len(names)), key=self.automaton.length.__getitem__):
            names[state] = names[self.automaton.link[state]] + tuple(own.get(state, ()))
        return names

    def scan(self, text: bytes) -> Found:
        found, chains = Found(), [[] for _ in self.sizes]
        state = length = 0
        before = -1
        for words in words_of(text):
            for place, new_state, new_length in self.automaton.statistics(words, state, length):
                place += found.n_words
                if length >= MIN_MATCH and (place != before + 1 or new_length <= length):
                    self._chain(found, chains, before + 1, state, length)
                state, length, before = new_state, new_length, place
                for name in self.names[state]:
                    size = len(self.phrases[name])
                    if size <= length:
                        found.names.append((place + 1 - size, name))
            found.n_words += len(words)
            if before != found.n_words - 1:  # the last word ends every sequence
                if length >= MIN_MATCH:
                    self._chain(found, chains, before + 1, state, length)
                state = length = 0
        if length >= MIN_MATCH:
            self._chain(found, chains, before + 1, state, length)
        for notice, open_chains in enumerate(chains):
            for chain in open_chains:
                self._close(found, notice, chain)
        return found

    def _chain(self, found: Found, chains: list[list[Chain]], end: int, state: int, length: int) -> None:
        """Adds a sequence that ends before word `end` to the chain of each notice that it continues best."""
        places: dict[int, list[int]] = {}
        for notice, place in self.ends[state]:
            places.setdefault(notice, []).append(place)
        for notice, ends in places.items():
            live = []
            for chain in chains[notice]:
                if end - length - chain.end > MAX_GAP:
                    self._close(found, notice, chain)
                else:
                    live.append(chain)
            chains[notice] = live
            best, gain, to = None, 0, ends[0]
            for chain in live:
                for place in ends:
                    more = min(length, end - chain.end, place - chain.place)
                    if more > 0 and place - length - chain.place <= MAX_GAP and chain.covered + more > gain:
                        best, gain, to = chain, chain.covered + more, place
            if best is None:
                live.append(Chain(end - length, end, to, length))
            else:
                best.end, best.place, best.covered = end, to, gain

    def _close(self, found: Found, notice: int, chain: Chain) -> None:
        cover = chain.covered / self.sizes[notice]
        if cover >= MIN_COVER:
            found.notices.append((notice, chain.start, chain.end, cover))


_RESULT = ("doc_id long, n_words long, names array<struct<word: long, label: string>>, "
           "notices array<struct<label: string, first_word: long, end_word: long, cover: double>>")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """doc_id, n_words, names and notices of every document.

    names has the first word and the label of every place of a licence's name;
    notices the words (end exclusive) that each notice found covers, and the
    covered share of the notice. Words count from 0. phrases maps names to
    labels, notices labels to texts.

    docs needs doc_id and text; other columns are ignored. A null or empty text
    has no words. An empty table gives an empty result.
    """
    bounded_text_batches(docs.sparkSession)
    phrases, notices = phrases or PHRASES, notices or NOTICES
    key = ("licenses", tuple(phrases.items()), tuple(notices.items()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = worker_state(key, lambda: LicenseScanner(phrases, notices))
        for batch in batches:
            rows = [scanner.scan(t or b"") for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([r.n_words for r in rows], pa.int64()),
                pa.array([[{"word": w, "label": scanner.phrase_labels[n]} for w, n in r.names] for r in rows],
                         pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
                pa.array([[{"label": scanner.labels[n], "first_word": a, "end_word": b, "cover": c}
                           for n, a, b, c in sorted(r.notices, key=lambda n: n[1:3])] for r in rows],
                         pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                             ("end_word", pa.int64()), ("cover", pa.float64())])))],
                ["doc_id", "n_words", "names", "notices"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(scan, _RESULT)
