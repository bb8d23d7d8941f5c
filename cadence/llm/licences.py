"""Licence notices in texts, whole or in part.

All templates together form one suffix automaton over words: its states are
the sets of places where the same run of words ends. A text is read once, word
by word, and at each word the automaton knows the longest run of words up to
there that occurs in any template. A short template such as ``mit license`` is
found wherever that run ends with it. For notices that were cut or edited,
long runs are chained: those that follow one another both in the text and in
the template cover a part of it. Dynamic programming over all places of a run
finds the best chain, and a notice counts when enough is covered.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import worker_store

RUN = 4  # words that a run must have to take part in a chain
GAP = 12  # words of the text that may lie between two runs of a chain
COVERED = 0.7  # share of a notice that must be covered

# Names that stand for a licence wherever they occur.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

# Notices by which works are put under a licence.
NOTICES = (
    ("licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license "
     "you may obtain a copy of the license at http www apache org licenses license 2 0", "apache"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
     "files the software to deal in the software without restriction including without limitation the rights to use copy modify "
     "merge publish distribute sublicense and or sell copies of the software", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following "
     "conditions are met", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license "
     "as published by the free software foundation", "gpl"),
    ("this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license "
     "as published by the free software foundation", "lgpl"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license "
     "as published by the free software foundation", "agpl"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl"),
    ("this work is licensed under a creative commons attribution 4 0 international license", "cc-by"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
)

_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")

FOUND = "id bigint, n_words bigint, phrases array<struct<label:string,start:bigint>>, " \
        "notices array<struct<label:string,start:bigint,end:bigint,covered:double>>"


class TemplateAutomaton:
    """A suffix automaton of several word sequences."""

    def __init__(self, phrases: tuple[tuple[str, str], ...], notices: tuple[tuple[str, str], ...]):
        self.word: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, set[int]]] = [{}]  # notice -> where in it a state's runs end
        self.notices = [(len(text.split()), label) for text, label in notices]
        for i, (text, _) in enumerate(notices):
            state = 0
            for at, word in enumerate(text.split()):
                state = self._add(state, self.word.setdefault(word.encode(), len(self.word)))
                self.ends[state].setdefault(i, set()).add(at + 1)
        final = []
        for text, label in phrases:
            state = 0
            for word in text.split():
                state = self._add(state, self.word.setdefault(word.encode(), len(self.word)))
            final.append((text, label))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            above = self.ends[self.link[state]]
            for i, places in self.ends[state].items():
                above[i] = above.get(i, set()) | places
        # The phrases that a state's runs end with, each with the words that the run must have.
        own = defaultdict(list)
        for text, label in final:
            state = 0
            for word in text.split():
                state = self.next[state][self.word[word.encode()]]
            own[state].append((len(text.split()), label))
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.phrases[state] = own[state] + self.phrases[self.link[state]]

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, before: int, word: int) -> int:
        """The state for the runs that end with word after before, parted from longer ones if need be."""
        old = self.next[before][word]
        if self.length[old] == self.length[before] + 1:
            return old
        new = self._state(self.length[before] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = new
        while before >= 0 and self.next[before].get(word) == old:
            self.next[before][word] = new
            before = self.link[before]
        return new

    def _add(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def scan(self, text: bytes | None) -> tuple[int, list, list]:
        """The number of words of a text, the phrases in it, and the notices that are covered in part."""
        words = _WORDS.findall((text or b"").lower())
        phrases, runs = [], []
        state = length = 0
        before = -2
        moves, link, known = self.next, self.link, self.phrases
        for at, word in enumerate(map(self.word.get, words)):
            if word is None:
                continue
            if at != before + 1 or word not in moves[state]:
                if length >= RUN:
                    runs.append((before + 1 - length, before + 1, state))
                if at != before + 1:
                    state = length = 0
                while state and word not in moves[state]:
                    state = link[state]
                    length = self.length[state]
            before = at
            state = moves[state].get(word, 0)
            length = length + 1 if state else 0
            for needed, label in known[state]:
                if length >= needed:
                    phrases.append((label, at + 1 - needed))
        if length >= RUN:
            runs.append((before + 1 - length, before + 1, state))
        return len(words), phrases, self._chained(runs, len(words))

    def _chained(self, runs: list[tuple[int, int, int]], n_words: int) -> list[tuple[str, int, int, float]]:
        """The notices in a text: label, start, end and the share of the notice that is covered.

        Each run may stand at several places of a notice and continues the
        earlier run that leaves most of it covered. Of notices that have most
        of their words in common, the best covered one stays.
        """
        chains = []
        recent: defaultdict[int, list] = defaultdict(list)
        for start, end, state in runs:
            for i, places in self.ends[state].items():
                near = recent[i] = [chain for chain in recent[i] if start - chain[1] <= GAP]
                near += [(at, end, *max([(end - start, start), *(
                    (covered + min(end - max(start, before), at - upto), first) for upto, before, covered, first in near if upto < at)])) for at in places]
                chains += [(min(1.0, covered / self.notices[i][0]), covered, -first, end, self.notices[i][1]) for _, _, covered, first in near[-len(places):]]
        found, taken = [], bytearray(n_words)
        for share, _, first, end, label in sorted(chains, reverse=True):
            if 2 * taken.count(1, -first, end) <= end + first:
                taken[-first:end] = b"\1" * (end + first)
                found.append((label, -first, end, share))
        return sorted(found)


def _scanned(batches: Iterator[pa.RecordBatch], phrases: tuple, notices: tuple) -> Iterator[pa.RecordBatch]:
    store = worker_store()
    if ("licences", phrases, notices) not in store:
        store["licences", phrases, notices] = TemplateAutomaton(phrases, notices)
    scan = store["licences", phrases, notices].scan
    phrase = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
    notice = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())]))
    for batch in batches:
        found = [scan(text) for text in batch.column(1).cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([n for n, _, _ in found], pa.int64()),
            pa.array([[{"label": a, "start": b} for a, b in p] for _, p, _ in found], phrase),
            pa.array([[dict(zip(("label", "start", "end", "covered"), x)) for x in c] for _, _, c in found], notice),
        ], ["id", "n_words", "phrases", "notices"])


def licence_spans(docs: DataFrame, id_column: str, text_column: str, phrases: tuple[tuple[str, str], ...] = PHRASES,
                  notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """Scan every text for licences.

    Returns ``id, n_words, phrases, notices`` for every row. phrases lists each
    place where one stands, with its first word counted from 0; notices lists
    every chain with its span and the share of the notice that it covers, but for
    those that mostly lie in a better one, so callers choose what is enough
    (COVERED by default in the jobs). NULL and empty texts have neither.
    Repeated rows are each scanned.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(partial(_scanned, phrases=phrases, notices=notices), FOUND)
