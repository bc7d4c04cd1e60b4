"""Licence notices in texts: exact phrases, and passages matched against known notices.

The notices form one suffix automaton over words. A text streams through it and
yields, for every word, the longest run ending there that stands in some notice.
Long runs are then chained in notice order, and a chain that covers most of a
notice marks it as found, also when words were changed, added or left out.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from vitalis.llm.common import read_documents

# Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The Creative Commons licences that add conditions, by label and name.
WITH_CONDITIONS = {
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
# The licences of the GNU family whose notices differ from the general one in a word, by label and name.
GNU_FAMILY = {"gpl": "GNU General Public License", "lgpl": "GNU Lesser General Public License", "agpl": "GNU Affero General Public License"}
# Notices of fewer words must stand whole.
SHORT_NOTICE = 20

# Standard notices by label.
NOTICES = [
    *[(label, f"This work is licensed under the {name}, version 3.") for label, name in GNU_FAMILY.items()],
    *[(label, f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
              "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
      for label, name in GNU_FAMILY.items()],
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License. You may obtain a copy of the License at"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
               "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    *[(label, f"This work is licensed under a Creative Commons {name} 4.0 International License.") for label, name in WITH_CONDITIONS.items()],
    *[(label, f"Licensed under {label.replace('-', ' ')} 4.0.") for label in WITH_CONDITIONS],
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
]

# ASCII letters lower-cased; every other ASCII character but digits ends a word.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def fold_words(text: str | None) -> list[bytes]:
    """Words of ASCII letters, digits and any non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class NoticeAutomaton:
    """Suffix automaton of several word lists; each state knows where its runs end in every list."""

    def __init__(self, notices: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # list number -> position of the first such end
        for words in notices:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for k, words in enumerate(notices):
            last = 0
            for at, word in enumerate(words):
                last = state = self.next[last][word]
                while state > 0 and k not in self.ends[state]:
                    self.ends[state][k] = at
                    state = self.link[state]

    def _add(self, size: int, link: int, edges: dict[int, int]) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.size.append(size)
        self.ends.append({})
        return len(self.size) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after ``word`` that holds no run longer than the one just read."""
        old = self.next[state][word]
        if self.size[old] == self.size[state] + 1:
            return old
        new = self._add(self.size[state] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.size[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def runs(self, words: list[int], shortest: int) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of each run of at least ``shortest`` words that can't be extended."""
        state = size = 0
        for at, word in enumerate(words):
            if word not in self.next[state] and size >= shortest:
                yield at - 1, size, state
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.size[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
        if size >= shortest:
            yield len(words) - 1, size, state

    def places(self, state: int, size: int, shortest: int) -> dict[int, tuple[int, int]]:
        """For each list that holds the run, or an end of it: (end there, length)."""
        found: dict[int, tuple[int, int]] = {}
        while size >= shortest:
            for k, at in self.ends[state].items():
                found.setdefault(k, (at, size))
            state = self.link[state]
            size = self.size[state]
        return found


@dataclass
class NoticeIndex:
    vocabulary: dict[bytes, int]
    automaton: NoticeAutomaton
    labels: list[str]
    sizes: list[int]
    phrases: list[tuple[list[int], str]]


def build_index(notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES) -> NoticeIndex:
    vocabulary: dict[bytes, int] = {}
    number = lambda text: [vocabulary.setdefault(w, len(vocabulary)) for w in fold_words(text)]
    numbered = [number(text) for _, text in notices]
    named = [(number(phrase), label) for phrase, label in phrases.items()]
    return NoticeIndex(vocabulary, NoticeAutomaton(numbered), [x for x, _ in notices], [len(x) for x in numbered], named)


def chains(runs: list[tuple[int, int, int]], size: int, slack: int, least: float) -> list[tuple[int, int, int]]:
    """Chains of runs that cover at least ``least`` notice words: (covered, start, end) each.

    ``runs`` has (text start, notice start, length) in text order; between two
    runs of a chain, text and notice may each skip at most ``slack`` words.
    """
    done = []
    for start, at, length in runs:
        covered, first = length, start
        for s, a, n, c, f in reversed(done):
            if start - (s + n) > slack + size:
                break
            if a + n <= at <= a + n + slack and s + n <= start <= s + n + slack and c + length > covered:
                covered, first = c + length, f
        done.append((start, at, length, covered, first))
    return [(covered, first, start + length) for start, _, length, covered, first in done if covered >= least]


def best_per_passage(found: list[tuple[int, float, int, int, str]]) -> list[tuple[int, float, int, int, str]]:
    """Of notices (covered, share, start, end, label) that overlap in the text, the one that covers most."""
    kept: list[tuple[int, int, tuple]] = []
    for notice in sorted(found, key=lambda x: (-x[0], -x[1], x[2:])):
        start, end = notice[2:4]
        at = bisect_left(kept, (start,))
        if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or kept[at][0] >= end):
            kept.insert(at, (start, end, notice))
    return [notice for *_, notice in kept]


def scan(text: str | None, index: NoticeIndex, shortest: int = 4, coverage: float = 0.7) -> dict:
    """Phrases and notices of one whole text.

    A notice counts as found when chained runs of at least ``shortest`` words
    cover ``coverage`` of it; a short one must stand whole, as a single word may
    name another licence. Where several notices fit one passage, the one that
    covers most counts. ``notice_spans`` lists every place. The score is the best
    covered share of any found notice, at least 0.5 where a phrase stands. A null
    or empty text has none.
    """
    words = fold_words(text)
    ids = np.fromiter(map(index.vocabulary.get, words, [-1] * len(words)), dtype=np.int32, count=len(words))
    starts, labels = [], set()
    for phrase, label in index.phrases:
        at = np.flatnonzero(ids == phrase[0])
        at = at[at + len(phrase) <= len(ids)]
        for k, word in enumerate(phrase[1:], 1):
            at = at[ids[at + k] == word]
        if len(at):
            labels.add(label)
            starts += at.tolist()
    found, spans, score = set(labels), [], 0.5 if labels else 0.0
    edge = np.flatnonzero(np.diff(np.concatenate(([False], ids >= 0, [False]))))
    hits: dict[int, list[tuple[int, int, int]]] = {}
    for first, last in zip(edge[::2], edge[1::2]):
        if last - first >= shortest:
            for end, size, state in index.automaton.runs(ids[first:last].tolist(), shortest):
                for k, (at, length) in index.automaton.places(state, size, shortest).items():
                    hits.setdefault(k, []).append((int(first) + end - length + 1, at - length + 1, length))
    places = []
    for k, runs in hits.items():
        size = index.sizes[k]
        for covered, start, end in chains(runs, size, slack=5, least=size if size < SHORT_NOTICE else coverage * size):
            places.append((covered, min(1.0, covered / size), start, end, index.labels[k]))
    for _, share, start, end, label in best_per_passage(places):
        found.add(label)
        spans.append(f"{label}:{start}:{end}")
        score = max(score, share)
    return {
        "n_words": len(words), "n_base": len(starts),
        "first_word": min(starts, default=None), "last_word": max(starts, default=None),
        "base_labels": ",".join(sorted(labels)), "labels": ",".join(sorted(found)), "score": float(score),
        "notice_spans": ",".join(spans),
    }


SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, notice_spans string")


def scan_licences(docs: DataFrame) -> DataFrame:
    """doc_id and the licence findings of every row; see :func:`scan`. Other columns are not read."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = build_index()
        names = [x.split()[0] for x in SCHEMA.split(", ")]
        for batch in batches:
            found = pd.DataFrame([scan(t, index) for t in batch["text"]], columns=names)
            found[["first_word", "last_word"]] = found[["first_word", "last_word"]].astype("Int64")
            found.insert(0, "doc_id", batch["doc_id"].array)
            yield found

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(run, f"doc_id {kind}, {SCHEMA}")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of all documents."""
    return scan_licences(read_documents(spark, data_dir))
