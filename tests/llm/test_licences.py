import re
from random import Random

from pyspark.sql import functions as F

from vitalis.llm import licences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    found = [(i, label) for p, label in licences.PHRASES.items() for i in range(len(words))
             if words[i : i + len(p.split())] == p.split()]
    at = [i for i, _ in found]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_equal_brute_force(documents):
    rng = Random(5)
    parts = ["GNU general", "public-license", "Apache", "License", "MIT", "license\n", "CC", "by", "é", "mit license", "x", "ÀMIT"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(150)] + [None, "", "...", "word " * 30_000]
    docs = documents(texts).withColumns({"labels": F.lit(1), "n_words": F.lit("x")})
    for row, text in zip(licences.scan_licences(docs).orderBy("doc_id").collect(), texts, strict=True):
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == brute(text), text
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
    assert licences.scan_licences(docs.limit(0)).count() == 0


def test_changed_notices_are_found_and_prose_is_not():
    index = licences.build_index()
    notice = next(text for label, text in licences.NOTICES if label == "bsd")
    changed = notice.replace("source and binary", "any form, source or binary").replace("following", "below")
    assert licences.scan(f"Some words before. {changed}: more words", index)["labels"] == "bsd"
    prose = "Permission to use the hall is granted by the office, and this software is under review."
    assert licences.scan(prose, index)["labels"] == ""


def test_automaton_runs_equal_brute_force():
    rng = Random(7)
    for _ in range(100):
        lists = [[rng.randrange(3) for _ in range(rng.randint(1, 9))] for _ in range(3)]
        automaton = licences.NoticeAutomaton(lists)
        words = [rng.randrange(4) for _ in range(15)]
        longest = []
        for end in range(len(words)):
            sizes = [n for n in range(1, end + 2) if any(
                words[end - n + 1 : end + 1] == x[i : i + n] for x in lists for i in range(len(x) - n + 1))]
            longest.append(max(sizes, default=0))
        expected = [(i, n) for i, n in enumerate(longest) if n >= 2 and (i + 1 == len(words) or longest[i + 1] <= n)]
        assert [(end, size) for end, size, _ in automaton.runs(words, 2)] == expected


def test_neighbouring_licences_are_told_apart():
    index = licences.build_index()
    attribution = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    for text, labels in [
        (attribution.format(""), "cc-by"), (attribution.format("-NonCommercial-NoDerivatives"), "cc-by-nc-nd"),
        ("This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
         "License as published by the Free Software Foundation, either version 3 of the License, or any later version.", "lgpl"),
        ("It was released under the MIT banner at a fair.", ""), ("Released under the MIT License.", "mit"),
    ]:
        assert licences.scan(text, index)["labels"] == labels, text


def test_every_place_of_a_notice_is_listed():
    index = licences.build_index()
    found = licences.scan("Released under the MIT License. Some code follows here. " * 500, index)
    assert found["notice_spans"] == ",".join(f"mit:{k * 9}:{k * 9 + 5}" for k in range(500))
