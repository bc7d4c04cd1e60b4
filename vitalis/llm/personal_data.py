"""Personal data in texts: exact patterns, and a trained tagger for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and telephone
numbers of the usual form. The tagger is trained on labelled spans and also
finds other forms (a number without its country code, a key in quotes). It reads
every character in overlapping windows; each character's tag comes from the
window in which it stands furthest from the edge.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm import tagger
from vitalis.llm.common import read_documents, slices

# An address is [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+; it is found from its @, which takes linear time in any text.
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
PATTERNS = {
    "email": re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = [*PATTERNS, "secret"]
# Every kind has one of these in it, so a window without any can't hold a span.
NEEDED = re.compile(r"[0-9@]")
WINDOW, OVERLAP, SHORTEST = 128, 32, 7
# Characters of each text that the tagger is trained on.
PASSAGE = 4_000

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def is_valid(kind: str, found: str) -> bool:
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "ip":
        return all(len(x := part.lstrip("0")) <= 3 and int(x or 0) <= 255 for part in found.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, the leftmost first; each reaches as far to the left as no other has taken."""
    free = 0
    for m in PATTERNS["email"].finditer(text):
        before = text[max(free, text.rfind("@", free, m.start()) + 1) : m.start()]
        mailbox = len(before) - len(before.rstrip(MAILBOX))
        if mailbox:
            yield m.start() - mailbox, m.end()
            free = m.end()


def pattern_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, by start and then kind."""
    found = [(start, 0, "email", end) for start, end in email_spans(text)]
    for order, kind in enumerate(PATTERNS):
        if kind != "email":
            found += [(m.start(), order, kind, m.end()) for m in PATTERNS[kind].finditer(text) if is_valid(kind, m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def example(rng: np.random.Generator) -> tuple[str, str | None]:
    """A made-up piece of text and its kind; None for numbers that are no personal data."""
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    pick = lambda x: x[rng.integers(len(x))]
    word = lambda: "".join(pick("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.integers(2, 9)))
    kind = pick([*KINDS, None, None])
    if kind == "email":
        return f"{pick([word(), word() + '.' + word(), word() + digits(2), '.' + digits(2)])}@{word()}{pick(['', digits(1)])}.{pick(['com', 'org', 'example.com', 'de'])}", kind
    if kind == "ip":
        return ".".join(str(x) for x in rng.integers(0, 256, 4)), kind
    if kind == "card":
        return pick(["", " ", "-"]).join(digits(4) for _ in range(4)), kind
    if kind == "phone":
        area, rest = digits(3), f"{digits(3)}-{digits(4)}"
        return pick([f"+1 ({area}) {rest}", f"({area}) {rest}", f"{area}-{rest}", f"+{digits(2)} {digits(3)} {digits(7)}"]), kind
    if kind == "secret":
        return "".join(pick("0123456789abcdef") for _ in range(rng.integers(16, 41))), kind
    return pick([digits(1), digits(2), digits(4), f"{digits(1)}.{digits(1)}", f"20{digits(2)}-0{digits(1)}-1{digits(1)}",
                 f"{digits(2)}:{digits(2)}", f"{digits(1)},{digits(3)}", f"@{word()}", f"{digits(3)}%"]), None


def labelled_windows(plain: list[str], count: int, steps: int = 64, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Windows of text with made-up examples set in, as classes and tags (0: none, else kind + 1)."""
    rng = np.random.default_rng(seed)
    plain = [t for t in plain if len(t) > steps and not NEEDED.search(t)] or ["a text of plain words and nothing else in it. " * 4]
    x, tags = np.empty((count, steps), dtype=np.int64), np.zeros((count, steps), dtype=np.int64)
    for row in range(count):
        text = plain[rng.integers(len(plain))]
        at = rng.integers(len(text) - steps + 1)
        around, (piece, kind) = text[at : at + steps], example(rng)
        start = int(rng.integers(0, steps - 8))
        open_, close = " " if rng.random() < 0.8 or kind != "email" else "", " "
        if kind == "secret":
            open_, close = [(' token = "', '" '), (" password=", " "), (" key: ", "\n")][rng.integers(3)]
        whole = around[:start] + open_ + piece + close + around[start:]
        cut = int(rng.integers(0, max(1, min(len(whole) - steps, start) + 1)))
        x[row] = tagger.classes(whole[cut : cut + steps])
        begin = start + len(open_) - cut
        if kind:
            tags[row, max(0, begin) : max(0, begin + len(piece))] = KINDS.index(kind) + 1
    return x, tags


def tagged_spans(texts: list[str], weights: dict[str, np.ndarray]) -> list[list[Span]]:
    """Spans that the tagger finds in each text."""
    stride, places = WINDOW - OVERLAP, []
    for k, text in enumerate(texts):
        for at in sorted({s for m in NEEDED.finditer(text) for s in (m.start() // stride, (m.start() - OVERLAP) // stride) if s >= 0}):
            places.append((k, at * stride))
    found: list[list[Span]] = [[] for _ in texts]
    if not places:
        return found
    x = np.full((len(places), WINDOW), 32, dtype=np.int64)
    for row, (k, at) in enumerate(places):
        part = tagger.classes(texts[k][at : at + WINDOW])
        x[row, : len(part)] = part
    tags = np.concatenate([tagger.decode(x[i : i + 4096].T, weights).T for i in range(0, len(x), 4096)])
    # Of two overlapping windows each gives its half of the overlap; runs then join over the seam.
    runs: list[tuple[int, int, int, int]] = []
    for row, (k, at) in enumerate(places):
        first = OVERLAP // 2 if at else 0
        own = tags[row, first : WINDOW - OVERLAP // 2]
        edge = np.flatnonzero(np.diff(own, prepend=-1, append=-1))
        for a, b in zip(edge, edge[1:]):
            if own[a]:
                begin, end = at + first + int(a), min(at + first + int(b), len(texts[k]))
                if runs and runs[-1][0] == k and runs[-1][1] == own[a] and runs[-1][3] == begin:
                    runs[-1] = (k, int(own[a]), runs[-1][2], end)
                else:
                    runs.append((k, int(own[a]), begin, end))
    for k, tag, begin, end in runs:
        kind = KINDS[tag - 1]
        # Only the check sum tells a card number from any other number of its length.
        if end - begin >= SHORTEST and NEEDED.search(texts[k], begin, end) and (kind != "card" or is_valid(kind, texts[k][begin:end])):
            found[k].append((kind, begin, end))
    return found


def apart_from(base: list[Span], more: list[Span]) -> list[Span]:
    """The spans of ``more`` that touch none of ``base``, which is sorted by start."""
    starts = [start for _, start, _ in base]
    reach = [0, *accumulate((end for _, _, end in base), max)]
    return [span for span in more if reach[bisect_left(starts, span[2])] <= span[1]]


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, counts of the pattern spans, a digest of them, and all spans of every row.

    The tagger adds spans of seven characters or more that touch no pattern span.
    A null text counts as empty. Positions are in code points. Repeated rows stay,
    and no rows give none. Other columns are not read.
    """
    held = docs.sparkSession.sparkContext.broadcast(weights)  # a few thousand numbers

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in chain.from_iterable(map(slices, batches)):
            texts, rows = [t or "" for t in batch["text"]], []
            for text, more in zip(texts, tagged_spans(texts, held.value)):
                base = pattern_spans(text)
                spans = sorted(base + apart_from(base, more), key=lambda s: (s[1], KINDS.index(s[0])))
                kinds = [s[0] for s in base]
                rows.append((*map(kinds.count, PATTERNS), hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)))
            found = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in PATTERNS), "base_sha256", "spans"])
            found.insert(0, "doc_id", batch["doc_id"].array)
            yield found

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in PATTERNS)
    return docs.mapInPandas(run, f"doc_id {kind}, {counts}, base_sha256 string, spans string")


def train_tagger(docs: DataFrame, texts: int = 200, windows: int = 8000) -> dict[str, np.ndarray]:
    """Weights learned from made-up examples set into passages of at most ``texts`` of the given texts.

    Texts and passages are drawn by hash, so neither the order of rows nor a
    text's length decides which are taken.
    """
    draw = F.xxhash64("text")
    passage = F.substring("text", F.pmod(draw, F.greatest(F.char_length("text") - PASSAGE, F.lit(1))).cast("int") + 1, F.lit(PASSAGE))
    drawn = docs.where("text is not null").select(draw.alias("draw"), passage.alias("passage")).orderBy("draw").limit(texts)
    plain = [r.passage for r in drawn.collect()]
    return tagger.train(*labelled_windows(plain, windows), kinds=len(KINDS) + 1)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    docs = read_documents(spark, data_dir)
    return find_personal_data(docs, train_tagger(docs))
