"""Shared pieces: reading documents, binding a value once in an expression, word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space: the only characters that end a word.
SPACE = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Jobs planned inside give back their shuffle files as they end.

    Otherwise the files stay until the driver next collects its garbage, and an
    operator of many small jobs fills the executors' disks. Only for results
    that are checkpointed or used once: a second use computes its shuffles anew.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text, split at ASCII white space; null gives an empty array."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Texts are hashed in slices of about so many bytes, which bounds the memory of a very long one.
_SLICE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers 0 to size - 1 modulo 2 ** 64, and their inverses."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _slices(raw: bytes) -> Iterator[bytes]:
    """Pieces of about a slice's length that end where a word ends."""
    at = 0
    while at < len(raw):
        end = at + _SLICE
        while end < len(raw) and not _IS_SPACE[raw[end]]:
            end += 1
        yield raw[at:end]
        at = end


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, A-Z lower-cased; equal words have equal hashes in every process.

    Words are the runs of UTF-8 bytes between ASCII white space, which are the
    runs of characters between it. A word's hash is a polynomial of its bytes,
    taken from running sums over the text.
    """
    found = []
    for piece in _slices(text.encode("utf-8", "surrogatepass").lower()):
        raw = np.frombuffer(b" " + piece + b" ", dtype=np.uint8)
        space = _IS_SPACE[raw]
        edge = np.flatnonzero(space[1:] != space[:-1])
        before, last = edge[::2], edge[1::2]
        power, inverse = _powers(1 << (len(raw) - 1).bit_length())
        sums = np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[: len(raw)])
        found.append(mix((sums[last] - sums[before]) * inverse[before] + (last - before).astype(np.uint64)))
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def shingle_hashes(words: np.ndarray, length: int = 5) -> np.ndarray:
    """A hash for each run of ``length`` words; a shorter text counts as one run, no words as none."""
    length = min(length, len(words))
    if not length:
        return words
    out = np.full(len(words) - length + 1, length, dtype=np.uint64)
    for k in range(length):
        out += words[k : k + len(out)] * _powers(16)[0][k + 1]
    return mix(out)


def slices(batch: pd.DataFrame, chars: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Parts of a batch with about ``chars`` characters of text each, so that work space stays bounded."""
    part = batch["text"].str.len().fillna(0).cumsum() // chars
    for _, rows in batch.groupby(part.to_numpy(), sort=False):
        yield rows


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """For each value, whether it is in the sorted array."""
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def shingle_set(text: str | None, length: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes of a whole text; null gives an empty set."""
    return np.unique(shingle_hashes(word_hashes(text or ""), length))
