"""Language identification: known words first, character n-grams for the others.

Learning counts the words and the character n-grams of each language in a
bounded number of labelled texts. A text's score for a language is the mean log
frequency of its words there; a word that was never seen takes the mean of its
longest character n-grams that were.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm.common import read_documents
from vitalis.session import ensure_checkpoint_dir

LONGEST = 5
TOKEN = re.compile(r"[^\W\d_]+")
UNDECIDED = "und"


@dataclass
class LanguageModel:
    """Log frequencies by language of known words, and of n-grams by their length."""

    languages: list[str]
    words: dict[str, tuple[float, ...]]
    grams: dict[int, dict[str, tuple[float, ...]]]


def log_frequencies(counts: pd.DataFrame, key: str, languages: list[str]) -> dict[str, tuple[float, ...]]:
    """Smoothed log share of each key within each language."""
    if counts.empty:
        return {}
    table = counts.pivot(index=key, columns="lang", values="n").reindex(columns=languages).fillna(0) + 0.5
    shares = np.log(table / table.sum())
    return dict(zip(shares.index, map(tuple, shares.to_numpy().tolist())))


def learn(
    labelled: DataFrame, per_language: int = 2000, max_words: int = 30_000, max_grams: int = 20_000
) -> LanguageModel:
    """Fit a model on at most about ``per_language`` texts of each language.

    The texts are drawn by the hash of their content, evenly over the table.
    ``max_words`` and ``max_grams`` (per n-gram length) bound what is kept: the
    most frequent ones. Rows without a language or text teach nothing.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {})
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, min(1.0, per_language / n)).otherwise(share)
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    word = F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")
    counts = drawn.select("lang", word).where("word <> ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.checkpoint()

    def best(table: DataFrame, key: str, most: int) -> pd.DataFrame:
        top = table.groupBy(key).agg(F.sum("n").alias("all")).orderBy(F.desc("all"), key).limit(most)
        return table.join(top, key).select("lang", key, "n").toPandas()

    # A word seen once says less than its n-grams do.
    words = best(counts.where("n > 1"), "word", max_words)
    at = lambda size: F.sequence(F.lit(1), F.length("word") - size + 1)
    pieces = F.flatten(F.array(*[
        F.when(F.length("word") >= size, F.transform(at(size), lambda i, size=size: F.substring("word", i, F.lit(size))))
        .otherwise(F.array().cast("array<string>"))
        for size in range(1, LONGEST + 1)
    ]))
    grams = counts.select("lang", F.explode(pieces).alias("gram"), "n").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    grams = grams.checkpoint()
    tables = {
        size: log_frequencies(best(grams.where(F.length("gram") == size), "gram", max_grams), "gram", languages)
        for size in range(1, LONGEST + 1)
    }
    return LanguageModel(languages, log_frequencies(words, "word", languages), tables)


class WordScores(dict):
    """Numbers each word on first sight and keeps its scores; starts anew when full."""

    def __init__(self, model: LanguageModel, most: int = 400_000):
        super().__init__()
        self.model, self.most = model, most
        self.table = array("f")
        self.floor = (math.log(1e-9),) * len(model.languages)

    def __missing__(self, word: str) -> int:
        scores = self.model.words.get(word) or self.back_off(word)
        self[word] = at = len(self)
        self.table.extend(scores)
        return at

    def back_off(self, word: str) -> tuple[float, ...]:
        for size in range(min(LONGEST, len(word)), 0, -1):
            known = self.model.grams.get(size, {})
            found = [known[g] for i in range(len(word) - size + 1) if (g := word[i : i + size]) in known]
            if found:
                return tuple(sum(x) / len(found) for x in zip(*found))
        return self.floor

    def knows(self, word: str) -> bool:
        """Whether the word or any of its n-grams was seen in learning."""
        return word in self.model.words or self.back_off(word) is not self.floor

    def mean(self, words: list[str]) -> np.ndarray:
        """The words' mean score for each language."""
        if len(self) > self.most:
            self.clear()
            self.table = array("f")
        ids = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        return np.frombuffer(self.table, dtype=np.float32).reshape(-1, len(self.floor))[ids].mean(axis=0, dtype=np.float64)


def identify(text: str | None, scores: WordScores, seen_only: bool = False) -> tuple[str, float]:
    """The most likely language of a whole text and its share of the likelihood.

    With ``seen_only``, a text of which learning saw no word and no n-gram is undecided.
    """
    words = TOKEN.findall((text or "").lower())
    if not scores.model.languages or not any(c.isalpha() for w in words for c in w):
        return UNDECIDED, 0.0
    if seen_only and not any(map(scores.knows, words)):
        return UNDECIDED, 0.0
    mean = scores.mean(words)
    odds = np.exp(mean - mean.max())
    return scores.model.languages[int(mean.argmax())], float(1 / odds.sum())


def predictor(spark: SparkSession, model: LanguageModel, seen_only: bool = False):
    """A column function from a text to a struct of lang_pred and score."""
    held = spark.sparkContext.broadcast(model)  # bounded by the model's parameters

    @F.pandas_udf("lang_pred string, score double")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(held.value)
        for part in texts:
            yield pd.DataFrame([identify(t, scores, seen_only) for t in part], columns=["lang_pred", "score"])

    return run


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1), from nothing but the text.

    A text that is null or has no letter is ``und`` with score 0; so is every
    text when the model has learned no language. A letter script that was never
    seen gives even scores. Ties go to the language first in the alphabet.
    Columns of the same names are replaced.
    """
    found = predictor(docs.sparkSession, model)(F.col("text"))
    return docs.withColumn("score", found).withColumns(
        {"lang_pred": F.col("score")["lang_pred"], "score": F.col("score")["score"]}
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the ids on which a model is judged, not taught."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with whether its label was held out."""
    docs = read_documents(spark, data_dir)
    model = learn(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    return predict(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose language can't be told; the others keep all columns.

    It can't be told of a text without letters, or in a script that no label covers.
    The model learns from the labels of these documents themselves. Without any
    label nothing can be told apart, and every text with a letter stays.
    """
    model = learn(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(predictor(spark, model, seen_only=True)(F.col("text"))["lang_pred"] != UNDECIDED)
