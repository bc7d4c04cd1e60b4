"""Quality rules as a cascade: cheap rules that reject much run first.

Every rule is a Column that is true for a text to reject. A sample gives each
rule's cost (seconds) and the share of texts it rejects; rules are then nested
by rejection per cost, so a rejected text skips the rules behind. The order
changes the run time only: a text is kept when no rule rejects it.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm.common import let, read_documents, words_of
from vitalis.session import ensure_checkpoint_dir

WINDOW = 5


def repeated_words(words: Column) -> Column:
    """How many words stand in a five-word window that the text has at least twice."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(placed, lambda s: F.filter(
            F.transform(s, lambda x, k: F.when(
                (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]), x["i"])),
            lambda i: i.isNotNull()))
        # Each window adds the words up to the next repeated window, five at most.
        return let(F.sort_array(twice), lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda a, b: a + b))

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
    )
    count = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW, count).otherwise(0)


def measures(text: Column) -> Column:
    """Counts of one text as a struct; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
    ))
    line_counts = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ))
    return F.struct(
        counts.alias("words"), line_counts.alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )


def default_rules() -> dict[str, Column]:
    """Rules over a measured text: true means reject.

    The thresholds are well beyond ordinary prose: one symbol per ten words,
    three repeated lines in ten, words of 2 to 20 characters on average, and no
    text that is mostly capitals or mostly exclamation marks.
    """
    n = F.col("n_words")
    letters = F.regexp_count("text", F.lit(r"\p{L}"))
    return {
        "symbols": F.col("n_symbols") * 10 > n,
        "repeated_lines": F.col("n_dup_lines") * 10 > F.col("n_lines") * 3,
        "word_length": (F.col("word_chars") < n * 2) | (F.col("word_chars") > n * 20),
        "exclamations": F.regexp_count("text", F.lit("!")) * 5 > n,
        "capitals": F.regexp_count("text", F.lit(r"\p{Lu}")) * 2 > letters,
    }


def rank_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by rejected share per second on the sample, best first."""
    value = {}
    for name, rule in rules.items():
        took = []
        for _ in range(2):  # the first run also compiles the rule
            began = time.perf_counter()
            rejected = sample.agg(F.avg(rule.cast("double"))).first()[0] or 0.0
            took.append(time.perf_counter() - began)
        value[name] = rejected / min(took)
    return sorted(rules, key=lambda name: -value[name])


def cascade(rules: list[Column]) -> Column:
    """True when no rule rejects; a rule runs only if those before it let the text pass."""
    out = F.lit(True)
    for rule in reversed(rules):
        out = F.when(F.coalesce(rule, F.lit(False)), False).otherwise(out)
    return out


def judge_quality(docs: DataFrame, rules: dict[str, Column] | None = None, sample_rows: int = 500) -> DataFrame:
    """Counts and verdict for every row: doc_id, the counts, base_failed and kept.

    Texts under ten words, or with over a fifth of their words in repeated
    windows, fail outright (null and empty ones too). ``sample_rows`` bounds the
    sample that orders the rules. An empty table gives no rows; columns other
    than doc_id and text are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rules = rules or default_rules()

    def measured(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id", "text", measures(F.col("text")).alias("m")).select(
            "doc_id", "text", "m.words.*", "m.lines.*", "m.n_symbols")

    # take() stops reading once it has enough rows; limit() would read every partition.
    texts = docs.select("doc_id", "text")
    first = docs.sparkSession.createDataFrame(texts.take(sample_rows), texts.schema)
    sample = measured(first).checkpoint()
    order = rank_rules(sample, rules)
    n = F.col("n_words")
    judged = measured(docs).withColumn("base_failed", (n < 10) | (F.col("n_repeat_words") * 100 > n * 20))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        cascade([F.col("base_failed"), *(rules[name] for name in order)]).alias("kept"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for all documents."""
    return judge_quality(read_documents(spark, data_dir))
