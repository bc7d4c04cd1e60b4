import random
import re

from pyspark.sql import functions as F

from vitalis.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    words = WORD.findall(text or "")
    seen = {}
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i : i + 5]), []).append(i)
    repeated = {j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_brute_force(documents):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "b ", "c\n", "é ", "# ", " ", "\t"]) for _ in range(rng.randint(0, 90))) for _ in range(200)]
    texts += [None, "", " \n ", "one", "a b c d e", "a b c d e a b c d e", "x " * 5000]
    rows = quality.judge_quality(documents(texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert found == brute(text), text
        assert row.base_failed == (found[0] < 10 or 100 * found[4] > 20 * found[0])
        assert not (row.base_failed and row.kept)


def test_prose_is_kept_and_junk_is_not(documents):
    prose = "The committee met on Tuesday and agreed to publish the yearly report before the end of the month."
    junk = [prose.upper().replace(" ", "!! "), prose.replace(" ", "### "), " | ".join(prose.split())]
    kept = [r.kept for r in quality.judge_quality(documents([prose, *junk])).orderBy("doc_id").collect()]
    assert kept == [True, False, False, False]


def test_the_order_of_rules_does_not_change_the_verdict(documents):
    docs = documents([f"{c} plain words that fill a line of text up to ten " for c in "ab!#"])
    rules = quality.default_rules()
    once = quality.judge_quality(docs, rules).orderBy("doc_id").collect()
    again = quality.judge_quality(docs, dict(reversed(rules.items()))).orderBy("doc_id").collect()
    assert once == again


def test_clashing_columns_and_empty_tables(documents):
    docs = documents(["one two"]).withColumns({"n_words": F.lit("x"), "kept": F.lit(1), "m": F.lit(2)})
    assert quality.judge_quality(docs).first().n_words == 2
    assert quality.judge_quality(docs.limit(0)).count() == 0
