import re
from random import Random

from vitalis.llm import common


def test_word_and_shingle_hashes_agree_with_the_words(monkeypatch):
    rng = Random(2)
    monkeypatch.setattr(common, "_SLICE", 40)
    parts = ["a", "B", "b", "é", "É", "ab", " ", "\n", "\x0b", " ", "文"]
    words, runs = {}, {}
    for _ in range(400):
        text = "".join(rng.choices(parts, k=rng.randint(0, 120)))
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        expected = re.findall(r"[^\x20\x09-\x0D]+", lower)
        hashes = common.word_hashes(text).tolist()
        assert len(hashes) == len(expected)
        for word, value in zip(expected, hashes):
            assert words.setdefault(word, value) == value
        spans = [tuple(expected[i : i + 5]) for i in range(max(1, len(expected) - 4))] if expected else []
        for span, value in zip(spans, common.shingle_hashes(common.word_hashes(text)).tolist(), strict=True):
            assert runs.setdefault(span, value) == value
    assert len(set(words.values())) == len(words) and len(set(runs.values())) == len(runs)
