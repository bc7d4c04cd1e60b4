import hashlib
import re
import time
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalis.llm import personal_data, tagger

# All addresses and numbers in this file are made up for the tests.
PROSE = "the members of the committee read the report with care and sent it on to the office in the capital. " * 3


@pytest.fixture(scope="module")
def weights():
    return tagger.train(*personal_data.labelled_windows([PROSE], 6000), kinds=6)


def test_gradient_equals_finite_differences():
    rng = np.random.default_rng(0)
    w = {k: v.astype(np.float64) for k, v in tagger.new_weights(3, 2).items()}
    x, tags = rng.integers(60, 64, (5, 3)), rng.integers(0, 3, (5, 3))
    grad = tagger.loss_and_gradient(x, tags, w)[1]
    for name, value in w.items():
        at = (61, 1) if name.endswith("_in") else (0,) * value.ndim
        ends = []
        for step in (1e-5, -1e-5):
            moved = value.copy()
            moved[at] += step
            ends.append(tagger.loss_and_gradient(x, tags, w | {name: moved})[0])
        assert grad[name][at] == pytest.approx((ends[0] - ends[1]) / 2e-5, rel=1e-4, abs=1e-7), name


def test_decoding_equals_trying_all_tags():
    w = tagger.new_weights(3, 2)
    w["pairs"] = np.random.default_rng(5).normal(0, 1, (3, 3)).astype(np.float32)
    x = np.random.default_rng(6).integers(60, 70, (5, 4))
    emit, found = tagger.emissions(x, w), tagger.decode(x, w)
    for k in range(4):
        score = lambda tags: sum(emit[t, k, y] for t, y in enumerate(tags)) + sum(w["pairs"][a, b] for a, b in zip(tags, tags[1:]))
        assert tuple(found[:, k]) == max(product(range(3), repeat=5), key=score)


def test_held_out_accuracy(weights):
    x, tags = personal_data.labelled_windows([PROSE[7:]], 1000, seed=99)
    found = tagger.decode(x.T, weights).T
    assert (found == tags)[tags > 0].mean() > 0.95 and (found > 0)[tags == 0].mean() < 0.01


def test_patterns():
    text = "x.1@mail.example.com, 10.0.0.256 10.1.2.3 4111 1111 1111 1111 and 4111111111111112 call +1 (202) 555-0143."
    found = [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)]
    # The digits of address and card run together with a space between, which makes one match that fails.
    assert found == [("email", "x.1@mail.example.com"), ("ip", "10.1.2.3"), ("phone", "+1 (202) 555-0143")]
    assert personal_data.pattern_spans("card 4111 1111 1111 1111, é") == [("card", 5, 24)]
    assert personal_data.pattern_spans("1.2.3.4.5.6.7.8 ٣") == [("ip", 0, 7), ("ip", 8, 15)]


def test_every_row_has_a_result(documents, weights):
    long = PROSE * 300
    texts = [None, "", PROSE, "mail a@b.example " + PROSE, long + ' token = "0123456789abcdef0123456789abcdef" ' + long]
    docs = documents(texts).withColumns({"spans": F.lit(1), "n_email": F.lit("x")})
    rows = personal_data.find_personal_data(docs.union(docs), weights).orderBy("doc_id").collect()[::2]
    empty = hashlib.sha256(b"").hexdigest()
    assert [r.base_sha256 == empty for r in rows] == [True, True, True, False, True]
    assert [r.spans for r in rows[:4]] == ["", "", "", "email:5:16"] and rows[3].n_email == 1
    kind, start, end = rows[4].spans.split(":")
    at = len(long) + 10
    assert kind == "secret" and abs(int(start) - at) <= 2 and abs(int(end) - at - 32) <= 2
    assert personal_data.find_personal_data(docs.limit(0), weights).count() == 0


def test_spans_equal_the_plain_patterns_in_random_texts():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rng = Random(8)
    for alphabet in ("a@.-", "ab@. ", "12.", "1.@a", "0259. "):
        for _ in range(3000):
            text = "".join(rng.choices(alphabet, k=rng.randint(1, 30)))
            found = personal_data.pattern_spans(text)
            for kind, pattern in plain.items():
                expected = [m.span() for m in re.finditer(pattern, text) if personal_data.is_valid(kind, m[0])]
                assert [(a, b) for k, a, b in found if k == kind] == expected, text


def test_long_unbroken_runs_take_linear_time():
    start = time.perf_counter()
    for run in ("a", "1", "1.", "a@", "@", "1 ", "+1", "a.b@c"):
        personal_data.pattern_spans(run * (1_000_000 // len(run)) + "@")
    assert time.perf_counter() - start < 30
