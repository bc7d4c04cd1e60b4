from random import Random

import numpy as np
from pyspark.sql import functions as F

from vitalis.llm import near_copies
from vitalis.llm.components import components


def shingles(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = lower.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(texts):
    """For each text its set's size and the smallest number reachable by links."""
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


def corpus(seed, groups, copies):
    rng = Random(seed)
    prose = lambda n: [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(n)]
    passage, texts = prose(40), [None, "", " \n", "one", "One", "a b c", "a b c d e"]
    for _ in range(groups):
        words = prose(rng.choice([6, 20, 60, 150, 400]))
        if rng.random() < 0.5:
            words = words[: len(words) // 2] + passage + words[len(words) // 2 :]
        for _ in range(rng.randint(1, copies)):
            changed = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                changed[rng.randrange(len(changed))] = rng.choice("xyz")
            cut = rng.randint(0, len(changed) // 5) if rng.random() < 0.3 else 0
            texts.append(" ".join(changed[cut:]))
            words = changed if rng.random() < 0.3 else words  # chains, whose ends are not similar
    rng.shuffle(texts)
    return texts


def test_groups_equal_brute_force(documents):
    texts = corpus(1, 60, 12)
    docs = documents(texts).repartition(5).withColumns({"size": F.lit("x"), "item": F.lit(1), "n_shingles": F.lit(2)})
    found = near_copies.group_near_copies(docs).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == brute(texts)


def test_one_round_of_all_pairs_finds_all_links(documents, monkeypatch):
    monkeypatch.setattr(near_copies.tile_pairs, "__defaults__", (7,))  # tiles of seven items
    texts = corpus(2, 25, 12)
    found = near_copies.group_near_copies(documents(texts), nearest_rounds=0).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == brute(texts)


def test_pairs_of_a_large_group_grow_with_its_copies(documents, monkeypatch):
    """Edited copies near the threshold, of which nearly every pair could link."""
    rng, verified, pairs = Random(6), near_copies.verified, []
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(f"x{rng.random()}" if rng.random() < 0.014 else w for w in words) for _ in range(400)]

    def counting(found, sets):
        found = found.checkpoint()
        pairs.append(found.count())
        return verified(found, sets)

    monkeypatch.setattr(near_copies, "verified", counting)
    found = near_copies.group_near_copies(documents(texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == brute(texts)
    assert sum(pairs) < 20 * len(texts), pairs


def test_leading_shingles_of_linked_sets_overlap():
    rng = np.random.default_rng(4)
    for _ in range(500):
        pool = rng.permutation(400).astype(np.uint64)
        size, other = rng.integers(1, 300), rng.integers(1, 300)
        a, b = np.sort(pool[:size]), np.sort(pool[rng.integers(0, 60) :][:other])
        common = len(np.intersect1d(a, b))
        if 100 * common >= 75 * (len(a) + len(b) - common):
            shared = len(np.intersect1d(near_copies.leading(a), near_copies.leading(b)))
            assert shared >= max(near_copies.least_shared(len(a)), near_copies.least_shared(len(b)))


def test_components_of_a_long_path_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 300)] + [(7, 7)]
    found = {r.a: r.root for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 300)}


def test_one_document_of_each_group_stays(spark, documents):
    text = "one two three four five six seven eight nine ten"
    docs = documents([text, text.upper(), text + " more", "other words", None, ""])
    docs = docs.union(docs.where("doc_id = 3"))
    kept = near_copies.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5]
    assert near_copies.group_near_copies(docs.limit(0)).count() == 0
