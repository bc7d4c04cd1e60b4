from random import Random

from pyspark.sql import functions as F

from vitalis.llm import contamination


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_pairs_equal_brute_force(spark, documents):
    rng = Random(11)
    prose = lambda n: " ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 3) for _ in range(n))
    items = [prose(rng.choice([7, 16, 40, 59, 120])) for _ in range(60)]
    texts = [None, "", "a", items[0].upper(), prose(30_000) + " " + items[1] + " " + prose(20_000)]
    for item in items:
        words = item.split()
        words[rng.randrange(len(words))] = "changed"
        cut = rng.randint(len(words) // 2, len(words))
        texts += [f"{prose(rng.randint(0, 300))} {' '.join(words[:cut])}\n{prose(rng.randint(0, 300))}", prose(200)]
    bench = spark.createDataFrame([*enumerate(items), (99, None), (98, ""), (0, items[0])], "item_id long, text string")
    expected = {(d, i) for d, t in enumerate(texts) for i, x in enumerate(items)
                if len(shingles(x) & shingles(t)) >= 0.75 * len(shingles(x))}
    docs = documents(texts).withColumn("item_id", F.lit("x"))
    for block in (50_000, 25):
        found = contamination.find_items(docs, bench, block=block).collect()
        assert len(found) == len({(r.doc_id, r.item_id) for r in found})
        assert {(r.doc_id, r.item_id) for r in found} == expected
    assert len(expected) > 10


def test_empty_tables(spark, documents):
    bench = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert contamination.find_items(documents(["a b c d e f"]).limit(0), bench).count() == 0
    assert contamination.find_items(documents(["a b c d e f"]), bench.limit(0)).count() == 0


def test_the_filter_drops_only_documents_with_items(spark, documents, scratch):
    item = "one two three four five six seven eight"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents([f"before {item} after", "one two three other words here and there", None])
    kept = contamination.drop_contaminated(spark, docs, scratch)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]
