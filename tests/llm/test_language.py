import zlib

from pyspark.sql import functions as F

from vitalis.llm import language

ENGLISH = "the report of the committee was sent to the members and they read it with care"
GERMAN = "der bericht des ausschusses wurde an die mitglieder gesendet und sie lesen ihn mit sorgfalt"


def test_held_out_accuracy(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, mid_dir).join(docs, "doc_id").toPandas()
    assert (found.held_out == found.doc_id.map(lambda i: zlib.crc32(str(i).encode()) % 4 == 2)).all()
    judged = found[found.held_out]
    assert len(judged) > 150
    assert (judged.lang_pred == judged.lang).mean() > 0.97


def test_odd_texts(documents):
    model = language.learn(documents([ENGLISH, GERMAN] * 3, ["en", "de"] * 3))
    texts = [None, "", "123 ... !", "²", "comitee reported", "berichtet sorgfalt", "文書", ENGLISH * 2000]
    docs = documents(texts).withColumns({"score": F.lit("x"), "lang_pred": F.lit(1)})
    rows = language.predict(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:6]] == ["und"] * 4 + ["en", "de"]
    assert rows[6].lang_pred in ("en", "de") and rows[7].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in rows)
    assert language.predict(docs.limit(0), model).count() == 0


def test_nothing_learned_gives_und(documents):
    docs = documents([ENGLISH, None])
    assert [r.lang_pred for r in language.predict(docs, language.learn(docs)).collect()] == ["und", "und"]


def test_the_filter_keeps_every_column_and_readable_text(spark, documents):
    docs = documents([ENGLISH, GERMAN, "12345", None, ""], ["en", "de", None, "en", None])
    kept = language.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in language.keep_known_languages(spark, unlabelled, "").collect()) == [0, 1]


def test_the_filter_drops_scripts_that_no_label_covers(spark, documents):
    docs = documents([ENGLISH, GERMAN, "文書 報告", "文書 report"], ["en", "de", None, None])
    assert sorted(r.doc_id for r in language.keep_known_languages(spark, docs, "").collect()) == [0, 1, 3]
