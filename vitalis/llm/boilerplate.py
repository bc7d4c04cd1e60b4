"""Lines that recur across documents, found as templates in a fixed-depth tree.

A line's path in the tree is its number of words and its first words; the leaf
holds the rest of the line. Words with a digit are variable fields and count as
equal, so "Page 3 of 12" and "Page 7 of 12" are one template, and so are lines
that differ in a date, an address or a user's number. Templates that recur in
texts of different make-up are dropped everywhere. Lines that are mostly
variable, such as the rows of a table of numbers, have no template and stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm.common import let, read_documents, short_lived_shuffles
from vitalis.operators.strata import broadcast_if, small_side
from vitalis.session import ensure_checkpoint_dir

DEPTH = 3
# Lines of more words are passages, which no two texts have in common by chance.
PASSAGE_WORDS = 50
# Words in a run, runs that stand for the own content of a text, and texts that are compared at a time.
RUN, SAMPLE, CELL_TEXTS = 4, 32, 500
# Parts by which an edited line is known, at most.
PARTS = 6
# One word in so many at least is a text's own where its own content counts.
OWN_SHARE = 20
# A word with a digit. It is tried at the start of each word only, so that endless words take linear time.
FIELD = r"(?<![!-\x{10FFFF}])[!-/:-\x{10FFFF}]*+[0-9][!-\x{10FFFF}]*+"


def generalise(line: Column) -> Column:
    """The line with each variable field written as 0; empty if it has more fields than other words."""

    def mostly_fixed(plain: Column) -> Column:
        fields = F.char_length(plain) - F.char_length(F.replace(plain, F.lit("0"), F.lit("")))
        return F.when(fields * 2 <= F.size(F.split(plain, " ")), plain).otherwise("")

    return F.when(line.rlike("[0-9]"), let(F.regexp_replace(line, FIELD, "0"), mostly_fixed)).otherwise(line)


def template(line: Column, depth: int = DEPTH) -> Column:
    """Hash of a generalised line's path and leaf in the tree; null for a line of fewer than ``depth`` words."""
    head = F.substring_index(line, " ", depth)
    words = F.size(F.split(line, " "))
    return F.when(words >= depth, F.xxhash64(words, head, F.substr(line, F.char_length(head) + 1)))


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def templates_of(text: Column) -> Column:
    """The template of every line of a text, in order."""
    lines = F.transform(lines_of(text), lambda line: generalise(F.trim(line)))
    return F.transform(lines, lambda line: template(line))


def traits(line: Column) -> Column:
    """What tells one generalised line from an edited version of another.

    ``parts`` hashes a few words each from all over the line; an edit of some
    words leaves one of them. ``sketch`` is a sample of its runs of four words,
    chosen by hash, so that edited versions of a long line share a part of it; a
    short line is known by its template only.
    """

    def of(words: Column) -> Column:
        count = F.size(words)
        short = count < 2 * RUN

        def pair(start: Column) -> Column:
            # A pair of words is common, so it counts only at one place of lines of one length.
            return F.xxhash64(count, start, F.slice(words, start, F.lit(2)))

        def three(start: Column) -> Column:
            return F.xxhash64(F.slice(words, start, F.lit(3)))

        pairs = [pair(F.least(F.lit(i), count - 1)) for i in (1, 3, 5, 7)]
        ends = [three(F.lit(1)), three(count - 2)]
        inner = [three(i) for i in (F.lit(4), F.lit(7), count - 5, count - 8)]
        parts = F.when(short, F.array(*pairs)).when(count < 3 * RUN, F.array(*pairs, *ends)).otherwise(F.array(*ends, *inner))
        runs = F.transform(F.sequence(F.lit(1), count - RUN + 1), lambda i: F.xxhash64(F.slice(words, i, F.lit(RUN))))
        return F.struct(
            template(line).alias("template"), count.alias("words"),
            parts.alias("parts"),
            F.when(short, F.array(template(line))).otherwise(F.slice(F.sort_array(runs), 1, RUN)).alias("sketch"),
        )

    nothing = F.array().cast("array<long>")
    return let(F.split(line, " "), lambda words: F.when(F.size(words) >= RUN, of(words)).otherwise(F.struct(
        template(line).alias("template"), F.size(words).alias("words"), nothing.alias("parts"), nothing.alias("sketch"))))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """(text, lines) with the traits of the distinct lines of every distinct text."""
    lines = F.array_distinct(F.transform(lines_of(F.col("text")), lambda line: generalise(F.trim(line))))
    lines = F.filter(F.transform(lines, traits), lambda line: line["template"].isNotNull())
    return docs.select(F.xxhash64("text").alias("text"), lines.alias("lines")).dropDuplicates(["text"])


def frequent_templates(texts: DataFrame, least_texts: int, least_passage_texts: int) -> DataFrame:
    """(template, parts, texts, least) of the templates that enough texts have, alike or not."""
    least = F.when(F.col("words") > PASSAGE_WORDS, least_passage_texts).otherwise(least_texts)
    return (
        texts.select(F.explode("lines").alias("line")).select("line.*")
        .groupBy("template", "words").agg(F.count(F.lit(1)).alias("texts"), F.min("parts").alias("parts"))
        .select("template", "parts", "texts", least.alias("least"))
        .where("texts >= least")
    )


def own_content(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """(text, found, own) of the texts with frequent lines: those lines, and a sample of what else the text says.

    An edited version of a frequent line is nothing of the text's own. Neither
    are a few words in a long text: a line can be edited beyond recognition.
    """
    frequent, small = small_side(frequent)
    held = broadcast_if(small)
    known = frequent.select("template", F.struct("template", "texts", "least").alias("found"))
    parts = frequent.select(F.explode("parts").alias("part")).distinct()
    lines = texts.select("text", F.explode("lines").alias("line")).select("text", "line.*").join(held(known), "template", "left")
    own = F.col("found").isNull() & (F.size("parts") > 0)
    for i in range(PARTS):
        part = F.coalesce(F.get("parts", F.lit(i)), F.col("template")).alias("part")
        lines = lines.select("*", part).join(held(parts.withColumn(f"known_{i}", F.lit(True))), "part", "left").drop("part")
        own &= F.col(f"known_{i}").isNull()
    sample = F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list(F.when(own, F.col("sketch")))))), 1, SAMPLE)
    enough = F.sum(F.when(own, F.col("words")).otherwise(0)) * OWN_SHARE >= F.sum("words")
    return (
        lines.groupBy("text")
        .agg(F.collect_list("found").alias("found"), F.when(enough, sample).otherwise(F.array().cast("array<long>")).alias("own"))
        .where(F.size("found") > 0)
    )


def unlike(samples: Column, least: Column) -> Column:
    """Samples of which no two are alike, up to ``least`` of them."""

    def alike(a: Column, b: Column) -> Column:
        return F.size(F.array_intersect(a, b)) * 6 >= F.least(F.size(a), F.size(b))

    return F.aggregate(
        F.sort_array(samples), F.array().cast("array<array<long>>"),
        lambda found, new: F.when((F.size(found) >= least) | F.exists(found, lambda old: alike(old, new)), found)
        .otherwise(F.array_append(found, new)))


def recurring_templates(contents: DataFrame) -> DataFrame:
    """The frequent templates that stand in enough texts whose own content is unlike.

    Copies and near copies of one text share most of their lines without any of
    them being boilerplate, so all of them count as one text. What the pages of
    a source have in common doesn't make them alike, however much it is.
    """
    pairs = contents.where(F.size("own") > 0).select("text", "own", F.explode("found").alias("found")).select("text", "own", "found.*")
    # A frequent template is looked at in cells of bounded size first, and each passes on a few samples.
    cell = F.pmod(F.xxhash64("text"), F.ceil(F.col("texts") / CELL_TEXTS))
    cells = pairs.groupBy("template", "least", cell.alias("cell")).agg(F.collect_set("own").alias("own"))
    cells = cells.select("template", "least", unlike(F.col("own"), F.col("least")).alias("own"))
    merged = cells.groupBy("template", "least").agg(F.flatten(F.collect_list("own")).alias("own"))
    return merged.where(F.size(unlike(F.col("own"), F.col("least"))) >= F.col("least")).select("template")


def drop_recurring_lines(docs: DataFrame, least_texts: int = 5, least_passage_texts: int = 2) -> DataFrame:
    """``docs`` without the recurring lines; all rows and columns stay, and the other lines keep their order.

    A line recurs when at least ``least_texts`` unlike texts have it, and a
    passage of over 50 words when ``least_passage_texts`` do. A null text stays
    null; a text of nothing but recurring lines becomes empty. Where the table
    has an n_chars column, it follows the new text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    with short_lived_shuffles(docs.sparkSession):
        texts = distinct_texts(docs).checkpoint()
        contents = own_content(texts, frequent_templates(texts, least_texts, least_passage_texts)).checkpoint()
        recurring, small = small_side(recurring_templates(contents))
    key = F.xxhash64("text")
    found = contents.select(F.col("text").alias("key"), F.explode("found.template").alias("template")).join(
        broadcast_if(small)(recurring), "template")
    dropped = found.groupBy("key").agg(F.collect_set("template").alias("dropped"))
    # Rows with equal texts share one entry; a text with many copies is split by the join.
    joined = docs.join(dropped, key == dropped["key"], "left")
    text = docs["text"]
    kept = let(templates_of(text), lambda t: F.array_join(F.filter(
        lines_of(text), lambda line, i: ~F.coalesce(F.array_contains(dropped["dropped"], F.get(t, i)), F.lit(False))), "\n"))
    new = F.when(dropped["dropped"].isNull(), text).otherwise(kept)
    columns = [new.alias("text") if c == "text" else docs[c] for c in docs.columns]
    out = joined.select(*columns)
    return out.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else out


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without their recurring lines."""
    return drop_recurring_lines(read_documents(spark, data_dir))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop recurring lines; every document stays, with all its columns."""
    return drop_recurring_lines(docs)
