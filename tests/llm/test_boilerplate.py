from random import Random

from pyspark.sql import functions as F

from vitalis.llm import boilerplate

PASSAGE = " ".join(f"word{c}" for c in "abcdefghijklmnopqrstuvwxyz") * 2


def prose(rng, lines):
    return [" ".join(rng.choice("abcdefghijkl") * rng.randint(1, 4) for _ in range(rng.randint(4, 15))) for _ in range(lines)]


def test_recurring_lines_go_and_all_else_stays(documents):
    rng = Random(1)
    own = [prose(rng, 8) for _ in range(30)]
    texts = ["\n".join([f"Page {i} of 30", *x[:4], PASSAGE, *x[4:], "a b"]) for i, x in enumerate(own)]
    copies = prose(rng, 12)
    near = ["\n".join([*copies[:6], f"{copies[6]} {c}", *copies[7:]]) for c in "abcdefghijkl"] + ["\n".join(copies)] * 20
    docs = documents([*texts, *near, None, "", "\n\n"]).withColumns({"key": F.lit("x"), "template": F.lit(1)})
    found = boilerplate.drop_recurring_lines(docs).orderBy("doc_id")
    assert found.columns == docs.columns
    rows = found.collect()
    assert [r.text for r in rows[:30]] == ["\n".join([*x, "a b"]) for x in own]
    assert [r.text for r in rows[30:]] == [*near, None, "", "\n\n"]
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)


def test_repeated_rows_and_empty_tables(documents):
    docs = documents([f"{PASSAGE}\nown line number {c}" for c in "abcdefg"])
    rows = boilerplate.drop_recurring_lines(docs.union(docs)).collect()
    assert len(rows) == 14 and {r.text for r in rows} == {f"own line number {c}" for c in "abcdefg"}
    assert boilerplate.drop_recurring_lines(docs.limit(0)).count() == 0


def test_fields_are_generalised_but_rows_of_numbers_stay(documents):
    rng = Random(2)
    own = [prose(rng, 6) for _ in range(12)]
    texts = ["\n".join([f"Posted by {'abcdefghijkl'[i] * 3}{i} on 2020-01-{i + 10}", *x, "12 7 40", f"Total {i} 2 3"]) for i, x in enumerate(own)]
    rows = boilerplate.drop_recurring_lines(documents(texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["\n".join([*x, "12 7 40", f"Total {i} 2 3"]) for i, x in enumerate(own)]


def test_pages_with_few_own_lines_lose_what_they_share(documents):
    rng = Random(3)
    texts, own = [], []
    for shared, few in ((10, 2), (20, 5), (2, 1), (30, 2)):
        frame = prose(rng, shared)
        for _ in range(60):
            own.append([" ".join([*line.split(), "of", "this", "page"]) for line in prose(rng, few)])
            texts.append("\n".join([*frame[: shared // 2], *own[-1], *frame[shared // 2 :]]))
    rows = boilerplate.drop_recurring_lines(documents(texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["\n".join(x) for x in own]


def edited(rng, lines, share):
    """The lines with a share of their words replaced, and one word at least."""
    words = [line.split() for line in lines]
    at = [(i, k) for i, line in enumerate(words) for k in range(len(line))]
    for i, k in rng.sample(at, max(1, int(len(at) * share))):
        words[i][k] = "".join(rng.choice("mnopqrst") for _ in range(8))
    return [" ".join(line) for line in words]


def test_edited_copies_keep_their_lines_and_hide_no_recurring_one(documents):
    rng = Random(4)
    notice, texts, kept = "All rights are reserved by us", [], []
    for share in (0.0, 0.1):
        article = prose(rng, 14)
        kept += [edited(rng, article, share) for _ in range(100)]
    kept += [prose(rng, 8) for _ in range(8)]
    texts = ["\n".join([*x, notice]) for x in kept]
    rows = boilerplate.drop_recurring_lines(documents(texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["\n".join(x) for x in kept]


def test_a_passage_recurs_from_two_unlike_texts_on(documents):
    rng = Random(5)
    own, short = [prose(rng, 6) for _ in range(2)], "a short line in both"
    article = [*prose(rng, 6), " ".join(prose(rng, 12))]
    copies = ["\n".join([*edited(rng, article[:6], 0.1), article[6]]) for _ in range(2)]
    texts = ["\n".join([*x, short, PASSAGE]) for x in own]
    rows = boilerplate.drop_recurring_lines(documents([*texts, *copies])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [*("\n".join([*x, short]) for x in own), *copies]
