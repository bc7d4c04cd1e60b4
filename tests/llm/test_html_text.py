import re
import time

from pyspark.sql import functions as F

from vitalis.llm.html_text import extract_text, page_text, visible_page_text


def test_blocks_lists_and_tables():
    page = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body>
      <h1>Report</h1><p>First   <b>bold</b> text<p>Second &amp; last<br>line
      <ul><li>one<li>two<ol start=3><li>deep<li>er</ol></ul>
      <table><tr><th>Year<th>Deaths<tr><td>2021<td>7<tr><td>2022</td><td>1200</td></table>
      <pre>a  b
  c</pre></body></html>"""
    assert page_text(page) == "\n".join([
        "Report", "", "First bold text", "", "Second & last", "line", "",
        "- one", "- two", "  3. deep", "  4. er", "",
        "Year  Deaths", "2021  7", "2022  1200", "", "a  b", "  c",
    ])


def test_hidden_parts_are_left_out():
    page = ("<p hidden>a<p style='color:red; display : none'>b<script>var t='</p><p>c';</script><noscript>d</noscript>"
            "<!-- e --><div>seen</div><template><p>f</template><input value=g><p style='visibility:hidden'>h</p>")
    assert page_text(page) == "seen"


def test_broken_pages():
    assert page_text("a < b and c > d") == "a < b and c > d"
    assert page_text("</div>x</p><b>y") == "xy"
    assert page_text("<p>open <a href='x>y") == "open <a href='x>y"
    assert page_text("<script>never closed") == ""
    assert page_text(None) == page_text("") == ""
    assert page_text("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"
    assert page_text("<table><td>" * 3000 + "deep") == "deep"


def test_odd_tables(spark):
    rows = [(1, "u", "<p>a"), (1, "u", "<p>a"), (None, None, None), (2, "u", "<p>" + "word " * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))
    found = extract_text(pages).orderBy("page_id").collect()
    assert [r.text for r in found[:3]] == ["", "a", "a"] and found[3].n_chars == 249_999
    assert extract_text(pages.limit(0)).count() == 0


def test_every_visible_word_is_kept(spark, small_dir):
    """Beside the parser: cut out what is never shown, then all tags, and compare the words."""
    import html

    pages = {r.page_id: r.html for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    for row in visible_page_text(spark, small_dir).collect():
        rest = re.sub(r"(?s)<(head|script|style)\b.*?</\1>|<!--.*?-->", " ", pages[row.page_id])
        expected = html.unescape(re.sub(r"</?(?:b|i|a|span)\b[^>]*>", "", rest).replace("<", " <"))
        words = re.sub(r"<[^>]*>", " ", expected).split()
        assert [w for w in row.text.split() if w != "-"] == [w for w in words if w != "-"]


def test_headers_over_several_columns():
    page = ("<table><tr><th>Area<th colspan=2>Deaths<th>Total<tr><td>North<td>12345<td>7<td>9<tr><td>x<td colspan=0>1<td colspan=a>2<td>3</table>")
    assert page_text(page) == "\n".join(["Area   Deaths    Total", "North  12345  7  9", "x      1      2  3"])


def test_hidden_text_stays_hidden_at_any_depth():
    for depth in (50, 250, 20_000):
        page = "<div>" * depth + "<div>a</div><div>b</div><p hidden>x<b>y</b></p><ul><li hidden>z</ul>c" + "</div>" * depth + "d"
        assert page_text(page).split() == ["a", "b", "c", "d"]
        assert page_text("<div hidden>" + page + "</div>after") == "after"


def test_broken_tags_take_linear_time():
    start = time.perf_counter()
    for piece in ("<a ", "<!", "<a b='", '<a "', "<", "<a>", "<!--", "</", "<p><table>", "<a <b \"", "<script "):
        page_text(piece * (1_000_000 // len(piece)))
        page_text(piece * (300_000 // len(piece)) + "'>")
        page_text(piece * (300_000 // len(piece)) + ">")
    assert time.perf_counter() - start < 60
    assert page_text("a<!-- b > c") == "a" and page_text("a <b") == "a <b"
