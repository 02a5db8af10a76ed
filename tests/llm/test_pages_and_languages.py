import os

from pyspark.sql import functions as F

from slabline.llm.html_text import extract_text, visible_text
from slabline.llm.language_id import identify, in_known_language, train
from slabline.llm.url_reputation import Rule, host_of, judge_urls

RULES = [Rule("com", "/", "allow"), Rule("bad.com", "/en/", "block"), Rule("good.bad.com", "/en/", "allow")]


def test_layout_of_a_page():
    page = """<head><title>no</title></head><body><h1>Big  <b>ti</b>tle</h1><p>one<br>two<p>three<div hidden>no</div>
    <ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul><table><tr><th>Name<th>No<tr><td>Long name<td>1</table>
    <span style="display: none">no</span>&copy; end<script>no</script><pre>a  b\n c</pre>"""
    assert visible_text(page) == (
        "Big title\n\none\ntwo\n\nthree\n\n- a\n- b\n  3. x\n  4. y\n\nName       No\nLong name  1\n\n© end\n\na  b\n c")


def test_text_after_an_open_head_and_beside_cells():
    assert visible_text("<html><head><title>T</title><p>Hello") == "Hello"
    assert visible_text("<head><meta charset=utf-8>\n<style>x</style> Hello <b>you</b>") == "Hello you"
    assert visible_text("<table><tr>one<td>a<td>b</td>two<tr><td>c<td>d</table>") == "onetwo\na  b\nc  d"
    assert visible_text("<tr>one<td>a") == "one\na"


def test_text_after_a_self_closed_picture():
    assert visible_text("<div>a<svg/>b</div>c") == "ab\nc"
    assert visible_text("<p>a<svg viewBox='0'/>b</p><p/>c") == "ab\n\nc"
    assert visible_text("a<svg><g/><text>no</text></svg>b<div/>c") == "ab\nc"


def test_odd_pages(spark):
    pages = [None, "", "<", "plain", "<table><td>a<td>b", "<div>" * 5000 + "deep", "<p>" + "long " * 50000, "<script>x"]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string").withColumn("text", F.lit(1))
    got = [r["text"] for r in extract_text(df).orderBy("page_id").collect()]
    assert got == [None, "", "<", "plain", "a  b", "deep", ("long " * 50000).strip(), ""]
    assert extract_text(df.where("page_id < 0")).count() == 0


def test_rules_and_reputation(spark):
    urls = {
        "http://BAD.com/en/1?q": ("bad.com", "/en/1", "bad.com/en/", "block"),
        "x://a.bad.com/de/#en": ("a.bad.com", "/de/", "com/", "allow"),
        "http://good.bad.com/en/": ("good.bad.com", "/en/", "good.bad.com/en/", "allow"),
        "http://notbad.com/en/": ("notbad.com", "/en/", "com/", "allow"),
        "http://spam.org/a": ("spam.org", "/a", None, "block"),
        "http://new.org/a": ("new.org", "/a", None, "allow"),
        "http://fine.org?x=://": ("fine.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    # made-up outcomes: one host nearly always bad, many good ones, one bad page of a new host
    seen = [("spam.org", k == 0) for k in range(60)] + [(f"h{k % 9}.org", True) for k in range(300)] + [("new.org", False), ("x", None)]
    outcomes = spark.createDataFrame(seen, "host string, good boolean")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, outcomes, RULES).collect()}
    assert [got[i] for i in range(len(urls))] == list(urls.values())
    assert judge_urls(pages, outcomes.where("false"), []).where("verdict = 'allow' and rule is null").count() == len(urls)
    assert pages.where("false").select(host_of(F.col("url"))).count() == 0


def test_unlearned_languages_are_refused(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    kept = in_known_language(docs.withColumn("lang", F.expr("nullif(lang, 'fr')"))).select("doc_id")
    share = docs.join(kept.withColumn("kept", F.lit(1)), "doc_id", "left").groupBy((F.col("lang") == "fr").alias("fr")).agg(
        F.avg(F.coalesce("kept", F.lit(0))).alias("kept")).collect()
    share = {r["fr"]: r["kept"] for r in share}
    assert share[True] <= 0.1 and share[False] >= 0.98


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.col("doc_id") % 4 == 0
    found = identify(docs.where(held), train(docs.where(~held)))
    right = found.join(docs, found.id == docs.doc_id).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_languages_of_odd_texts(odd_docs, no_docs):
    model = train(odd_docs)
    got = {r["id"]: r for r in identify(odd_docs, model).collect()}
    for r in odd_docs.collect():
        named = any(c.isalpha() for c in r["text"] or "")
        assert (got[r["doc_id"]]["lang_pred"] in ("en", "de")) == named
        assert (got[r["doc_id"]]["score"] > 0) == named
    assert in_known_language(odd_docs).schema == odd_docs.schema
    assert in_known_language(no_docs).count() == 0
    assert identify(odd_docs, train(no_docs)).where("lang_pred != 'und'").count() == 0
