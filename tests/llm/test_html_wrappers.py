from pyspark.sql import functions as F

from skein.llm import html_wrappers as w

#: Made-up pages of two templates.
MARKED = """<html><head><title>T</title><style>p{{}}</style></head><body><header><h1>Site</h1></header><nav><a href=x>Home</a></nav>
<div class="cookie-notice">We use cookies</div><article class="post"><h1>Head {0}</h1><p>One &amp;  two<!-- no --> <b>bold</b>
line {0}<p>Second &lt;b&gt; {0}<div class="ad">Buy</div>{1}<section id="comments"><p>First!</p></section></article>
<aside>More</aside><form><p>Name</p></form><footer>&copy; Site</footer><script>var a="<p>no</p>"</script></body></html>"""
PLAIN = """<body><div><a href=a>One</a> <a href=b>Two</a></div><div><h2>Head {0}</h2><p>The story number {0} is told here at some length.</p>
<p>It goes on for another paragraph, {0} words long.</p></div><div>Imprint</div></body>"""


def texts(pages):
    return {r.page_id: r.main_text for r in w.extract_text(pages).collect()}


def test_articles_without_their_surroundings(spark):
    rows = [(i, "http://a.example/x", MARKED.format(i, "<ul><li>a</li><li>b</li></ul>" * (i % 2))) for i in range(6)]
    rows += [(10 + i, "http://b.example/y", PLAIN.format(i)) for i in range(5)]
    pages = spark.createDataFrame([(*r, "old") for r in rows], "page_id long, url string, html string, main_text string")
    found = texts(pages)
    for i in range(6):
        assert found[i] == f"Head {i}\nOne & two bold line {i}\nSecond <b> {i}" + "\na\nb" * (i % 2)
    for i in range(5):
        assert found[10 + i] == f"Head {i}\nThe story number {i} is told here at some length.\nIt goes on for another paragraph, {i} words long."


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "", ""), (3, None, "just text"), (4, "http://c.example", "<article>" + "<p>x" * 20000), (5, "http://c.example", "<article><p>a < b <a title='>'>c</a>"), (5, "http://c.example", "<article><p>unclosed <!-- rest")]
    found = w.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.main_text[:12], len(r.main_text)) for r in found) == [
        (1, "", 0), (2, "", 0), (3, "just text", 9), (4, "x\nx\nx\nx\nx\nx\n", 39999), (5, "a < b c", 7), (5, "unclosed", 8)
    ]
    assert w.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_alignment_finds_repeats_and_options():
    def page(names):
        return w.page_wrapper([(name, "t", 0) for name in names.split()])

    merged = w.merge(w.merge(page("a b b b c"), page("a b c d")), page("a c"))
    assert merged.expression() == "a (b)* c (d)?"
    assert w.merge(page("x h p h p h p y"), page("x h p y")).expression() == "x (h p)+ y"
    assert w.Wrapper.load(merged.dump()) == merged


def host_texts(pages):
    """Texts of pages that share a host."""
    wrapper = w.page_wrapper(w.text_slots(pages[0]))
    for page in pages[1:]:
        wrapper = w.merge(wrapper, w.page_wrapper(w.text_slots(page)))
    reader = w.Reader(w.reading_plan(wrapper))
    return [reader.article(w.text_slots(page)) for page in pages]


def test_a_host_with_and_without_article_elements():
    marked = [MARKED.format(i, "<p>More.") for i in range(4)]
    plain = [PLAIN.format(i) for i in range(4)]
    assert host_texts(marked + plain) == host_texts(marked) + host_texts(plain)
    assert all(host_texts(marked + plain))


def test_articles_inside_marked_containers():
    article = "<article><h1>Head</h1><p>Story</article>"
    for before, after in (
        ('<div class="no-sidebar">', "</div>"), ('<div class="layout sidebar">', "</div>"), ("<form>", "</form>"), ("<main><form>", "</form></main>"),
        ("", '<div class="related"><article><p>A longer text about something else</article></div>'), ("<aside><article><p>A longer text about something else</article></aside>", ""),
    ):
        assert host_texts([f"<body><p>Top</p>{before}{article}{after}</body>"]) == ["Head\nStory"], before or after
    assert host_texts(["<body><form><div><h1>Head</h1><p>Story</div></form></body>"]) == ["Head\nStory"]


def test_names_of_blocks_inside_an_article():
    kept = '<h2 id="search-tips">Tips</h2><p class="alert">Mind this<div class="research ad-hoc">Text</div><section data-id="ad">More</section>'
    dropped = '<div class="cookie-notice">Cookies</div><ol class="comment-list"><li id="comment-7">First</ol><p class="ad">Buy<article class="comment">Me too</article>'
    assert host_texts([f"<article>{kept}{dropped}</article>"]) == ["Tips\nMind this\nText\nMore"]


def test_wrappers_find_the_article_without_its_element(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    renamed = pages.withColumn("html", F.regexp_replace("html", r"(?i)<(/?)article\b", "<$1div"))
    found = texts(pages)
    assert found == texts(renamed) and sum(map(bool, found.values())) > 0.9 * len(found)


def test_a_slot_counts_where_the_expression_takes_it():
    plan = w.json.dumps([["a", "b"], [[["a"], False, False], [["b", "c"], True, False], [["d"], False, True]]])
    page = [("a", "1", 0), ("b", "2", 0), ("c", "3", 0), ("b", "4", 0), ("c", "5", 0)]
    assert w.Reader(plan).article(page) == "1\n2\n4"
    assert w.Reader(plan).article(page[1:]) == "2\n4"  # doesn't match, so names decide


def test_line_breaks_stay_inside_their_block():
    assert host_texts(["<article><p>one<br>two<br/> three</p><p>four</p></article>"]) == ["one two three\nfour"]
