from clinmart.llm.page_text import page_text

# Invented pages.
PAGE = """<!DOCTYPE html><html><head><title>T{i}</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<div class="cookie-notice">We use cookies</div><header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<{tag}><h1>Title&nbsp;{i} &amp; more</h1><!-- ad --><div class="ad">Buy</div><p><b>First   <i>par</i>t {i}<br>goes on<p>Second {i}.</p>
<form><label>Mail</label><input></form><ul><li>one<li>two {i}</ul></{tag}>
<aside>Aside</aside><section id="comments"><p>Nice!</p></section><footer>&copy; x</footer></body></html>"""
TEXT = "Title {i} & more\nFirst part {i} goes on\nSecond {i}.\none\ntwo {i}"


def test_text_without_page_furniture(spark):
    rows = [(i, f"https://{'a' if i % 2 else 'b'}.example/{i}", PAGE.format(i=i, tag="article" if i % 2 else 'div')) for i in range(40)]
    got = page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: TEXT.format(i=i) for i in range(40)}


# Layouts without a main article, and with names that only sound like page furniture.
LAYOUTS = {
    "teasers": """<div class="top">Site name</div><div id="story"><p>First {i}, a long enough paragraph of the story.</p><p>Introduction</p><p>And more {i}.</p></div>
        <article class="teaser"><h3>Read {i}</h3></article><article class="teaser"><h3>Also {i}</h3></article>""",
    "beside": """<div>Site name</div><h1>Heading {i}</h1><p class="lead">Lead paragraph {i}.</p><div class="content"><p>Long text {i}, much longer than all of the rest of this page.</p>
        <p>Introduction</p></div><div class="related-links"><a href="/x">Other {i}</a></div><div class="user-comments">I agree {i}</div>""",
    "names": """<main><article><header class="article-header"><h1>Heading {i}</h1></header><section class="social-science"><p>On society {i}.</p></section>
        <div id="advertising-history"><p>On adverts {i}.</p></div><div class="ad-box">Buy {i}</div></article></main><div>Unrelated</div>""",
    "main": "<main><p>Text {i} of the page.</p><p>Introduction</p></main><article><p>Teaser {i}</p></article>",
}
LAYOUT_TEXTS = {
    "teasers": "First {i}, a long enough paragraph of the story.\nIntroduction\nAnd more {i}.",
    "beside": "Heading {i}\nLead paragraph {i}.\nLong text {i}, much longer than all of the rest of this page.\nIntroduction",
    "names": "Heading {i}\nOn society {i}.\nOn adverts {i}.",
    "main": "Text {i} of the page.\nIntroduction",
}


def test_main_text_of_several_layouts(spark):
    pages = [(f"http://{name}.example/{i}", f"<body>{page.format(i=i)}</body>") for name, page in LAYOUTS.items() for i in range(12)]
    got = page_text(spark.createDataFrame([(n, *p) for n, p in enumerate(pages)], "page_id long, url string, html string").repartition(3))
    want = {f"http://{name}.example/{i}": text.format(i=i) for name, text in LAYOUT_TEXTS.items() for i in range(12)}
    assert {r.url: r.text for r in got.collect()} == want


def test_a_page_that_is_alone_on_its_host(spark):
    pages = [(n, f"http://{name}.example/", f"<body>{page.format(i=1)}</body>") for n, (name, page) in enumerate(LAYOUTS.items()) if name in ("names", "teasers")]
    got = {r.url: r.text for r in page_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got["http://names.example/"] == LAYOUT_TEXTS["names"].format(i=1)
    assert got["http://teasers.example/"].endswith(LAYOUT_TEXTS["teasers"].format(i=1))


def test_odd_rows(spark):
    rows = [(None, None, None, "x"), (1, "no url", "", "x"), (2, "http://h/", "plain <p>text &lt;b&gt; &am", "x"), (2, "http://h/", "plain <p>text &lt;b&gt; &am", "x"), (3, "http://h/", "<p>" * 5000 + "deep", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((str(r.page_id), r.text) for r in page_text(pages).collect())
    assert got == [("1", ""), ("2", "plain\ntext <b> &am"), ("2", "plain\ntext <b> &am"), ("3", "deep"), ("None", "")]
    assert page_text(pages.limit(0)).count() == 0
