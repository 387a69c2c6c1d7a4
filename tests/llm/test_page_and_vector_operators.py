"""Page and vector operators against brute force on small rows with odd cases among them."""

import gzip
import hashlib
import random
from pathlib import Path

from tickerlens.llm import main_text, url_rules, vectors, warc


def test_url_rules_nest(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"), ("org", "/fr/", "allow"), (None, "/", "block")]
    urls = ["http://Example.NET/en/1?q", "https://m.example.net/de/", "http://a.example.net/en/xy", "http://b.a.example.net/en/xy#z",
            "http://example.org/fr/1", "http://notnet/", "http://x.org", "mailto:net", "", None, "http://example0.net/", "http://exampl.net/en/"]
    urls += [f"http://h{i}.example.net/en/{i}" for i in range(200)]

    def want(url):
        host, slash, path = (url or "").partition("://")[2].partition("/")
        host, path = host.lower(), (slash + path).split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, a) for h, p, a in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, action string")).collect()
    assert {r.page_id: tuple(r)[1:] for r in got} == {i: want(u) for i, u in enumerate(urls)}


def test_archives_round_trip(spark, tmp_path):
    long = "<p>ü\r\n\r\nWARC/1.0</p>" * 100
    pages = [(1, "http://a/ b\n", long), (2, None, long), (3, "http://c", long + "x"), (4, "http://d", None), (5, "http://e", "short"), (6, "http://f", "short")]
    got = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/out").collect()
    digest = lambda html: hashlib.sha1((html or "").encode()).hexdigest()
    assert {tuple(r)[:5] for r in got} == {
        (str(i), len((h or "").encode()), digest(h), "revisit" if i == 1 else "response", "2" if i == 1 else None) for i, _, h in pages}
    assert {r.page_id: r.html for r in got if r.record_type == "response"} == {str(i): h or "" for i, _, h in pages if i != 1}
    for archive in Path(tmp_path, "out/archives").glob("*.gz"):
        data = archive.read_bytes()
        for line in Path(f"{archive}.index").read_text().splitlines():
            offset, length = map(int, line.split("\t")[:2])
            assert gzip.decompress(data[offset:offset + length]).startswith(b"WARC/1.0\r\n")


def test_main_text_without_surroundings(spark):
    def page(title, *body):
        return (f"<html><head><title>{title}</title><script>var t='</p>';</script></head><body><header>Site</header>"
                f"<nav><ul><li><a href=/>Home</a></ul></nav><div class='cookie-notice'>We use cookies</div><div class=content><h1>{title}</h1>"
                + "".join(f"<p>{p}" for p in body) + "</div><section id='comments'><p>Nice</p></section><aside>More</aside>"
                "<form><p>Mail</p></form><footer>&copy;</footer></body></html>")

    rows = [(i, f"http://h/{i}", page(f"Title &amp; {i}", "First  \n line", f"<b>bold</b> text&nbsp;{i}")) for i in range(5)]
    rows += [(10, None, None), (11, "http://h/x", ""), (12, "http://other/", "plain text"), (13, "http://h/y", "<p>Other template</p>")]
    got = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title & {i}\nFirst line\nbold text {i}" for i in range(5)} | {10: "", 11: "", 12: "plain text", 13: "Other template"}


def texts_of(spark, pages):
    rows = [(i, f"http://h/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_main_text_keeps_title_and_lead_outside_the_body(spark):
    pages = [f"<body><article><h1>Title {i}</h1><p>Lead {i}</p><div class=body><p>{f'long text {i} ' * 50}</p></div></article></body>" for i in range(5)]
    assert texts_of(spark, pages) == [f"Title {i}\nLead {i}\n{(f'long text {i} ' * 50).strip()}" for i in range(5)]


def test_main_text_without_texts_that_every_page_repeats(spark):
    pages = [f"<article><p>One {i}</p><div class=werbung>Buy now</div><p>Two {i}</p><p class=legal>All rights reserved</p></article>" for i in range(5)]
    assert texts_of(spark, pages) == [f"One {i}\nTwo {i}" for i in range(5)]
    assert texts_of(spark, pages[:1] * 5) == ["One 0\nBuy now\nTwo 0\nAll rights reserved"] * 5  # copies tell nothing


def test_main_text_where_class_names_only_contain_a_word(spark):
    pages = ["<body class=no-sidebar><article class='post comments-open'><p>Text</p><div class='share'>Tell others</div></article></body>",
             "<body class=sidebar><main id=comments><div class=header-image-text>Text</div><div class='cookie-notice x'>Cookies</div></main></body>"]
    assert texts_of(spark, pages) == ["Text", "Text"]


def test_main_text_without_surroundings_of_any_name(spark):
    names = """comment-list user-comments sidebar-left site-footer ad-slot cookie-bar main-nav related-articles""".split()
    page = "<body>{}<article><h1>Title</h1><p>Text</p>{}</article></body>"
    blocks = [f"<div class='{name}'><p>around</p></div>" for name in names]
    kept = "<div class='image-header text'>Picture</div>"
    assert texts_of(spark, [page.format(b, "") for b in blocks] + [page.format("", b) for b in blocks]) == ["Title\nText"] * 16
    assert texts_of(spark, [page.format(kept, "")]) == ["Picture\nTitle\nText"]


def test_main_text_keeps_headings_that_each_article_has(spark):
    """The same words as a plain heading in each article stay; a box that says the same on each page goes."""
    page = ("<body><div class=promise><h2>Our promise</h2><p>Fresh food</p></div><{0}><h1>Dish {1}</h1><h2>Ingredients</h2><ul><li>Salt<li>Leaf {1}</ul>"
            "<section><h2>Steps</h2><div><p>Cook {1}</p></div></section></{2}></body>")
    for tag in ("article", "div class=content"):
        pages = [page.format(tag, i, tag.split()[0]) for i in range(6)]
        assert texts_of(spark, pages) == [f"Dish {i}\nIngredients\nSalt\nLeaf {i}\nSteps\nCook {i}" for i in range(6)]


def test_main_text_of_deeply_nested_articles(spark):
    for depth in (30, 3000):
        pages = [f"<body>{'<div>' * depth}<article><header><h1>Title {i}</h1></header><p>Text {i}</p></article>{'</div>' * depth}</body>" for i in range(4)]
        assert texts_of(spark, pages) == [f"Title {i}\nText {i}" for i in range(4)]


def test_main_texts_of_no_pages(spark):
    assert main_text.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_vector_links_match_brute_force(spark, monkeypatch):
    rng, nan = random.Random(1), float("nan")
    base = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(10)]
    rows = [(i, [x + rng.gauss(0, 0.07) for x in base[i % 10]], i % 2) for i in range(150)]
    rows += [(200 + i, base[0], 0) for i in range(5)] + [(300, None, 0), (301, [0.0] * 16, 0), (302, [nan] * 16, 0), (303, base[0], None), (304, [], 1)]
    good = {i: (v, label) for i, v, label in rows if label is not None and v and any(v) and v[0] == v[0]}

    def near(a, b):
        dot = lambda x, y: sum(p * q for p, q in zip(x, y))
        return dot(a, b) >= 0.98 * (dot(a, a) * dot(b, b)) ** 0.5

    links, group = {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}
    for i, (v, label) in good.items():
        for j, (w, other) in good.items():
            if i != j and label == other and near(v, w):
                links[i] += 1
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    monkeypatch.setattr(vectors, "BLOCK", 4)  # several blocks a bucket
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: tuple(r)[1:] for r in vectors.near_vectors(table).collect()}
    found = sum(n for n, *_ in got.values())
    assert 0.97 * sum(links.values()) <= found <= sum(links.values())
    assert {i: r[1] for i, r in got.items()} == group
