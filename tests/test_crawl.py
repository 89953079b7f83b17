"""Product page extraction and crawl outputs on hand-made pages (all markup is made up)."""

from __future__ import annotations

import datetime

import pytest

from gemtrail.functions.html import image_sources, title_text, web_address
from gemtrail.operators import crawl as C
from gemtrail.sources import sheets


def test_title_text_rules():
    assert title_text('<h1>x</h1><h1 class="a page-title"> <b>A</b> &amp; B </h1>') == "A & B"
    assert title_text('<h1 class="page-title-x">A</h1>') is None
    assert title_text('<H1 CLASS="Page-Title">A</H1>') is None
    assert title_text('<div><H1 Class="page-title"></H1></div>') == ""
    assert title_text('<h1 class="page-title">R&eacute;ne <span>&quot;Or&quot;</span></h1><h1 class="page-title">2</h1>') == 'Réne "Or"'
    assert title_text("<p>no heading</p>") is None
    assert title_text(None) is None


def test_image_sources_rules():
    html = '<img src="/a.png"><img data-src="b.png"><IMG SRC=/c.png?w=1&amp;h=2><img src=""><img src="/a.png">'
    assert image_sources(html) == ["/a.png", "/c.png?w=1&h=2", "", "/a.png"]
    assert image_sources("") == []


def _pages(spark):
    t1, t2 = datetime.datetime(2021, 1, 1), datetime.datetime(2021, 1, 2)
    rows = [
        ("https://s.example/a-1.html", 200, '<h1 class="page-title">Ring A</h1><img src="https://m.example/x/a.jpg"><img src="/logo.svg">', t1),
        ("https://s.example/a-1.html", 404, None, t2),
        ("https://s.example/b-2.html", 301, '<img src="//m.example/y/a.jpg"><img src="/logo.svg">', t1),
        ("https://s.example/c-3.html", 200, '<h1 class="page-title">Ring C</h1><img src="HTTPS://m.example/z/c.jpg?v=2">', t1),
        ("https://s.example/c-3.html", 500, None, t1),
    ]
    return spark.createDataFrame(rows, "url string, status_code int, html string, fetched_at timestamp")


def _refs(spark):
    rows = [("1", "https://s.example/a-1.html"), ("2", "https://s.example/b-2.html"), ("3", "https://s.example/c-3.html"),
            ("3", "https://s.example/c-3.html"), ("4", "https://s.example/d-4.html"), (None, "https://s.example/c-3.html")]
    return spark.createDataFrame(rows, "product_id string, url string")


def test_attach_pages_takes_latest_fetch(spark):
    got = {r.url: (r.status_code, r.name_page, r.image_page) for r in C.attach_pages(_refs(spark), _pages(spark)).collect()}
    assert got == {
        "https://s.example/a-1.html": (404, False, False),
        "https://s.example/b-2.html": (301, False, True),
        "https://s.example/c-3.html": (500, False, False),
        "https://s.example/d-4.html": (None, False, False),
    }


def test_manifest_and_counts(spark):
    refs = _refs(spark)
    pages = _pages(spark)
    manifest = {r.src: (r.file_name, r.is_absolute, r.name_count) for r in C.image_manifest(refs, pages).collect()}
    assert manifest == {"//m.example/y/a.jpg": ("a.jpg", False, 1), "/logo.svg": ("logo.svg", False, 1)}
    counts = C.unique_images(refs, pages).first()
    assert (counts.pages, counts.sources, counts.unique_sources) == (1, 2, 2)


def test_product_names_come_from_each_url_s_latest_page(spark):
    got = {tuple(r) for r in C.crawl_product_names(_refs(spark), _pages(spark)).collect()}
    assert got == set()  # the latest fetches of a, b and c give no name page
    first = _pages(spark).where("status_code < 400")
    got = {tuple(r) for r in C.crawl_product_names(_refs(spark), first).collect()}
    assert got == {("1", "https://s.example/a-1.html", "Ring A"), ("3", "https://s.example/c-3.html", "Ring C")}


@pytest.mark.parametrize("reference, address", [
    ("g", "http://a/b/c/g"), ("./g/", "http://a/b/c/g/"), ("/g", "http://a/g"), ("//g", "http://g"), ("?y", "http://a/b/c/d;p?y"),
    ("g?y#s", "http://a/b/c/g?y#s"), ("#s", "http://a/b/c/d;p?q#s"), ("", "http://a/b/c/d;p?q"), (".", "http://a/b/c/"), ("..", "http://a/b/"),
    ("../g", "http://a/b/g"), ("../..", "http://a/"), ("../../../g", "http://a/g"), ("/./g", "http://a/g"), ("/../g", "http://a/g"),
    ("g.", "http://a/b/c/g."), ("..g", "http://a/b/c/..g"), ("./g/.", "http://a/b/c/g/"), ("g/../h", "http://a/b/c/h"),
    ("g;x=1/../y", "http://a/b/c/y"), ("g?y/../x", "http://a/b/c/g?y/../x"), ("HTTPS://m/x/../y", "HTTPS://m/y"),
    ("http:g", None), ("data:image/png;base64,AA", None), ("ftp://a/b", None),
])
def test_addresses_are_resolved_against_their_page(reference, address):
    assert web_address(reference, "http://a/b/c/d;p?q") == address


def test_addresses_need_a_web_page():
    assert web_address("g", "http://a") == "http://a/g" and web_address("g", "a/b") is None


def test_catalogue_lists_each_product_s_own_pictures(spark):
    day = datetime.datetime(2021, 1, 1)
    body = lambda name, *pictures: f'<h1 class="page-title">{name}</h1>' + "".join(f'<img src="{p}">' for p in pictures)
    pages = spark.createDataFrame([
        ("https://s.example/a/1", 200, body("Ring B", " ring.jpg ", "/logo.svg", "", "/both.jpg"), day),
        ("https://s.example/a/2", 200, body("Ring A", "ring.jpg", "../logo.svg", "data:x"), day),
        ("https://s.example/b/1", 200, body("", "/logo.svg", "/both.jpg", "b.jpg"), day),
        ("https://s.example/c/1", 301, body("Moved", "c.jpg"), day),
        ("https://s.example/home", 200, body("Shop", "/a/ring.jpg"), day),
        ("https://s.example/unseen", 200, body("Unseen", "/b/b.jpg"), day),
    ], "url string, status_code int, html string, fetched_at timestamp")
    refs = [("1", "a/1"), ("1", "a/1"), ("1", "a/2"), ("2", "b/1"), ("3", "c/1"), ("4", "gone"), ("5", "a/2"), (None, "home")]
    refs = [(product, f"https://s.example/{path}") for product, path in refs] + [("6", None)]
    got = {r[0]: tuple(r)[1:] for r in C.product_catalogue(spark.createDataFrame(refs, "product_id string, url string"), pages).collect()}
    s = "https://s.example/"
    assert got == {
        "1": ("Ring A", 2, [s + "a/ring.jpg"]),  # the page without a product takes nothing away
        "2": (None, 1, [s + "b/b.jpg"]),
        "3": (None, 1, [s + "c/c.jpg"]),
        "4": (None, 0, []),
        "5": ("Ring A", 1, []),  # product 1 alone also shows its ring elsewhere
    }


def test_url_sheets_are_read_named_and_written(spark, scratch):
    lines = [
        ("a", 1, ",Product_ID,Product_URL"), ("a", 2, "0,1,https://s.example/a-1.html"), ("a", 3, "1,,https://s.example/c-3.html"),
        ("b", 1, '"Product_URL","Product_ID"'), ("b", 2, '"https://s.example/c-3.html","3, ""x"""'), ("b", 3, '"","4"'),
        ("b", 4, '"https://s.example/none.html","5"'),
    ]
    rows = sheets.url_sheet_rows(spark.createDataFrame(lines, "sheet_name string, line_number bigint, line string"))
    assert {tuple(r) for r in rows.collect()} == {
        ("a", "1", "https://s.example/a-1.html"), ("a", None, "https://s.example/c-3.html"), ("b", '3, "x"', "https://s.example/c-3.html"),
        ("b", "4", None), ("b", "5", "https://s.example/none.html"),
    }
    named = sheets.name_url_sheet(rows.select(*sheets.SHEET_COLUMNS), _pages(spark).where("status_code < 400"))
    sheets.write_csv(named, f"{scratch}/named")
    back = sheets.read_url_csv(spark, f"{scratch}/named").select("Product_ID", "Product_URL", "Product_Name")
    assert {tuple(r) for r in back.collect()} == {
        ("1", "https://s.example/a-1.html", "Ring A"), ('3, "x"', "https://s.example/c-3.html", "Ring C")}
