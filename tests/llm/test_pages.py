"""Main text and archive conversion on made-up pages."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from ingestwatch.llm import archives, main_text

PAGE = """<!DOCTYPE html><html><head><title>Shop</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/b">More</a></li></ul></nav><div class="ad">Buy this thing now.</div>
<div id="cookie-notice">We use cookies.</div><article><header><h1>A   title &amp; more</h1></header>
<p><b>First <i>part</i><br>of it&nbsp;all<p>Yes.</p><form><p>Your mail</p></form><p>Last <a href="x">words</a> of a
longer paragraph.</p><div class="comments"><p>I was here first</p></div></article><aside>See also</aside>
<footer>&copy; us</footer>"""


def test_main_text(spark):
    rows = [(1, "u", PAGE, "t"), (2, None, None, "t"), (None, "v", "", "t"), (1, "u", PAGE, "t"),
            (4, "w", "<article><p>" + "word " * 50_000 + "</article>", "t"), (5, "x", "a < b <", "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = main_text.extract_main_text(pages).collect()
    wanted = "A title & more First part of it all Yes. Last words of a longer paragraph."
    assert [r.text for r in found if r.page_id == 1] == [wanted] * 2
    assert sorted(r.n_chars for r in found if r.page_id != 5) == [0, 0, len(wanted), len(wanted), 249_999]
    assert main_text.extract_main_text(pages.where("false")).count() == 0


@pytest.fixture(scope="module")
def tree(spark):
    return main_text.train_tree(spark)


@pytest.mark.parametrize("wrapper", [
    '<div class="content has-sidebar">', '<div class="elementor-widget">', '<div id="main" class="no-sidebar">',
    '<div class="widget">', "<section id=banner>", '<form id="search">', '<div class="sidebar"><article>',
    '<div class="comments"><main>', "<div data-note='class=\"comments\"'>"])
def test_articles_in_marked_elements(tree, wrapper):
    long = " ".join(["word"] * 90) + "."
    page = f"""<nav><a href="/">Home</a></nav>{wrapper}<div class="entry-header"><h1>The title of it</h1></div>
        <p>{long}</p><p>A short one.</p><p>{long}</p>"""
    assert main_text.main_text(page, tree) == f"The title of it {long} A short one. {long}"


@pytest.mark.parametrize("words", [20, 45, 60, 200])
@pytest.mark.parametrize("article", ["<article><p>{}</p></article>", "<div><h1>News</h1><p>{}</p></div>"])
def test_adverts_beside_a_short_article(tree, words, article):
    short, advert = "Ten words are all that this short article has today.", " ".join(["buy"] * words)
    for page in (f'{article.format(short)}<div class="ad">{advert}</div>', f'<div class="ad">{advert}</div>{article.format(short)}'):
        assert "buy" not in main_text.main_text(page, tree)


def test_long_paragraphs_in_marked_parts(tree):
    long, notice = " ".join(["word"] * 90) + ".", "We use cookies on this site."
    page = f"""<article><p>{long}</p><div class="widget"><p>{long}</p></div><div class="cookie-notice">{notice}</div>
        <p>{long}</p><ol class="comment-list"><li><article>{long}</article></ol></article><div class="site-footer">Us</div>"""
    assert main_text.main_text(page, tree) == " ".join([long] * 3)


def arc(version: str, records: list[tuple[str, bytes]], names: bool = True) -> bytes:
    """A made-up ARC file."""
    fields = archives.FIELDS[version]
    about = f"{version} 0 made-up\n{' '.join(fields) if names else ''}\n".encode()
    parts = []
    for url, kind, body in [("filedesc://x.arc", "text/plain", about), *((u, "text/html", b) for u, b in records)]:
        values = [url, "1.2.3.4", "20010203040506", kind, *["-"] * (len(fields) - 5), str(len(body))]
        parts += [" ".join(values).encode(), b"\n", body, b"\n"]
    return b"".join(parts)


def http(key: int | None, payload: bytes) -> bytes:
    return b"HTTP/1.1 200 OK" + (b"\r\nx-record-key: %d" % key if key is not None else b"") + b"\r\n\r\n" + payload


@pytest.mark.parametrize("version", ["1", "2"])
@pytest.mark.parametrize("names", [True, False])
def test_arc_records_by_version_and_length(version, names):
    records = [("http://a/", b"one\n\nhttp://b 1 2 3 4\n"), ("http://b/", b"")]
    content = arc(version, records, names)
    for file in (content, gzip.compress(content)):
        assert [(fields["URL"], block) for _, fields, block in archives.read_arc(file)] == records
    *_, (_, fields, block) = archives.read_arc(arc(version, [("http://a/", b"cut off")])[:-4])
    assert fields["truncated"] and block == b"cut "
    with pytest.raises(ValueError):
        list(archives.read_arc(content + b"junk line\n"))


def test_archives_become_warc_and_back(spark, scratch):
    big, raw = b"<p>same</p>\r\n\r\nWARC/1.1\r\n\r\n" * 20, b"\xff\xfe\x00" * 50
    files = [("a.arc", arc("1", [("http://a/", http(7, big)), ("http://b/", http(3, big)), ("http://c/", http(9, b"x"))])),
             ("b.arc", arc("2", [("http://d/", http(3, big)), ("http://e/", http(4, b"x")), ("http://f/", http(5, b""))])),
             ("c.arc", arc("1", [("http://g/", http(None, big)), ("http://h/", raw)]))]
    table = spark.createDataFrame(files, "path string, content binary")
    rows = archives.convert_archives(table, f"{scratch}/warc").collect()
    def digest(payload):
        return hashlib.sha256(payload).hexdigest()

    first = [r for r in rows if r.payload_digest == digest(big) and r.record_type == "response"]
    assert [r.key for r in first] == [3]
    others = [r for r in rows if r.payload_digest == digest(big) and r.record_type == "revisit"]
    assert sorted((r.key or 0, r.payload_bytes, r.refers_to) for r in others) == [(k, len(big), 3) for k in (0, 3, 7)]
    rest = {(r.key, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows
            if r.payload_digest != digest(big)}
    assert rest == {(9, 1, digest(b"x"), "response", None), (4, 1, digest(b"x"), "response", None),
                    (5, 0, digest(b""), "response", None), (None, 150, digest(raw), "response", None)}
    assert archives.convert_archives(table.where("false")).count() == 0


def test_short_arc_dates():
    assert archives.warc_time("20010203040506") == "2001-02-03T04:05:06Z"
    assert archives.warc_time("20010203") == "2001-02-03T00:00:00Z"
