"""WARC archives by exact round trip, damaged ones included, and main text of made-up pages."""

import base64
import hashlib
import struct
import time

import pytest
import zstandard

from catfold.llm import html_text, warc


@pytest.fixture(scope="module")
def pages(spark):
    body = "<p>" + "Some words, and more words. " * 12 + "</p>"
    rows = [(i, f"http://example.org/{i}", body + str(i % 7)) for i in range(60)]
    rows += [(60, None, None), (61, "http://x.example/a b\r\nX: y", ""), (None, "http://none.example/", "alone"), (63, "", "é" * 9)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_round_trip(spark, pages, scratch):
    warc.write_archives(pages.repartition(3), scratch, date="2024-01-01T00:00:00Z")
    rows = {r.record_id: r for r in warc.read_archives(spark, scratch).collect()}
    source = {f"<urn:page:{r.page_id if r.page_id is not None else 'null'}>": r for r in pages.collect()}
    source = {k if "null" not in k else next(x for x in rows if x not in source): v for k, v in source.items()}
    assert rows.keys() == source.keys() and not any(r.error for r in rows.values())
    largest = {}
    for r in source.values():
        largest[r.html or ""] = max(largest.get(r.html or "", -1), -1 if r.page_id is None else r.page_id)
    for key, r in rows.items():
        payload, page = (source[key].html or "").encode(), source[key].page_id
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = largest[source[key].html or ""]
        if page in (first, None):
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"<urn:page:{first}>", None)


def test_small_payloads_are_never_revisits(spark, pages, scratch):
    warc.write_archives(pages, scratch, date="2024-01-01T00:00:00Z", min_revisit_bytes=10_000)
    assert {r.record_type for r in warc.read_archives(spark, scratch, with_payload=False).collect()} == {"response"}


def test_no_pages(spark, pages, scratch):
    warc.write_archives(pages.limit(0), scratch, date="2024-01-01T00:00:00Z")
    assert warc.read_archives(spark, scratch).count() == 0


def record(text: bytes, length=None) -> bytes:
    head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n" \
           f"Content-Length: {len(text) if length is None else length}\r\n\r\n"
    return head.encode() + text + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [False, True])
def test_foreign_archive_with_dictionary(packed):
    """Deliberately damaged frames between sound ones."""
    samples = [record(b"some page text %d " % i * 20) for i in range(200)]
    dictionary = zstandard.train_dictionary(4096, samples)
    content = dictionary.as_bytes()
    if packed:
        content = zstandard.ZstdCompressor().compress(content)
    archive = struct.pack("<II", warc.DICTIONARY_MAGIC, len(content)) + content
    compress = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress
    broken = bytearray(compress(samples[1]))
    broken[-1] ^= 255
    archive += compress(samples[0]) + bytes(broken) + compress(record(b"short", 9)) + compress(samples[2]) + compress(samples[3])[:-9]
    found = list(warc.frames(archive))
    assert [isinstance(f, ValueError) for f in found] == [False, True, False, False, True]
    assert warc.parsed(found[0], True)["payload"] == b"some page text 0 " * 20
    with pytest.raises(ValueError, match="length"):
        warc.parsed(found[2], True)
    with pytest.raises(ValueError):
        warc.parsed(b"HTTP/1.1 200 OK\r\n\r\n", True)


ARTICLE = ("<article class='post'><h1>Title &amp; more</h1><p>First  paragraph,\n with <b>bold</b> and <a href=x>a link</a>.</p>"
           "<p>Second<br>one, which is longer than the first and has commas, too.<p>Unclosed third</article>")
BLOCKS = ["Title & more", "First paragraph, with bold and a link.",
          "Second one, which is longer than the first and has commas, too.", "Unclosed third"]


@pytest.mark.parametrize("page", [
    f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav>{ARTICLE}<footer>(c)</footer>",
    f"<header><h1>Site</h1></header><div class='cookie-notice'><p>We use cookies, many, many.</p></div>{ARTICLE}"
    "<div id=comments><p>Nice one, really, really nice, thanks for it.</p></div>",
    f"<main>{ARTICLE}<section><article class='comment'><p>Nice, really, really nice.</p></article></section></main>",
    f"<script>if (a < b) document.write('<p>no</p>')</script><!-- <p>no</p> -->{ARTICLE}<aside><p>Read, this, too</p></aside>",
    f"<form><p>Your, name, please</p></form><div class='ad'>Buy, now, cheap</div>{ARTICLE}",
])
def test_article_without_its_surroundings(page):
    assert html_text.main_text(page) == "\n".join(BLOCKS)


@pytest.mark.parametrize("start,end", [
    ("<div class='content-sidebar-wrap'>", "</div>"), ("<div class='site no-sidebar'><main>", "</main></div>"),
    ("<form action=x>", "</form>"), ("<main><div class='content-sidebar-wrap'>", "</div></main>"),
    ("<div class='site no-sidebar'><form><div id='nav-wrap'>", "</div></form></div>")])
@pytest.mark.parametrize("element", ["article", "div"])
def test_wrappers_named_like_something_beside(start, end, element):
    """What is really beside the article stays out, inside of the wrapper and outside."""
    body = ARTICLE.replace("<article", f"<{element}").replace("</article", f"</{element}")
    extra = "<div class='sidebar'><p>Read this, too.</p></div><div id=comments><p>Nice one, thanks for it.</p></div>"
    assert html_text.main_text(f"<body>{start}{body}{extra}{end}{extra}</body>") == "\n".join(BLOCKS)


def test_long_comments_are_no_wrapper():
    """Made-up comments that are longer than the article."""
    comments = "<div id=comments>" + "<article class=comment><p>Nice one, really, thanks for it.</p></article>" * 30 + "</div>"
    assert html_text.main_text(f"<body>{ARTICLE}{comments}</body>") == "\n".join(BLOCKS)


def test_responses_are_reader_comments():
    responses = "<section id='responses'><h2>Responses</h2><p>I liked this piece a lot, thanks for writing it.</p></section>"
    assert html_text.main_text(f"<body><main>{ARTICLE}{responses}</main></body>") == "\n".join(BLOCKS)
    assert html_text.main_text(f"<body>{ARTICLE}{responses}</body>") == "\n".join(BLOCKS)


def test_quotations_inside_the_article():
    quotation = "<div class='social-embed'><blockquote>We are glad to open the bridge today.</blockquote></div>"
    advert = "<div class='social'><a href='/'>Share this</a> <a href='/'>Post it</a></div><div class='newsletter'>Get our news by mail.</div>"
    page = ARTICLE.replace("</article>", f"{quotation}{advert}</article>")
    assert html_text.main_text(f"<body>{page}</body>") == "\n".join([*BLOCKS, "We are glad to open the bridge today."])


@pytest.mark.parametrize("part", ["<div>x. ", "<form><div>Some text here. ", "<p><b>word ", "<li><ul>a "])
def test_time_grows_with_the_length_only(part):
    seconds = []
    for count in (10_000, 100_000):
        began = time.process_time()
        html_text.main_text(part * count)
        seconds.append(time.process_time() - began)
    assert seconds[1] < 30 * seconds[0] + 1


def test_container_without_article_element():
    text = "A sentence with a comma, and some length to it, repeated to weigh something. " * 3
    page = f"<div><ul><li><a href=a>One</a><li><a href=b>Two</a></ul><div id=body><p>{text}</p><p>{text}</p><p>Short.</p></div></div>"
    assert html_text.main_text(page) == "\n".join([text.strip(), text.strip(), "Short."])


def test_text_next_to_a_long_container():
    """Heading, lead, short section and closing paragraph belong to the article; links and labels don't."""
    text = "A sentence with a comma, and some length to it, repeated to weigh something. " * 3
    page = ("<div><a href=a>Home</a><h1>Title</h1><p>The lead says what it is about.</p><div>By Someone</div>"
            f"<div id=body>{f'<p>{text}</p>' * 40}</div><section><h2>Part</h2><p>A short section.</p></section>Bare text, too."
            "<p>The end is near.</p><ul><li><a href=b>More of this.</a></ul><h3>More</h3></div>")
    assert html_text.main_text(page).split("\n") == [
        "Title", "The lead says what it is about.", *[text.strip()] * 40, "Part", "A short section.", "Bare text, too.",
        "The end is near."]


@pytest.mark.parametrize("page,want", [(None, ""), ("", ""), ("<p>", ""), ("<", "<"), ("plain text", "plain text"),
                                       ("<p>a &lt; b &#233; &nbsp;</p>", "a < b é"), ("<a href='x>y", ""),
                                       ("<script>never closed", ""), ("<div><nav><p>only menus</p></nav></div>", "")])
def test_odd_pages(page, want):
    assert html_text.main_text(page) == want


def test_page_table(spark, pages):
    rows = html_text.extract_articles(pages).collect()
    assert len(rows) == 64 and all(r.n_chars == len(r.text) for r in rows)
    assert html_text.extract_articles(pages.limit(0)).count() == 0


def test_very_deep_page():
    assert html_text.main_text("<div>" * 3000 + "<p>deep</p>") == "deep"
