import base64
import gzip
import hashlib
import itertools
import random

import pytest

from feedlake.llm import warc
from feedlake.llm.main_text import extract_main_text, main_text, minimum_cut

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>if (a<b) x="</p>";</script></head><body class="page">
<header class="site-header"><a href="/">Home</a><p>The site of many long stories about everything, every day.</p></header>
<nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></nav><div id="cookie-notice">We use cookies on this site. Please agree to them.</div>
<article><header><h1>Big &amp; small</h1></header><p>First <b>bold</b>ed&nbsp;words,<br>and
 more of them.</p><p>Yes.<p>An <a href="x">inner link</a> in a longer sentence that goes on &#8212; truly.
<div class="ad-slot">Buy this now, it is really very cheap, and everybody has one by now.</div>
<p>The end comes after the advert, as it often does.</p>
<section class="comments"><p>A reader writes that the article was quite good, on the whole.</p></section></article>
<aside><p>Other stories that you may like to read on this site today.</p></aside><form>Your name <input name=n> <button>Go</button></form>
<footer>&copy; 2024 Somebody. All rights reserved.</footer></body></html>"""
MAIN = ["Big & small", "First bolded words, and more of them.", "Yes.", "An inner link in a longer sentence that goes on — truly.",
        "The end comes after the advert, as it often does."]


def test_article_is_kept_and_the_rest_dropped():
    assert main_text(PAGE).split("\n\n") == MAIN


@pytest.mark.parametrize("icon", ['<svg class="icon"/>', "<svg viewBox='0 > 1' />", "<math/>"])
def test_text_after_a_self_closed_icon_is_kept(icon):
    page = f"<article><p>Before the icon.</p>{icon}<p>After the icon.</p><svg><text>Drawn</text></svg><p>The end.</p></article>"
    assert main_text(page) == "Before the icon.\n\nAfter the icon.\n\nThe end."


@pytest.mark.parametrize("container", ['article class="post category-legal"', 'div class="content has-sidebar"', 'article class="post legal"',
                                       'div id="content" class="widget"', 'main class="search"'])
def test_a_boilerplate_name_does_not_empty_a_content_container(container):
    long = "The river rose for three days before anybody in the village thought of moving the animals to the higher fields behind the old mill. "
    assert main_text(f"<{container}><p>{long}</p><p>Then it fell.</p><p>{long}</p></{container.split()[0]}>").split("\n\n") == [long.strip(), "Then it fell.", long.strip()]


@pytest.mark.parametrize("container", ['div class="sidebar"', 'div class="comment-content"', 'aside class="content sidebar"', 'article hidden'])
def test_boilerplate_stays_out_however_long(container):
    assert main_text(f"<{container}><p>{'Many words that belong to something else. ' * 9}</p></{container.split()[0]}>") == ""


@pytest.mark.parametrize("page", [None, "", "   ", "<", "<p", "<!-- open", "<script>x", "<nav><p>Menu</nav>", "</div></p>"])
def test_pages_without_content(page):
    assert main_text(page) in ("", "<")


def test_plain_and_very_long_pages():
    assert main_text("Just some text, 1 &lt; 2") == "Just some text, 1 < 2"
    many = [f"Paragraph number {i} of a long page." for i in range(20_000)]
    assert main_text("<article>" + "".join(f"<p>{p}" for p in many) + "</article>") == "\n\n".join(many)


def test_cut_equals_the_best_of_all_labellings():
    rng = random.Random(7)
    for _ in range(60):
        n = rng.randint(1, 8)
        scores = [rng.choice([-1, 1]) * rng.randint(0, 9) for _ in range(n)]
        ties = [(a, b, rng.randint(1, 5)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(labels):
            return sum(abs(s) for s, keep in zip(scores, labels) if keep != (s > 0)) + sum(c for a, b, c in ties if labels[a] != labels[b])

        assert cost(minimum_cut(scores, ties)) == min(map(cost, itertools.product([False, True], repeat=n)))


SCHEMA = "page_id bigint, url string, html string, text string, key string"


def test_texts_of_a_table(spark):
    rows = [(1, "u", PAGE, "t", "k"), (None, None, None, None, None), (2, "v", "", "t", "k"), (1, "u", PAGE, "t", "k")]
    got = extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.page_id, r.url, r.text, r.n_chars) for r in got] == [(r[0], r[1], t := main_text(r[2]), len(t)) for r in rows]
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 4)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 600)
    pages = [(i, f"https://{'www.' * (i % 2)}site{i % 5}.example/{i % 7}?q=ü {i % 3}", f"<p>{i % 9}é" * (i % 4), "t", "k") for i in range(120)]
    pages += [(500 + i, "http://hot.example/", f"v{i}", "t", "k") for i in range(60)]
    pages += [(900, None, None, "t", "k"), (901, "no scheme", "x" * 200_000, "t", "k"), (902, "http://a\r\nb/ c", "same", "t", "k"), (None, "http://n/", "same", "t", "k"), (902, "http://a\r\nb/ c", "same", "t", "k")]
    table, root = spark.createDataFrame(pages, SCHEMA).repartition(3), str(tmp_path / "root")
    captures = warc.write_archives(table, root, str(tmp_path / "work"), min_bytes=1)
    index = warc.write_index(captures, root, str(tmp_path / "work"))
    found = warc.find_captures(captures.select("key"), index, root)
    assert sorted(map(str, found.collect())) == sorted(map(str, captures.collect()))
    got = warc.read_records(found, root, with_payload=True).collect()
    newest = {}
    for page_id, _, html, *_ in pages:
        newest[html or ""] = max(-1 if page_id is None else page_id, newest.get(html or "", -1))
    expected = []
    for page_id, _, html, *_ in pages:
        body, refers = (html or "").encode(), None
        if body and newest[html] != (-1 if page_id is None else page_id):
            refers = newest[html]
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        expected.append(str((page_id, len(body), digest, "response" if refers is None else "revisit", refers, body if refers is None else None)))
    assert sorted(str((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload))) for r in got) == sorted(expected)
    some = warc.find_captures(spark.createDataFrame([("example,hot)/",), ("nothing",)], "key string"), index, root)
    assert sorted(r.page_id for r in some.collect()) == list(range(500, 560))


def test_archives_are_plain_warc(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([(1, "http://a/b", "hi", "t", "k")], SCHEMA), str(tmp_path / "r"), str(tmp_path / "w"))
    [path] = (tmp_path / "r").glob("*.warc.gz")
    data = gzip.decompress(path.read_bytes())
    head, http, payload = data.split(b"\r\n\r\n", 2)
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and b"WARC-Target-URI: http://a/b" in head
    assert http.startswith(b"HTTP/1.1 200 OK") and payload == b"hi\r\n\r\n"


def test_no_pages_give_no_archives(spark, tmp_path):
    captures = warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "r"), str(tmp_path / "w"))
    index = warc.write_index(captures, str(tmp_path / "r"), str(tmp_path / "w"))
    assert warc.read_records(warc.find_captures(captures.select("key"), index, str(tmp_path / "r")), str(tmp_path / "r")).count() == 0


STORY = "<p>" + "The long story goes on with plain words and no links at all. " * 5 + "</p>"


def _text(spark, page):
    return extract_main_text(spark.createDataFrame([(1, "u", page)], "page_id bigint, url string, html string")).first().text


@pytest.mark.parametrize("teaser", [
    "<a href=x><h3>Another story</h3></a>", "<div><a href=x><div><h3>Another story</h3></div><p>Read what happened next door</p></a></div>",
    "<ul><li><a href=x><h3>Another story</h3><p>with a summary</p></a><li><a href=y><h4>One more</h4></a></ul>"])
def test_linked_teasers_are_left_out(spark, teaser):
    assert _text(spark, f"<body><article><h1>Title</h1>{STORY}</article>{teaser}</body>") == "Title\n\n" + STORY[3:-4].strip()


@pytest.mark.parametrize("tag", ["button", "select", "object", "canvas", "svg", "video", "template"])
def test_an_unclosed_element_does_not_hide_the_article(spark, tag):
    assert STORY[3:-4].strip() in _text(spark, f"<body><{tag} class=x><article>{STORY}</article><{tag}>inner</{tag}></body>")
    assert _text(spark, f"<body><article>{STORY}<{tag}>inner</{tag}></article></body>") == STORY[3:-4].strip()


@pytest.mark.parametrize("name", ["werbung", "kommentare", "publicité", "commentaires", "publicidad", "comentarios"])
def test_boilerplate_names_in_other_languages(spark, name):
    other = "<p>" + "Something else that nobody asked for stands here. " * 3 + "</p>"
    assert _text(spark, f"<body><article>{STORY}</article><div class='{name}'>{other}</div></body>") == STORY[3:-4].strip()
