"""Page archives as exact round trips, and the main text of made-up pages."""

from __future__ import annotations

import hashlib
import itertools
import random
import time

from spreadledger.llm.main_text import Block, content_side, extract, main_text, ties
from spreadledger.llm.web_archive import read_records, write_archives

PAGES = "page_id long, url string, html string"


def test_archives_round_trip(spark):
    big = "<p>é" + "z" * 1500
    rows = [(1, "http://a b\r\n", big), (2, None, big), (3, "x", big + "!"), (4, "x", None), (5, "", ""), (6, "u", "a\r\n\r\nb"), (6, "u", "a\r\n\r\nb")]
    rows += [(i, f"http://x/{i}", f"page {i} " * 50) for i in range(10, 60)]
    folder, index = write_archives(spark.createDataFrame(rows, PAGES), archive_bytes=2000)
    assert index.select("archive").distinct().count() > 1
    found = read_records(folder, index).collect()
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest) for r in found) == sorted(
        (i, len((html or "").encode()), hashlib.sha1((html or "").encode()).hexdigest()) for i, _, html in rows
    )
    assert {(r.page_id, r.refers_to) for r in found if r.record_type == "revisit"} == {(1, 2)}
    html = {i: (text or "").encode() for i, _, text in rows}
    assert all(r.payload == html[r.page_id] for r in found if r.record_type == "response")
    some = read_records(folder, index.filter("page_id in (3, 20)")).collect()
    assert sorted(r.page_id for r in some) == [3, 20]


def test_archives_of_no_pages(spark):
    folder, index = write_archives(spark.createDataFrame([], PAGES))
    assert read_records(folder, index).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><a href=/>Site name</a></header><div class="cookie-notice">We use cookies on this site.</div><nav><ul><li><a href=a>One</a><li><a>Two</a></ul></nav>
<main><div class="post"><h1>The title</h1><p>First   paragraph with <b>bold</b> &amp; more words in it.<p>Second one.<div class="ad">Buy this now.</div>
<p>Third paragraph, which ends<br>here.</div><section id="comments"><p>Nice article, thank you very much for it.</p></section></main>
<aside><p>Related things to read at another time.</p></aside><form><label>Your mail</label><input></form><footer>&copy; Somebody</footer></body></html>"""


def test_main_text(spark):
    want = "The title\nFirst paragraph with bold & more words in it.\nSecond one.\nThird paragraph, which ends here."
    assert extract(PAGE) == want
    found = main_text(spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", "")], PAGES)).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in found] == [(1, want, len(want)), (2, "", 0), (3, "", 0)]
    assert extract("<body><p>A page without any marked parts still has this long and plain sentence of text.</p>") != ""


def test_wrappers_named_like_boilerplate_keep_their_text():
    text = "This paragraph tells the story of the page in a whole and plain sentence, long enough to be read as text."
    rest = "<nav><a href=a>One</a></nav><div class=comments><p>I have read all of this and have to say that it is nice.</p></div>"
    for start, end in (("<form action=x>", "</form>"), ('<div class="page has-sidebar">', "</div>")):
        for inner in (f"<article><p>{text}</p></article>", f"<main><p>{text}</p></main>", f"<p>{text}</p><p>{text}</p>"):
            found = extract(f"<body>{start}{inner}{rest}{end}</body>")
            assert set(found.split("\n")) == {text}
    assert extract(f"<body><aside><main><p>{text}</p></main></aside><div hidden><main><p>Hidden. {text}</p></main></div>") == text


def test_odd_markup():
    text = "This paragraph tells the story of the page in a whole and plain sentence, long enough to be read as text."
    other = text.replace("This", "That")
    both = f"{text}\n{other}"
    for first in (
        f"<p title=don't>{text}</p><p>{other}</p>",
        f"<p title=don't>{text}</p><p title=can't>{other}</p>",
        f'<p title="a > b" data-id=ad>{text}</p><p title="hidden class of style">{other}</p>',
        f"<p>{text}</p><svg class=x /><p>{other}</p>",
        f"<p>{text}</p><datalist><option>One<option>Two</datalist><p>{other}</p>",
        f"<p>{text}</p><!--><p>{other}</p><script>var a = '</p>' </script >",
        f"<P>{text}</P></section><button>Press<p>{other}</p>".replace("<button>Press", "<button>"),
        f"<p>{text}</p><p>{other}</p><a href='x",
    ):
        assert extract(f"<body><main>{first}") == both
    assert extract(f"<main><p>{text} 1 < 2 &lt;b&gt; a<3</p></main>") == f"{text} 1 < 2 <b> a<3"


def test_huge_pages_take_time_in_proportion():
    text = "This sentence of the page is long enough to be read as a part of its text, and it ends here. "
    pages = [
        "<main>" + f"<p>{text}<p><a href=x>One link</a><div>ok</div>" * 60_000,
        "<main>" + f"<p>{text}</p>" + "<a " * 1_000_000,
        "<main>" + f"<p>{text}</p>" + "<div>" * 300_000 + "</section>" * 300_000,
        "<main>" + f"<p>{text}</p>" + "<button><svg>" * 300_000,
    ]
    for page in pages:
        started = time.process_time()
        assert extract(page).startswith(text.strip())
        assert time.process_time() - started < 30


def test_cuts_are_minimal():
    scores = [2.0, -0.5, 1.0, -3.0, 0.5, -0.2]
    edges = [(0, 1, 0.6), (1, 2, 0.6), (2, 3, 0.3), (3, 4, 0.3), (4, 5, 0.9), (0, 5, 0.1)]

    def cost(side):
        cut = sum(c for a, b, c in edges if side[a] != side[b])
        return cut + sum(abs(x) for x, kept in zip(scores, side, strict=True) if (x > 0) != kept)

    rng = random.Random(3)
    for _ in range(150):
        best = min(map(cost, itertools.product([True, False], repeat=len(scores))))
        assert abs(cost(content_side(scores, edges)) - best) < 1e-6
        # Blocks of a made-up page, whose elements nest.
        opened, blocks = [0], []
        for n in range(1, 10):
            opened = opened[: rng.randint(1, len(opened))] + [n] * rng.randint(0, 1)
            blocks.append(Block("", opened[-1], rng.uniform(-1.5, 1.5)))
        scores, edges = [b.score for b in blocks], ties(blocks)
