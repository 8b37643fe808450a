"""Page text and personal data on small made-up rows; all names, numbers and addresses are invented."""

import random
import re
import time

import pytest

from cinereview.llm import main_text as mt
from cinereview.llm import personal_data as pd_
from cinereview.llm.page_examples import LABELLED_PAGES

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/x">One</a></li><li><a href="/y">Two</a></li></ul></nav><!-- ad > 1 --><div class="ad">Seven words that sell you a lamp.</div>
<article><h1>Tea &amp; toast</h1><p><b>First  line.<br><p>A &lt;b&gt; is
 not&nbsp;bold, 1 < 2.</p><p>No.</p><p>See <a title="a > b" href="/z">this</a> one.</p></article>
<section id="comments"><p>I read this long comment twice and still do not know what it says.</p></section><footer>&copy; Us</footer></body></html>"""


def test_main_text_of_a_page():
    assert mt.main_text(PAGE) == "Tea & toast\nFirst line.\nA <b> is not bold, 1 < 2.\nNo.\nSee this one."
    assert [mt.main_text(x) for x in (None, "", "<p></p>", "<script>x")] == [""] * 4


STORY = "The ferry to the island was late again on Monday because of thick fog over the whole bay. " * 3


@pytest.mark.parametrize(("page", "text"), [
    ("<body class='no-sidebar'><nav><a href='/'>Home</a></nav><article><h1>Fog</h1><p>STORY</p></article></body>", "Fog\nSTORY"),
    ("<div class='with-menu page-sidebar-wrap'><div class='main-menu'><a href='/'>Home</a></div><article class='post has-comments'><h1>Fog</h1><p>STORY</p></article></div>", "Fog\nSTORY"),
    ("<article><h1><a href='/fog'>Fog on the bay</a></h1><p>STORY</p><ul><li><a href='/x'>The old timetable</a></li></ul><p>It is done.</p></article>", "Fog on the bay\nSTORY\nThe old timetable\nIt is done."),
    ("<p>Closed on Mondays.</p>", "Closed on Mondays."),
    ("<article><p>One <svg class='i'/>two <svg><text>no</text></svg>three.</p><button-row>Four five.</button-row></article>", "One two three.\nFour five."),
    ("<article><p>STORY</p></article><div class='post-comments'><p>STORY</p></div><aside><article>STORY</article></aside>", "STORY"),
])
def test_articles_stay_whole(page, text):
    assert mt.main_text(page.replace("STORY", STORY)) == text.replace("STORY", STORY.strip())


@pytest.mark.parametrize("piece", ["<p ", "<p '", '<p "x', "<script ", "<svg '", "<div>", "</section>", "<div></b>", "<!", "<a class=", "&#", "<"])
def test_time_grows_with_the_page(piece):
    begun = time.process_time()
    mt.main_text(piece * (500_000 // len(piece)) + "</section>" * 50_000)
    assert time.process_time() - begun < 20


def test_held_out_example_pages():
    right = total = 0
    for i, page in enumerate(LABELLED_PAGES):
        tree = mt.Tree(*mt.labelled_blocks(LABELLED_PAGES[:i] + LABELLED_PAGES[i + 1 :]))
        rows, labels = mt.labelled_blocks([page])
        right += (tree.predict(rows) == labels).sum()
        total += len(labels)
    assert right / total > 0.85


def test_page_table(spark):
    rows = [(1, "u", PAGE, "clash"), (1, "u", PAGE, "clash"), (None, None, None, None), (2, "v", "<p>x" * 5000, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = mt.with_main_text(pages).collect()
    assert len(got) == 4 and got[0].text == got[1].text == mt.main_text(PAGE) and got[2].text == ""
    assert mt.with_main_text(pages.limit(0)).count() == 0


def plain_spans(text):
    """The base patterns applied as they are stated."""
    out = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = re.sub("[^0-9]", "", m[0])
        total = sum(int(c) if i % 2 == 0 else (2 * int(c)) // 10 + (2 * int(c)) % 10 for i, c in enumerate(reversed(d)))
        out += [(*m.span(), "card")] * (12 <= len(d) <= 19 and total % 10 == 0)
    out += [(*m.span(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(out)


def test_base_spans_equal_the_stated_patterns():
    rng = random.Random(2)
    for _ in range(4000):
        text = "".join(rng.choices(["a", "B", "@", ".", "-", "+", "1", "255", "300", " ", "4111 1111 1111 1111", "é", "(", ")", "\n", "x@y.z"], k=rng.randint(0, 25)))
        assert sorted(pd_.personal_spans(text)[0]) == plain_spans(text), text


@pytest.mark.parametrize(("text", "found"), [
    ("write to jo.doe [at] mail (dot) example [dot] com today", "email:9:49"),
    ("write to jo at mail dot com today", "email:9:27"),
    ("ｊｏ＠ｍａｉｌ．ｃｏｍ", "email:0:11"),
    ("call +1 five five five, 0 1 7 seven seven 1 2 now", "phone:5:45"),
    ("jo.doe[@]mail[.]com", "email:0:19"),
    ("ask jo @ mail . co . uk . Thanks", "email:4:23"),
    ("from 192[.]168[.]1[.]1 on", "ip:5:22"),
    ("from 192 dot 168 dot 1 dot 1 on", "ip:5:28"),
    ("me @ home. then (.) 1 . 2 . 3", ""),
    ("we met at noon and the dot on the map moved", ""),
    ("one two three, she said at last", ""),
])
def test_disguises_are_found_in_place(text, found):
    base, more = pd_.personal_spans(text)
    assert base == [] and pd_.listed(more) == found


@pytest.mark.parametrize(("text", "base", "more"), [
    ("to j\u043ehn@example.com now", "email:5:19", "email:3:19"),
    ("to jo@mail.example [dot] com now", "email:3:18", "email:3:28"),
    ("card 4111 1111 1111 111 one now", "", "card:5:27"),
    ("to jo@mail.example, \u043ekay", "email:3:18", ""),
])
def test_partly_disguised_identifiers_are_found_whole(text, base, more):
    assert tuple(map(pd_.listed, pd_.personal_spans(text))) == (base, more)


@pytest.mark.parametrize("piece", ["1 ", "7", "one ", "1-", "a@", "+1", "(at) ", " dot ", "1.", "[.]", " @ a", "x@y.zz ", "\u043ej@y.zz ", "1 dot "])
def test_time_grows_with_the_text(piece):
    for disguise in ("", " (at) one"):
        begun = time.process_time()
        pd_.personal_spans(piece * (500_000 // len(piece)) + disguise)
        assert time.process_time() - begun < 20


def test_documents_table(spark):
    rows = [(1, "é a@b.cd", "x"), (1, "é a@b.cd", "x"), (None, None, None), (2, "7" * 50000 + " 1.2.3.4", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    assert [r.spans for r in pd_.personal_data(docs.coalesce(1)).collect()] == ["email:2:8", "email:2:8", "", "ip:50001:50008"]
    assert pd_.personal_data(docs.limit(0)).count() == 0
