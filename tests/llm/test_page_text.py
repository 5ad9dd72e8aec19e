import math
from itertools import product

from lifelog.llm import page_text

MODEL = page_text.fit_content_model(page_text.labelled_pages())
STORY = "Something happened in the town today, and many people came to see it, as they told us later."
#: A made-up page unlike the labelled ones, with broken markup and odd references.
PAGE = f"""<!doctype html><title>no</title><script>var a = "<p>no</p>";</script><div class="top-menu"><a href=1>One</a><a href=2>Two</a></div>
<article class="news-item"><header><h1>Town &amp; people&nbsp;&#x21;</h1></header><p>{STORY}<p>Line one<br>line   <b>two<i></b> x&lt;y<ul><li>First<li>Second</ul>
<aside class="advert">Buy now</aside><p>{STORY}</article><div class="comments-list"><p>{STORY} I say.</p></div>
<form><label>Name</label><input value=x></form><footer><p>All rights reserved</p></footer>"""


def test_main_text_of_an_unseen_layout():
    assert MODEL.text(PAGE).split("\n\n") == ["Town & people !", STORY, "Line one line two x<y", "First", "Second", STORY]


def test_text_that_is_easily_lost():
    """Omitted end tags, linked sentences and formulas, in made-up pages of several layouts."""
    menu, foot = "<ul class=menu><li><a href=1>Home</a><li><a href=2>News</a></ul>", "<footer>All rights reserved</footer>"
    linked = f'<p><a href="x">{STORY}</a></p>'
    formula = "<p>So <math><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation>a=2</annotation></math> holds, and that settles the question for good.</p>"
    want = [STORY, STORY, "So a=2 holds, and that settles the question for good."]
    body = f"<p>{STORY}</p>{linked}{formula}"
    pages = {
        "no end of head": f"<html><head><title>T</title><meta charset=utf-8><body>{menu}<article>{body}</article>{foot}",
        "no body tag": f"<head><title>T</title><script>x()</script><nav>{menu}</nav><main>{body}</main>{foot}",
        "divisions": f"<head><style>p {{}}</style><div id=nav>{menu}</div><div class='post content'>{body}</div><div class=footer>All rights reserved</div>",
        "sections": f"<!doctype html><html><head><title>T</title></head><body><header>{menu}</header><main><section>{body}</section></main>{foot}</body></html>",
    }
    assert {name: MODEL.text(page).split("\n\n") for name, page in pages.items()} == dict.fromkeys(pages, want)
    assert MODEL.text(f"<head>{STORY}") == MODEL.text(STORY)


def test_messages_give_exact_marginals():
    page = page_text.Page("<div class=ad><p>one</p><div><p>two words</p></div></div><p>three</p>")
    weight, chances = 0.0, [0.0] * len(page.nodes)
    for labels in product((0, 1), repeat=len(page.nodes)):
        log = sum(MODEL.cues[c][side] for n, side in zip(page.nodes, labels) for c in page.evidence(n) if c in MODEL.cues)
        log += sum(MODEL.pairs[labels[n.parent]][labels[i]] for i, n in enumerate(page.nodes) if i)
        weight += math.exp(log)
        for i, side in enumerate(labels):
            chances[i] += side * math.exp(log)
    assert all(math.isclose(a, b / weight, rel_tol=1e-9) for a, b in zip(MODEL.marginals(page), chances))


def test_odd_pages(spark):
    pages = [None, "", "plain words only", "<", "<p", "</div></p>", "<div>" * 20_000 + STORY, "<!-- x -->", "<script>never closed <p>x", "<p>" + "long text, " * 200_000, PAGE, PAGE]
    frame = spark.createDataFrame([(p, 0) for p in pages], "html string, text int")
    texts = [r.text for r in frame.select(page_text.main_text("html").alias("text")).collect()]
    assert texts[0] == texts[1] == texts[5] == texts[7] == texts[8] == "" and texts[10] == texts[11] == MODEL.text(PAGE)
    assert len(texts[9]) == 11 * 200_000 - 1
