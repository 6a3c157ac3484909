"""Main texts of web pages built here, with parts around them that do not belong to the article."""

import random

from lotline.llm import main_text

SCHEMA = "page_id bigint, url string, html string, host string, path string, text string"
AROUND = [
    '<nav><ul><li><a href="/">Home</a></li></ul></nav>', "<header><h1>The Site</h1></header>", '<div class="cookie-notice">We use cookies.</div>',
    '<aside><p>Read this too, it is long enough to look like text.</p></aside>', '<div class="ad">Buy now, and buy a lot of it, while there is any left.</div>',
    '<form action="/s"><label>Search</label><input name="q"></form>', "<script>var t='<p>no</p>';</script>", "<style>p{margin:0}</style>",
    '<section id="comments"><article><p>First! What a fine article this is, I read it twice.</p></article></section>', "<!-- <p>hidden</p> -->",
]
SENTENCE = "The river runs under the old bridge and nobody counts the boats."


def page(pick: random.Random, open_tag: str, close_tag: str, blocks: list) -> str:
    before, after = (pick.sample(AROUND, 5) for _ in range(2))
    return f"<!DOCTYPE html><html><head><title>No</title></head><body>{''.join(before)}{open_tag}{''.join(f'<p>{x}' for x in blocks)}{close_tag}{''.join(after)}<footer>&copy; 2020</footer></body></html>"


def test_articles_of_several_hosts(spark):
    pick = random.Random(4)
    rows, wanted = [], {}
    for k in range(60):
        host = k % 3
        blocks = [" ".join([SENTENCE] * pick.randrange(1, 5)) for _ in range(pick.randrange(1, 8))]
        tags = [("<article>", "</article>"), (f'<div class="post-{k} body"><div>', "</div></div>"), ('<main><div class="text">', "</div></main>")][host]
        rows.append((k, f"https://www.host{host}.example/{k}", page(pick, *tags, blocks), "x", "y", "z"))
        wanted[k] = " ".join(blocks)
    # a short page says little by itself; its host's other pages tell where the article is
    short = '<body><div class="teaser-line"><p>Subscribers get every story a day early, and a paper copy too.</p></div><div class="post-7 body"><div><p>Gone fishing.</p></div></div></body>'
    rows.append((100, "https://www.host1.example/100", short, None, None, None))
    wanted[100] = "Gone fishing."
    found = {r.page_id: r for r in main_text.extract_main_text(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert {k: r.text for k, r in found.items()} == wanted
    assert {found[0].path, found[1].path, found[2].path} == {"/article", "/div.body.post-0/div", "/main"}


def test_odd_pages(spark):
    odd = {
        1: (None, ""), 2: ("", ""), 3: ("only text &amp; no tags", "only text & no tags"), 4: ("<p>a<b>b</b>c<br>d&nbsp; e\n<p>f", "abc d e f"),
        5: ("<article><p>open &lt;tag&gt; &unknown; 3 < 4 <p title='a>b'>x", "open <tag> &unknown; 3 < 4 x"), 6: ("<div>" * 5000 + "deep", "deep"),
        7: ("<p>" + "word " * 100_000, " ".join(["word"] * 100_000)), 8: ("<ul><li>one<li>two</ul><table><tr><td>3<td>4</table>", "one two 3 4"),
        9: ('<form id="page"><article><p>In a form.</p></article></form>', "In a form."), 10: ("<script>never closed <p>x</p>", ""), 11: ("<p>漢字</p></div></p><p a=\"b>c</p>", "漢字 c"),
        12: ('<body class="has-sidebar"><p>Stays.</p><div class="sidebar">Goes.</div></body>', "Stays."),
    }
    rows = [(k, [None, "not an address", f"http://u@h{k}.example:80/"][k % 3], h, None, None, None) for k, (h, _) in odd.items()] * 2
    found = main_text.extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 2 * len(odd)
    for row in found:
        assert row.text == odd[row.page_id][1], row.page_id
    assert main_text.extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0
