"""Main texts of pages from several made-up templates."""

import html
import random
import re

from tunetrail.llm.html_text import _alike, _pairs, extract_text, parse

SCHEMA = "page_id long, url string, html string"
SYLLABLES = "ka lo mi ne su ta ri vo be du".split()


def words(made: random.Random, n: int) -> str:
    return " ".join("".join(made.choice(SYLLABLES) for _ in range(made.randint(1, 4))) for _ in range(n)).capitalize() + "."


def marked_page(made, text, title):
    return (f"<html><head><title>{title}</title></head><body class='has-sidebar'><header>{words(made, 3)}</header><nav><ul>"
            + "".join(f"<li><a href='/'>{words(made, 1)}</a>" for _ in range(made.randint(2, 9)))
            + f"</ul></nav><main><article class='post comments-open'><h1>{title}</h1>" + "".join(f"<p>{p}" for p in text)
            + f"<div class='ad-slot'>{words(made, 9)}</div></article><section id='comments'><p>{words(made, 40)}</section></main>"
            + f"<aside>{words(made, 20)}</aside><form>{words(made, 5)}</form><footer>{words(made, 5)}</footer>")


def plain_page(made, text, title):
    """Names say nothing here: only the text that never changes, and where most of the rest stands, tell."""
    menu = "".join(f'<div class="m{k}"><a href="/{k}">{t}</a></div>' for k, t in enumerate(("Start", "World", "Sport")))
    notice = "<div>We use small files to keep you signed in. Read more about them here.</div>" * made.randint(0, 1)
    body = "".join(f"<p>{p}</p>" for p in text)
    return f"<body><div class=x1>{menu}</div>{notice}<div class=x2><div><h2>{title}</h2>{body}<div>All rights of this site are its own.</div></div></div><div class=x3>Made by hand in the north.</div></body>"


def made_pages(template, host, seed, n=40):
    made, pages, expected = random.Random(seed), [], {}
    for k in range(n):
        title, text = words(made, 4), [words(made, made.randint(5, 60)) for _ in range(made.randint(1, 9))]
        page = seed * 1000 + k
        pages.append((page, f"https://{host}/{k}", template(made, text, title)))
        expected[page] = " ".join([title, *text])
    return pages, expected


def texts(spark, pages):
    frame = spark.createDataFrame(pages, SCHEMA).repartition(3)
    return {r.page_id: r.text for r in extract_text(frame).collect()}


def test_templates_with_and_without_telling_names(spark):
    marked, a = made_pages(marked_page, "a.example", 1)
    plain, b = made_pages(plain_page, "b.example", 2)
    got = texts(spark, marked + plain)
    assert {k: v for k, v in got.items() if v != (a | b)[k]} == {}


def test_a_single_page_and_copies_keep_their_text(spark):
    (one,), a = made_pages(plain_page, "c.example", 3, n=1)
    marked, b = made_pages(marked_page, "d.example", 4, n=1)
    copies = [(k, "https://e.example/x", marked[0][2]) for k in range(30)]
    got = texts(spark, [one, *copies])
    assert got.pop(one[0]).startswith(a[one[0]])
    assert set(got.values()) == set(b.values())


def test_blocks_references_and_broken_markup():
    blocks = lambda page: [b for b, _ in parse(page)[1]]
    assert blocks("<p>a<b>b</b>c<br>d &amp;amp; &lt;p&gt; &#233;&nbsp; \n e<p>x<ul><li>1<li>2</ul>y") == ["abc d &amp; <p> é e", "x", "1", "2", "y"]
    assert blocks("a < b <!-- <p>no</p> --> c<script>var t = '</p>';</script>d") == ["a < b cd"]
    assert blocks("<p title='>'>in</p></div></p>out<!-- never closed <p>x") == ["in", "out"]
    assert blocks("<style>p{}") == [] and blocks("") == []
    assert blocks("<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>after") == ["deep", "after"]


def test_alignment_is_the_longest_for_lists_of_any_length():
    texts = [["p", []]] * 1100
    pairs = list(_pairs([["h2", []], *texts], [*texts, ["h2", []]]))
    assert [p for p in pairs if None not in p] == [(k + 1, k) for k in range(1100)]

    made = random.Random(6)
    for _ in range(300):
        a, b = ([[made.choice("pq"), [[c, []] for c in made.sample("xyz", made.randint(0, 3))]] for _ in range(made.randint(0, 12))] for _ in "ab")
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in range(len(a) - 1, -1, -1):
            for j in range(len(b) - 1, -1, -1):
                best[i][j] = max(best[i + 1][j], best[i][j + 1], _alike(a[i], b[j]) * (best[i + 1][j + 1] + 1))
        pairs = list(_pairs(a, b))
        assert [i for i, _ in pairs if i is not None] == list(range(len(a)))
        assert [j for _, j in pairs if j is not None] == list(range(len(b)))
        both = [(i, j) for i, j in pairs if i is not None and j is not None]
        assert len(both) == best[0][0] and all(_alike(a[i], b[j]) for i, j in both)


def test_odd_rows(spark):
    frame = spark.createDataFrame(
        [(1, None, None, "x", 1), (2, "no url", "<p>One &amp; two", None, 2), (2, "no url", "<p>One &amp; two", None, 2), (3, "http://a/", "", "x", 3)],
        SCHEMA + ", host string, text int")
    got = extract_text(frame)
    assert got.columns == ["page_id", "url", "html", "host", "text"]
    assert sorted((r.page_id, r.host, r.text) for r in got.collect() if r.host) == [(1, "x", ""), (3, "x", "")]
    assert [r.text for r in got.collect() if r.page_id == 2] == ["One & two"] * 2
    assert extract_text(frame.limit(0)).collect() == []


def test_pages_of_the_tables(spark, tables):
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    rows = extract_text(pages).collect()
    assert len(rows) == pages.count()
    for r in rows:
        article = re.search("<article>(.*)</article>", r.html, re.S)[1]
        plain = re.sub("</?(?:b|i|a)>", "", article)
        assert r.text == " ".join(html.unescape(re.sub("<[^>]*>", " ", plain)).split())
