import random

import pytest

from martwright.llm.html_blocks import read_page
from martwright.llm.html_extraction import extract_main_text
from tests.llm.corpus import prose
from tests.support import NO_BROADCAST_CONF, assert_rows, make_df, settings

PAGES_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(
    rng: random.Random, paragraphs: list[str], title: str
) -> str:
    """Build a synthetic page with no semantic tags or class names to identify its sections."""
    links = "".join(
        f'<li><a href="/{word}">{word}</a>' for word in prose(rng, 5).split()
    )
    comments = "".join(
        f'<div class="k"><div class="u">{prose(rng, 2)}</div><p>{prose(rng, 40)}</p></div>'
        for _ in range(rng.randrange(5))
    )
    ad_text = rng.choice(["Buy one and get one free", "Sale ends on Sunday"])
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f'<div class="a"><h1>The Daily Test</h1><ul>{links}</ul></div><div class="b"><h1>{title}</h1>'
        f'<div class="c"><div class="o">{ad_text}</div>{body}<p>Thanks for reading.</p><ul>{links}</ul></div>'
        f'<div class="d">{comments}</div></div><div class="e"><p>{prose(rng, 50)}</p></div>'
        '<div class="f">Legal</div>'
    )


def test_template_separates_articles_from_unlabelled_boilerplate(spark):
    rng = random.Random(16)
    rows, expected = [], []
    for page_id in range(30):
        title = prose(rng, 5)
        paragraphs = (
            [prose(rng, 60) for _ in range(rng.randint(1, 4))]
            if page_id
            else ["Very short."]
        )
        paragraphs += ["A saying that many articles quote."] * (page_id % 4 == 1)
        rows.append(
            (
                page_id,
                f"https://daily.test/{page_id}",
                make_non_semantic_page(rng, paragraphs, title),
            )
        )
        expected.append((page_id, "\n".join([title, *paragraphs])))
    with settings(spark, NO_BROADCAST_CONF):
        assert_rows(
            extract_main_text(make_df(spark, PAGES_SCHEMA, rows)).select(
                "page_id", "text"
            ),
            expected,
        )


@pytest.mark.parametrize(
    "copies",
    [[2] * 6, [9] * 6, [400, 1, 1, 1]],
    ids=["twice", "many times", "dominant"],
)
def test_duplicate_pages_with_different_ads_keep_article_text(spark, copies):
    """The pages are synthetic. Only the first article has unique markup (a list)."""
    rng, cases = random.Random(5), []
    for article_index, num_copies in enumerate(copies):
        title, paragraphs = prose(rng, 5), [
            prose(rng, 60),
            prose(rng, 4),
            prose(rng, 60),
        ]
        bullets = [] if article_index else [prose(rng, 3), prose(rng, 3)]
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        list_html = "".join(f"<ul><li>{bullet}</ul>" for bullet in bullets)
        for copy in range(num_copies):
            page = f'<div class="ad">{prose(rng, 8)}</div><article><h1>{{}}</h1>{{}}</article>'
            cases += [
                (
                    "https://marked.test/",
                    page.format(title, body + list_html),
                    [title, *paragraphs, *bullets],
                ),
                (
                    "https://retitled.test/",
                    page.format(f"{title} {copy}", body),
                    [f"{title} {copy}", *paragraphs],
                ),
                (
                    "https://unlabelled.test/",
                    make_non_semantic_page(rng, paragraphs, title),
                    [title, *paragraphs],
                ),
            ]
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)],
    )
    expected = enumerate("\n".join(blocks) for *_, blocks in cases)
    assert_rows(extract_main_text(pages).select("page_id", "text"), expected)


def test_headline_only_article_excludes_sidebar(spark):
    rng = random.Random(8)
    articles = [
        [prose(rng, 5), *(prose(rng, 60) for _ in range(3 if i else 0))]
        for i in range(12)
    ]
    htmls = [
        make_non_semantic_page(rng, paragraphs, title)
        for title, *paragraphs in articles
    ]
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, "https://daily.test/", html) for page_id, html in enumerate(htmls)],
    )
    assert_rows(
        extract_main_text(pages).select("page_id", "text"),
        enumerate(map("\n".join, articles)),
    )


def test_handles_pages_without_template_and_edge_case_rows(spark):
    boilerplate = (
        '<header><h1>Site</h1></header><nav>Home</nav><div id="cookieNotice">We use cookies</div>{}'
        '<aside>More</aside><section class="comments"><article><p>A long reader comment</p></article></section>'
        "<form><p>Sign up</p></form><footer>Legal</footer>"
    )
    article = '<article><header><h1>Title</h1><p>Share</p></header><p>Body</p><div class="ad-slot">Buy</div></article>'
    texts = ["x" * 9000, "x" * 9000, "y" * 200, "z" * 200]
    cases = [
        (None, None, ""),
        ("no host", "", ""),
        ("https://a.test/", "plain 😀 text", "plain 😀 text"),
        ("https://b.test/", boilerplate.format(article), "Title\nBody"),
        (
            "https://c.test/",
            f'<div class="sidebar-left">{boilerplate.format(article)}</div>',
            "Title\nBody",
        ),
        (
            "https://h.test/",
            boilerplate.format('<div class="post has-comments"><h2>Title<p>Body</div>'),
            "Title\nBody",
        ),
        *[
            ("https://i.test/", f"<h1>{i}</h1><p>{text}", f"{i}\n{text}")
            for i, text in enumerate(texts)
        ],
        ("https://d.test/", boilerplate.format(""), ""),
        (
            "https://e.test/",
            "<div>" * 20_000 + "<p>word</p>" * 20_000,
            "\n".join(["word"] * 20_000),
        ),
        *[("https://f.test/", boilerplate.format(article), "Title\nBody")] * 6,
        *[
            ("https://g.test/", f"{article}<footer>Visitor {i}</footer>", "Title\nBody")
            for i in range(6)
        ],
    ]
    pages = make_df(
        spark,
        f"{PAGES_SCHEMA}, text int, host int",
        [(None, url, html) for url, html, _ in cases],
    )
    assert_rows(
        extract_main_text(pages),
        [(None, url, text, len(text)) for url, _, text in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(extract_main_text(make_df(spark, PAGES_SCHEMA, [])), [])


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<P>a<B>b</b> \n c&nbsp;&amp;lt; &#233;<br>d<p>e", ["ab c &lt; é", "d", "e"]),
        (
            '<script>x = "</p>"</script><style>p{}</style><!-- <p>x --><title>x</title>a',
            ["a"],
        ),
        ('<p title="x > y">1 < 2</p></div></i><p>cut <a href="x', ["1 < 2", "cut"]),
        (
            "<p hidden>x</p><p>a<button>x</button><svg><text>x</text></svg>b<i style='display:none'>x</p>c",
            ["ab", "c"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul>",
            ["a", "b", "c", "d", "e"],
        ),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert [block.text for block in read_page(html).blocks] == blocks
