import pyarrow as pa
import pytest

from tests.llm.corpora import create_test_df
from zonewise.llm.main_text import extract_main_text, extract_page_text

# All pages, notices and comments in this module are synthetic test data.
ENGLISH_PARAGRAPH = " ".join(
    [
        "The river rose in the night, and by morning it was over the top of the old bridge."
    ]
    * 3
)
GERMAN_PARAGRAPH = " ".join(
    [
        "Die Brücke ist seit dem Morgen gesperrt, und der Verkehr wird auf die Fähre geleitet."
    ]
    * 3
)
READER_COMMENT = " ".join(
    ["I was there and it is not at all as bad as they say in this piece."] * 4
)
SPAM_KEYWORDS = "cheap flights hotels insurance loans casino poker bonus deals coupons vouchers discounts"
NAV_LINKS = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'
BODY = f"<h1>Flood</h1><p>{ENGLISH_PARAGRAPH}</p><p>{GERMAN_PARAGRAPH}</p>"
COLUMNS = (("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string()))


def test_extracts_article_from_semantic_markup():
    html = f"""<html><head><title>Tab</title><style>p {{}}</style><script>x = "<p>no</p>"</script></head>
        <body class="menu-open"><div class="has-sidebar"><header><h1>Site</h1></header><nav>{NAV_LINKS}</nav>
        <div id="cookieNotice">{READER_COMMENT}</div><!-- <p>{READER_COMMENT}</p> -->
        <article><header><h1>Flood</h1><p>By a reporter</p></header><p>Short lead.<p>{ENGLISH_PARAGRAPH}
        <div class="ad">Buy now</div><p>Yes.</p><aside>{READER_COMMENT}</aside><h2>Later</h2><p>{GERMAN_PARAGRAPH}</p>
        <p hidden>Draft</p><form><label>Your name</label></form><p>The end.</p><h3>Read more</h3>{NAV_LINKS}
        <section class="comments"><article><p>{READER_COMMENT}</p></article></section></article>
        <div><p>{READER_COMMENT}</p></div><footer>&copy; Site</footer></div>"""
    assert extract_page_text(html).split("\n") == [
        "Flood",
        "Short lead.",
        ENGLISH_PARAGRAPH,
        "Yes.",
        "Later",
        GERMAN_PARAGRAPH,
        "The end.",
    ]


def test_classifies_blocks_by_density_and_context_without_semantic_markup():
    html = f"""<div>Welcome</div>{NAV_LINKS}<div>{SPAM_KEYWORDS}</div>
        <div><h1>Flood</h1><div>{ENGLISH_PARAGRAPH}</div><div>Short.</div><div>{GERMAN_PARAGRAPH}</div><p>The end.</p></div>
        <div>Page 1 of 1</div>{NAV_LINKS}<p>Short.</p><div>{SPAM_KEYWORDS}</div><p>© Site</p>"""
    assert extract_page_text(html).split("\n") == [
        "Flood",
        ENGLISH_PARAGRAPH,
        "Short.",
        GERMAN_PARAGRAPH,
        "The end.",
    ]


LAYOUTS = {
    "form around the page": f"<form>{NAV_LINKS}<div>{BODY}</div><footer>{READER_COMMENT}</footer></form>",
    "layout class": f'<div class="content-sidebar-wrap"><article>{BODY}</article><aside>{READER_COMMENT * 3}</aside></div>',
    "state class": f'<header><h1>Site</h1></header><article class="post comments-open">{BODY}</article>',
    "comments under a heading": f"<div>{BODY}</div><div><h3>3 Comments</h3><div><p>{READER_COMMENT}</p></div></div>",
    "comments in the article": f"<article>{BODY}<h2>Comments (1)</h2><h4>A reader</h4><p>{READER_COMMENT}</p></article>",
    "comments beside the article": f"<main><article>{BODY}</article><section><h2>Talk</h2><p>{READER_COMMENT}</section></main>",
    "unmarked notice": f"<div><p>{READER_COMMENT}</p></div>{NAV_LINKS}<div>{BODY}</div>",
    "inline advert": f'<article><h1>Flood</h1><p>{ENGLISH_PARAGRAPH}<span class="ad">Buy now</span><p>{GERMAN_PARAGRAPH}</article>',
    "teaser": f'<article>{BODY}</article><article><h2><a href="/x">Other</a></h2><p>{READER_COMMENT}</p></article>',
    "sign-up in the article": f'<article>{BODY}<div class="newsletter-signup"><p>{READER_COMMENT}</p></div></article>',
    "doubtful name on links": f'<article>{BODY}<div id="related-reading"><h2>More</h2><p>See also.{NAV_LINKS}</article>',
    "doubtful name outside": f'<div>{BODY}</div><div class="cookie-policy"><p>{READER_COMMENT}</p></div>',
    "numbered comment": f'<article>{BODY}<div id="comment-12"><p>{READER_COMMENT}</p></div></article>',
    "wordy banner": f'<div class="banner"><h1>Site</h1><p>{READER_COMMENT * 3}</p></div><div>{BODY}</div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_same_article_across_layouts(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == [
        "Flood",
        ENGLISH_PARAGRAPH,
        GERMAN_PARAGRAPH,
    ]


@pytest.mark.parametrize("around", ["article", "div"])
@pytest.mark.parametrize(
    "name",
    [
        'id="related-work"',
        'id="social-impact"',
        'class="share-prices"',
        'id="navigation"',
    ],
)
def test_keeps_prose_with_ambiguous_id_or_class(around, name):
    html = f"<{around}><h1>Flood</h1><p>{ENGLISH_PARAGRAPH}</p><section {name}><h2>More</h2><p>{GERMAN_PARAGRAPH}<p>Yes.</section></{around}>"
    assert extract_page_text(html).split("\n") == [
        "Flood",
        ENGLISH_PARAGRAPH,
        "More",
        GERMAN_PARAGRAPH,
        "Yes.",
    ]
    assert extract_page_text(html.replace("<h2>More</h2>", "")).split("\n") == [
        "Flood",
        ENGLISH_PARAGRAPH,
        GERMAN_PARAGRAPH,
        "Yes.",
    ]


def test_keeps_lead_paragraphs_table_headers_and_anchors():
    html = f"""<article><header><h1>Flood</h1><p>12 May</p><p>It rose fast.</p><p>{ENGLISH_PARAGRAPH}</p></header>
        <h2><span id="Flood_of_79_AD">Earlier</span></h2><h3 id="cookies">Rations</h3>
        <table><tr class="header"><th>Year<th>Level</tr><tr><td>79<td>4 m</tr></table><p>{GERMAN_PARAGRAPH}</p></article>"""
    expected_blocks = [
        "Flood",
        "It rose fast.",
        ENGLISH_PARAGRAPH,
        "Earlier",
        "Rations",
        "Year",
        "Level",
        "79",
        "4 m",
        GERMAN_PARAGRAPH,
    ]
    assert extract_page_text(html).split("\n") == expected_blocks


@pytest.mark.parametrize("repeats", [3, 9])
@pytest.mark.parametrize(
    "sentence",
    [
        "Ночью река поднялась, и к утру вода закрыла старый мост.",
        "河水在夜里上涨，到了早晨已经漫过了那座旧桥的桥面。",
        "Joki nousi yöllä, ja aamulla vesi peitti vanhan sillan.",
        "Na madrugada, uma cheia do rio cobriu os pilares da ponte.",
    ],
)
def test_extracts_non_english_articles_without_semantic_markup(sentence, repeats):
    text = " ".join([sentence] * repeats)
    html = f"{NAV_LINKS}<div><h1>2026</h1><div>{text}</div><div>{text}</div></div>{NAV_LINKS}<div>{SPAM_KEYWORDS}</div>"
    assert extract_page_text(html).split("\n") == ["2026", text, text]


def test_keeps_article_section_titled_comments():
    html = f"<article><h1>Syntax</h1><p>{ENGLISH_PARAGRAPH}<h2>Comments</h2><p>{READER_COMMENT}<h2>Strings</h2><p>{GERMAN_PARAGRAPH}</article>"
    assert extract_page_text(html).split("\n") == [
        "Syntax",
        ENGLISH_PARAGRAPH,
        "Comments",
        READER_COMMENT,
        "Strings",
        GERMAN_PARAGRAPH,
    ]


def test_boilerplate_only_page_returns_empty_text():
    html = f'<div class="masthead"><h1>Site</h1><p>All the news</div>{NAV_LINKS}<div class="cookie">{READER_COMMENT}</div>'
    assert extract_page_text(html) == ""


@pytest.mark.parametrize(
    "html, text",
    [
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        (
            "<p> a &amp;lt;\n\t b&eacute;&#x1F600; <b>bo</b>ld<br>line<br> <br>next",
            "a &lt; bé😀 bold line\nnext",
        ),
        (
            '<p>See <a href="/x">this</a> for more of it</div></span>',
            "See this for more of it",
        ),
        ("<main><table><tr><td>1<td>2</table></main>", "1\n2"),
        (NAV_LINKS, ""),
        ("<![bogus[ x ]]><p>Kept</p><script>never closed", "Kept"),
    ],
)
def test_extracts_text_from_small_pages(html, text):
    assert extract_page_text(html) == text


def test_handles_edge_case_pages(spark):
    long_html = f"<p>{ENGLISH_PARAGRAPH}" * 5000
    nested_html = "<div>" * 20_000 + ENGLISH_PARAGRAPH
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "<p>é😀"),
        (3, "u", long_html),
        (4, "u", nested_html),
        (4, "u", nested_html),
    ]
    texts = [
        "",
        "",
        "é😀",
        "\n".join([ENGLISH_PARAGRAPH] * 5000),
        ENGLISH_PARAGRAPH,
        ENGLISH_PARAGRAPH,
    ]
    expected = [
        (page_id, url, text, len(text)) for (page_id, url, _), text in zip(rows, texts)
    ]
    actual = map(
        tuple, extract_main_text(create_test_df(spark, rows, COLUMNS)).collect()
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert extract_main_text(create_test_df(spark, [], COLUMNS)).collect() == []
