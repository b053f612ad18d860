import pytest

from tests.llm.corpus import prose, with_conflicting_columns
from underwright.llm import tables
from underwright.llm.html_extraction import extract_main_text
from underwright.llm.page_layout import Page
from underwright.sources.tables import create_local_table

A = prose("a", 80)
B = prose("b", 70)
NOISE = prose("noise", 30)

# Synthetic pages as (HTML, expected text) pairs, keyed by layout name.
LAYOUTS = {
    "semantic": (
        f"""<html><head><title>Site</title><style>p{{}}</style><script>x = "</p><p>{NOISE}";</script></head><body>
        <header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div id="cookieNotice">{NOISE}</div>
        <main><article><header><h1>Title</h1><span>Share</span></header><p>{A}</p><div class="ad-slot">{NOISE}</div>
        <!-- <p>{NOISE}</p> --><p>{B}</p><form><p>{NOISE}</p></form><p hidden>{NOISE}</p></article>
        <section id="comments"><article><p>{NOISE * 20}</p></article></section></main>
        <aside>{NOISE}</aside><footer>{NOISE}</footer>""",
        f"Title\n{A}\n{B}",
    ),
    "unnamed": (
        f"""<div><div><a href=/a>{NOISE}</a> | <a href=/b/>{NOISE}</a></div><div><h1>Title</h1><div><p>{A}<p>{B}</div>
        </div><div><p>{NOISE}</p><p>More</p></div></div>""",
        f"Title\n{A}\n{B}",
    ),
    "table": (
        f"<table><tr><td><a href=x>Menu</a><td>{A}<br><br>{B}<tr><td>Imprint</table>",
        f"{A}\n{B}",
    ),
    "sections": (
        f"<div><section><h2>One</h2><p>{A}</p></section><section><h2>Two</h2><p>{B}</p></section></div><p>Imprint",
        f"One\n{A}\nTwo\n{B}",
    ),
    "wrapped": (
        f'<form><div class="content-sidebar"><div><h1>Title</h1><p>{A}</div><div class="sidebar">{B}</form>',
        f"Title\n{A}",
    ),
    "wrapped without a headline": (
        f"<form><nav>Home</nav><div><p>{A}<p>{B}</div></form>",
        f"{A}\n{B}",
    ),
    "in two parts": (
        f'<div><p>{A}<p>one</div><a class="ad"><p>{NOISE}</a><div><p>{B}<p>two</div><div><p>Imprint<p>Terms</div>',
        f"{A}\none\n{B}\ntwo",
    ),
    "with a lead": (
        f'<div><h1>Title</h1><div class="a">Lead</div><div class="b"><p>{A}<p>{B}</div><p>The end</div><p>Imprint',
        f"Title\nLead\n{A}\n{B}\nThe end",
    ),
    "flat": (
        f"<p><a href=1>Home</a> | <a href=2>News</a> | <a href=3>Shop</a><p>{A}<p><a href=4>{B}</a>",
        f"{A}\n{B}",
    ),
    "broken": (
        """<ARTICLE title="a > b"><P><b>Fish &amp;\n\t chips<br><p>1 < 2 &#233;t&eacute; &amp;lt;</i></div> un<em>cut
        </em></b> <a href=x>link</a><ul><li>one<li>two</ul><p>cut off <a href=""",
        "Fish & chips\n1 < 2 été &lt;\nuncut link\none\ntwo\ncut off",
    ),
    "plain": ("just  text", "just text"),
    "deep": ("<div><b>" * 20_000 + "down here", "down here"),
    "reference": ("<p>a &#" + "9" * 5000 + "; b", "a \N{REPLACEMENT CHARACTER} b"),
}


def make_pages_df(spark, rows):
    return create_local_table(spark, rows, "page_id long, url string, html string")


def extract_single_page(html: str) -> str:
    page = Page(html)
    return page.article(page.best_container())


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_single_page(layout):
    html, expected = LAYOUTS[layout]
    assert extract_single_page(html) == expected


@pytest.mark.parametrize("broadcast_rows", [0, tables.MAX_BROADCAST_ROWS])
def test_host_consensus_overrides_per_page_container_choice(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", broadcast_rows)

    def make_html(page_id: int, post_words: int, reply_words: int) -> str:
        return f"""<div class="k post-{page_id}"><p>{prose(page_id, post_words)}<p>End {page_id}.<p class="z">Follow us!</div>
            <div class="q"><p>{prose(-page_id, reply_words)}<p>Reply {page_id}.</div><div><p>Imprint</div>"""

    rows = [
        (page_id, f"https://One.example/{page_id}", make_html(page_id, 200, 20))
        for page_id in range(1, 7)
    ]
    rows += [
        (page_id, f"http://two.example:80/{page_id}", make_html(page_id, 20, 200))
        for page_id in range(7, 10)
    ]
    rows += [
        (10, "http://user@one.example?x", make_html(10, 10, 300)),
        (11, None, make_html(11, 10, 300)),
    ]
    actual = {
        row.page_id: tuple(row.main)
        for row in extract_main_text(make_pages_df(spark, rows), 0.2).collect()
    }
    assert actual[1] == (f"{prose(1, 200)}\nEnd 1.", True)
    assert actual[7] == (f"{prose(-7, 200)}\nReply 7.", True)
    assert actual[10] == (f"{prose(10, 10)}\nEnd 10.", True)
    assert actual[11] == (f"{prose(-11, 300)}\nReply 11.", False)


def test_handles_edge_case_rows(spark):
    paragraphs = [prose(seed, 50) for seed in range(4000)]
    url = "http://odd.example/"
    rows = [
        (1, url, None),
        (2, url, ""),
        (3, url, f"<nav>{A}</nav><div class='notice'>{B}</div>"),
    ]
    rows += [
        (4, "no url", "<article><p>" + "<p>".join(paragraphs)),
        *[(None, url, f"<div class='x'>{A}</div>")] * 4,
    ]
    rows += [(5, "", "<div><p>one<p>two</div><div><p>six<p>ten</div>")]
    pages_df = with_conflicting_columns(make_pages_df(spark, rows))
    result_df = extract_main_text(pages_df)
    assert result_df.columns == [*pages_df.columns, "main"]
    actual = sorted((row.page_id or 0, row.main.text) for row in result_df.collect())
    assert actual == [
        *[(0, A)] * 4,
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "\n".join(paragraphs)),
        (5, "six\nten"),
    ]
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_replaces_invalid_utf8_in_binary_payload(spark):
    records_df = create_local_table(
        spark,
        [("http://a/", "<p>café noir".encode("latin-1"))],
        "url string, payload binary",
    )
    assert (
        extract_main_text(records_df, html_column="payload").first().main.text
        == "caf\N{REPLACEMENT CHARACTER} noir"
    )
