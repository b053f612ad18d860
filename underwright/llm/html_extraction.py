"""Extract the main text of HTML pages using per-host template voting.

Scoring a page in isolation is unreliable because comments can outscore a short article. However, a host renders its
pages from only a few templates. Each page therefore votes for the tag-and-class path of its best container, votes are
aggregated per host, and a second pass extracts the text from the winning paths. The same aggregation identifies
boilerplate elements that most pages repeat verbatim.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from underwright.functions.sql import unique_column_name
from underwright.llm.page_layout import Page
from underwright.llm.tables import (
    skew_safe_left_join,
    column,
    apply_text_kernel,
    steps,
    string_column,
)
from underwright.llm.text import split_batches
from underwright.sources.tables import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_MIN_VOTES = 2
_MIN_BOILERPLATE_PAGES = 3

_VOTES_SCHEMA = pa.schema(
    {"host": pa.string(), **dict.fromkeys(("path", "box", "page_text"), pa.int64())}
)
_RESULT_TYPE = pa.struct({"text": pa.string(), "by_consensus": pa.bool_()})


def _host(url_column: str) -> Column:
    return F.lower(
        F.coalesce(
            F.regexp_extract(string_column(url_column), _HOST_PATTERN, 1), F.lit("")
        )
    )


def _html(html_column: str) -> Column:
    return F.make_valid_utf8(string_column(html_column))


def _compute_page_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one vote row per page, plus one row per element fingerprint with a checksum of the page's content."""
    for batch in split_batches(batches):
        rows = []
        for host, html in zip(batch["host"].to_pylist(), batch["text"].to_pylist()):
            page = Page(html)
            if container := page.best_container():
                checksum = zlib.crc32(
                    "".join(
                        block.text for block in page.blocks if not block.element.hints
                    ).encode()
                )
                rows.append((host, container.path, None, None))
                rows.extend(
                    (host, None, fingerprint, checksum)
                    for fingerprint in set(page.fingerprints.values())
                )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_VOTES_SCHEMA)))


def learn_host_templates(
    pages: DataFrame,
    min_share: float = 0.1,
    *,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Learn a ``template`` per ``host``: its ``winning`` content paths and ``fixed`` boilerplate, such as site notices.

    A path wins with at least two votes and ``min_share`` of the host's votes. Winners are ordered by vote count, with
    ties broken by path. An element is boilerplate if it has the same path and text on at least half of the host's
    pages (minimum three) and those pages differ in content. Votes are partially aggregated before the shuffle, so
    skew towards a single host is safe.
    """
    pages_with_host = pages.select(
        _host(url_column).alias("host"), _html(html_column).alias("text")
    )
    votes = pages_with_host.where("host != '' AND text IS NOT NULL").mapInArrow(
        _compute_page_votes, from_arrow_schema(_VOTES_SCHEMA)
    )
    counts = votes.groupBy("host", "path", "box").agg(
        F.count("*").alias("n"),
        (F.min("page_text") != F.max("page_text")).alias("pages_differ"),
    )
    with steps(pages.sparkSession) as store:
        candidates = store(
            counts.where(
                f"path IS NOT NULL OR n >= {_MIN_BOILERPLATE_PAGES} AND pages_differ"
            )
        )
        host_totals = store(
            candidates.where("path IS NOT NULL")
            .groupBy("host")
            .agg(F.sum("n").alias("voters"))
        )
        # Exclude the root (path 0): every page has one, so it does not identify a template.
        is_winner = (F.col("path") != 0) & (
            F.col("n") >= F.greatest(F.col("voters") * min_share, F.lit(_MIN_VOTES))
        )
        is_boilerplate = F.col("box").isNotNull() & (2 * F.col("n") >= F.col("voters"))
        winning_paths = F.sort_array(
            F.collect_list(F.when(is_winner, F.struct(-F.col("n"), "path")))
        )["path"]
        template = F.struct(
            winning_paths.alias("winning"), F.collect_list("box").alias("fixed")
        )
        selected = candidates.join(host_totals, "host").where(
            is_winner | is_boilerplate
        )
        return materialize(selected.groupBy("host").agg(template.alias("template")))


def _extract(htmls: pa.Array, templates: pa.Array) -> pa.Array:
    def extract_page(
        html: str | None, winning: list[int] = (), fixed: list[int] = ()
    ) -> tuple[str, bool]:
        page = Page(html or "", frozenset(fixed))
        container = page.best_container(winning)
        return (
            (page.article(container), container.path in winning)
            if container
            else ("", False)
        )

    pairs = zip(htmls.to_pylist(), templates.to_pylist())
    return pa.array(
        [extract_page(html, **template or {}) for html, template in pairs], _RESULT_TYPE
    )


def extract_main_text(
    pages: DataFrame,
    min_share: float = 0.1,
    *,
    url_column: str = "url",
    html_column: str = "html",
    output: str = "main",
) -> DataFrame:
    """Add the struct column ``output`` with the article ``text`` and whether it was selected ``by_consensus``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed; the
    headline is kept. Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines. A page with no host, or none of its host's winning paths, falls back to its own
    container scores.

    Null, empty or boilerplate-only HTML yields an empty text. There is no limit on page length or nesting depth. If two
    containers tie, the later or inner one is chosen. Duplicate rows each get a vote. The HTML may be binary; invalid
    UTF-8 bytes become replacement characters. An existing ``output`` column is overwritten, all other columns pass
    through, and empty input returns no rows.
    """
    templates = learn_host_templates(
        pages, min_share, url_column=url_column, html_column=html_column
    )
    size = templates.selectExpr(
        "sum(length(host) DIV 8 + size(template.winning) + size(template.fixed))"
    ).first()[0]
    host_col = unique_column_name(pages, f"{output}_host")
    template_col = unique_column_name(pages, f"{output}_template")
    pages_with_host = pages.withColumn(host_col, _host(url_column))
    joined = skew_safe_left_join(
        pages_with_host,
        templates.toDF(host_col, template_col),
        size or 0,
        host_col,
        [url_column, html_column],
    )
    result = apply_text_kernel(
        _extract,
        "text string, by_consensus boolean",
        _html(html_column),
        column(template_col),
    )
    return joined.withColumn(output, result).drop(host_col, template_col)
