"""Extract the main text of HTML pages using per-host consensus.

Container scoring finds the article on most pages, but fails when a short article is next to a long comment thread or
teaser list. Pages on the same host share a template, so each votes for the tag-and-class path of its top-scoring
container, and a second pass extracts the text under the consensus paths.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from chequered.llm.batches import to_struct_array, apply_text_udf, sanitize_text
from chequered.llm.columns import url_host, join_lookup
from chequered.llm.html_outline import Outline
from chequered.operators.skew import lookup_join
from chequered.workspace import materialize

MIN_VOTES = 3
MIN_VOTE_SHARE = 0.2


def find_consensus_paths(
    pages: DataFrame,
    min_votes: int = MIN_VOTES,
    min_share: float = MIN_VOTE_SHARE,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return, per ``host``, the ``paths`` with at least ``min_votes`` votes and ``min_share`` of the host's total.

    A host therefore has at most ``1 / min_share`` paths. They are sorted by votes descending, then alphabetically.
    """
    if min_share <= 0:
        raise ValueError("min_share must be above 0")
    page_paths = pages.select(
        url_host(url_col).alias("host"),
        apply_text_udf(html_col, _find_best_paths, "string").alias("path"),
    )
    votes = materialize(
        page_paths.groupBy("host", "path").agg(count("*").alias("votes"))
    ).dropna()
    host_totals = votes.groupBy("host").agg(F.sum("votes").alias("turnout"))
    candidates = lookup_join(
        votes.where(col("votes") >= min_votes), host_totals, ["host"], "inner"
    )
    consensus_paths = candidates.where(col("votes") / col("turnout") >= min_share)
    ranking = sort_array(collect_list(struct(-col("votes"), "path")))
    return consensus_paths.groupBy("host").agg(ranking["path"].alias("paths"))


def extract_main_text(
    pages: DataFrame,
    min_votes: int = MIN_VOTES,
    min_share: float = MIN_VOTE_SHARE,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add each page's main ``text``, the ``content_path`` it was extracted from, and a ``by_consensus`` flag.

    Each page uses the highest-ranked path it contains from its host's :func:`find_consensus_paths` result. If it
    contains none, or its URL is null, it falls back to its own top-scoring container. Nested menus, ads, comments
    and other boilerplate are removed. Character references are decoded, whitespace within a block is collapsed, and
    blocks are joined with newlines.

    Pages are parsed in full, even if long or malformed, and null or empty HTML gives empty text. All rows are
    preserved, and each duplicate row counts as a vote. Empty input gives an empty result, and existing columns with
    the same names are overwritten.
    """
    joined, paths = join_lookup(
        pages,
        url_host(url_col),
        find_consensus_paths(pages, min_votes, min_share, url_col, html_col),
    )
    extracted = arrow_udf(_extract_batch, "text string, path string")(
        sanitize_text(html_col), coalesce(paths, array())
    )
    by_consensus = coalesce(array_contains(paths, extracted["path"]), lit(False))
    output_cols = {
        "text": extracted["text"],
        "content_path": extracted["path"],
        "by_consensus": by_consensus,
    }
    return joined.withColumns(output_cols).drop(paths)


def _find_best_paths(pages: pa.Array) -> pa.Array:
    return pa.array(
        [Outline(page).best_path() for page in pages.to_pylist()], pa.string()
    )


def _extract_batch(pages: pa.Array, winners: pa.Array) -> pa.Array:
    texts, paths = zip(
        *(
            _extract_page(page.as_py(), paths.as_py())
            for page, paths in zip(pages, winners)
        )
    )
    return to_struct_array(
        text=pa.array(texts, pa.string()), path=pa.array(paths, pa.string())
    )


def _extract_page(page: str, winners: Sequence[str]) -> tuple[str, str | None]:
    outline = Outline(page)
    page_paths = outline.paths()
    path = next((path for path in winners if path in page_paths), outline.best_path())
    return outline.text_under(path), path
