"""Test per-host boilerplate line removal against Python and SQL reference implementations."""

import re
from collections import Counter
from random import Random

from chequered.llm import queries, queries_sql
from chequered.llm.columns import WHITESPACE
from chequered.llm.line_dedup import drop_boilerplate_lines
from tests.comparison import assert_tables_equal, get_physical_plan, run_sql, values
from tests.llm.corpus import EDGE_CASE_ROWS, make_document, collect_sorted, words


def reference_line_dedup(rows, ratio, min_pages):
    def split_lines(text):
        return [] if text is None else text.split("\n")

    pages_per_host = Counter(host for _, _, _, host, _ in rows)
    pages_per_line = Counter(
        (host, line)
        for _, text, _, host, _ in rows
        for line in {line.strip(WHITESPACE) for line in split_lines(text)}
    )
    boilerplate = {
        (host, line)
        for (host, line), count in pages_per_line.items()
        if host is not None
        and line
        and count >= min_pages
        and count / pages_per_host[host] > ratio
    }
    for doc_id, text, _, host, _ in rows:
        content_lines = [
            line
            for line in split_lines(text)
            if (host, line.strip(WHITESPACE)) not in boilerplate
        ]
        yield doc_id, None if text is None else "\n".join(content_lines), len(
            split_lines(text)
        ), len(split_lines(text)) - len(content_lines)


def test_line_dedup_matches_python_reference(documents, either_size):
    rng = Random(0)
    rows = EDGE_CASE_ROWS + [
        make_document(
            page,
            rng.choice(["\n", " \r\n", "\n\n"]).join(words(page, 25)),
            rng.choice([*"aaabcd", None]),
        )
        for page in range(200)
    ]
    cleaned_df = drop_boilerplate_lines(documents(rows), ratio=0.05, min_pages=3)
    expected = collect_sorted(reference_line_dedup(rows, 0.05, 3))
    assert (
        collect_sorted(
            cleaned_df.select("doc_id", "text", "n_lines", "n_dropped_lines")
        )
        == expected
    )
    assert sum(n_dropped for *_, n_dropped in expected) > 500
    assert cleaned_df.columns == [*documents().columns, "n_lines", "n_dropped_lines"]
    assert not re.search("Python|InArrow|Pandas", get_physical_plan(cleaned_df))


def test_ratio_threshold_is_per_host_and_exclusive(documents):
    rows = [
        make_document(page, "Menu" if page < 2 else f"page {page}", "large")
        for page in range(8)
    ]
    rows += [
        make_document(10 + page, "Menu" if page < 2 else f"page {page}", "small")
        for page in range(7)
    ]
    cleaned_df = drop_boilerplate_lines(documents(rows), ratio=0.25, min_pages=2)
    assert values(cleaned_df.where("doc_id IN (0, 10, 12)"), "text", "doc_id") == [
        "Menu",
        "",
        "page 2",
    ]


def test_empty_input_produces_empty_output(documents):
    assert drop_boilerplate_lines(documents()).collect() == []


def test_query_matches_sql_reference(spark, small_dir):
    expected = run_sql(queries_sql.TEXTS_WITHOUT_BOILERPLATE_SQL, small_dir)
    assert_tables_equal(queries.texts_without_boilerplate(spark, small_dir), expected)
