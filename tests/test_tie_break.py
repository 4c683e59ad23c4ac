"""Tests for tie-breaking on synthetic rows that have no ID column."""

from itertools import product

from chequered.operators.features import with_tie_break


def test_single_tie_break_key_orders_by_content_and_distinguishes_duplicates(
    table, either_size
):
    expected = [
        row
        for row in product((2023, 2024, None), ("", "Z", "a", "é", None))
        for _ in range(3)
    ]
    df, (tie_break_col,) = with_tie_break(
        table("year int, team_name string", *reversed(expected)).repartition(4)
    )
    actual = df.orderBy(tie_break_col).collect()
    assert [row[:2] for row in actual] == expected
    assert len({row[tie_break_col] for row in actual}) == len(expected)
    assert {len(row[tie_break_col]) for row in actual} == {1}
