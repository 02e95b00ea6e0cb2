"""Test that rows are counted and compared in a single pass."""

import pytest

from gridtarn.operators.compare import count_and_compare
from gridtarn.sources.scratch import snapshot
from tests.support import frame, record_actions

SCHEMA = "id bigint, note string, cost double"
ROWS = [(1, "", 0.5), (1, "", 0.5), (None, None, None), (2, "x", float("nan"))]


@pytest.mark.parametrize(
    "before, after, is_intact",
    [
        pytest.param(ROWS, ROWS[::-1], True, id="reordered"),
        pytest.param(ROWS, ROWS[1:], False, id="a repeat lost"),
        pytest.param(ROWS, ROWS * 2, False, id="doubled"),
        pytest.param(ROWS, [(1, None, 0.5), *ROWS[1:]], False, id="a value changed"),
        pytest.param(ROWS, [], False, id="emptied"),
        pytest.param([], ROWS, False, id="filled"),
        pytest.param([], [], True, id="still empty"),
    ],
)
def test_counts_and_compares_in_single_pass(
    spark, monkeypatch, before, after, is_intact
):
    baseline = snapshot(frame(spark, SCHEMA, before))
    actions = record_actions(spark, monkeypatch)
    assert count_and_compare(frame(spark, SCHEMA, after), baseline) == (
        len(after),
        is_intact,
    )
    assert len(actions) == 1
