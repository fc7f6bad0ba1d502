"""Workload parsing and index selection avoid repeating expensive computations."""

from collections import Counter
from opslake.reports import index_picks
from opslake.sources.schemas import TRACE


def test_query_shape_cost_is_not_recomputed_for_unrelated_indexes(monkeypatch):
    call_counts = Counter()
    original_cost_through = index_picks._QueryShape.cost_through

    def cost_through_spy(shape, key):
        call_counts[shape.fixed] += 1
        return original_cost_through(shape, key)

    monkeypatch.setattr(index_picks._QueryShape, "cost_through", cost_through_spy)
    keys = [(f"c{i:02d}",) for i in range(40)]
    shapes = [
        index_picks._QueryShape(key, (0.1,), (), key, key, False, 1, 9, 9.0, 1.0)
        for key in keys
    ]
    assert [key for key, *_ in index_picks._select_indexes(shapes, 0)] == keys
    assert set(call_counts.values()) == {2}
