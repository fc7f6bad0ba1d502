"""Greedy index selection for `opslake.reports.tuning` when a table's query shapes fit in a row."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from functools import cached_property
from itertools import count, islice, pairwise, starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, inline, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from opslake.session import repartition_by_keys, register_pickle_by_value
from opslake.sources.schemas import OBJECT

register_pickle_by_value(__name__)

# Default predicate selectivities when no statistics are available (Selinger et al., 1979).
EQUALITY_SELECTIVITY = 1 / 10
RANGE_SELECTIVITY = 1 / 3
# Fraction of scan time that no index can eliminate.
FIXED_COST = 0.05
# Per-row cost multiplier when a non-covering index requires a lookup into the table.
LOOKUP_PENALTY = 3.0
# Relative overhead that each additional index adds to a statement that writes to the table.
WRITE_PENALTY = 0.1

Key = tuple[str, ...]
_TABLES_PER_BATCH = 128
_RECOMMENDATIONS_SCHEMA = (
    "array<struct<key: array<string>, included: array<string>, statements_helped: bigint, "
    "estimated_gain_us: bigint, table_time: bigint, pick: int>>"
)


@dataclass
class _QueryShape:
    """A group of statements with the same access pattern on a table.

    `cost` is their cost relative to a full scan, given the indexes selected so far.
    """

    fixed: Key
    shares: tuple[float, ...]
    confined: Key
    needed: Key
    wanted: Key
    is_write: bool
    statements: int
    time: int
    scan_time: float
    cost: float

    def cost_through(self, key: Key) -> float:
        equality_selectivities = []
        range_selectivity = 1.0
        for name in key:
            if name not in self.fixed:
                range_selectivity = RANGE_SELECTIVITY if name in self.confined else 1.0
                break
            equality_selectivities.append(self.shares[self.fixed.index(name)])
        return FIXED_COST + (1 - FIXED_COST) * math.prod(
            equality_selectivities, start=range_selectivity
        )

    def gain(self, cost: float) -> float:
        return self.scan_time * (self.cost - cost) if cost < self.cost else 0.0

    @cached_property
    def _proposals(self) -> list[list[tuple[Key, float]]]:
        """Return each candidate key's prefixes and costs, which are independent of selections."""
        keys = [tuple(dict.fromkeys([name, *self.wanted])) for name in self.fixed]
        return [
            [(prefix, self.cost_through(prefix)) for prefix in _prefixes(key)]
            for key in (*keys, *zip(self.confined))
        ]

    def credit(self, marginal_gains: dict[Key, int], sign: int) -> None:
        """Add each candidate prefix's marginal gain to its total, or subtract if `sign` is -1."""
        for candidate in self._proposals:
            previous_gain = 0.0
            for prefix, cost in candidate:
                gain = self.gain(cost)
                marginal_gains[prefix] += sign * round(gain - previous_gain)
                previous_gain = gain


def _prefixes(key: Key) -> list[Key]:
    return [key[: i + 1] for i in range(len(key))]


def _best_key(marginal_gains: dict[Key, int]) -> Key | None:
    candidates = sorted(key for key, gain in marginal_gains.items() if gain > 0)
    return max(
        candidates,
        key=lambda key: sum(map(marginal_gains.get, _prefixes(key))),
        default=None,
    )


def _select_indexes(
    shapes: Sequence[_QueryShape], min_gain_percent: float
) -> Iterator[tuple]:
    """Select indexes greedily, rescoring only the query shapes that each selection improves."""
    table_time = sum(shape.time for shape in shapes)
    write_overhead = (
        sum(shape.time for shape in shapes if shape.is_write) * WRITE_PENALTY
    )
    marginal_gains = defaultdict(int)
    shapes_by_filter_column = defaultdict(list)
    for shape in shapes:
        shape.credit(marginal_gains, 1)
        for name in shape.fixed + shape.confined:
            shapes_by_filter_column[name].append(shape)
    for rank in count(1):
        if not (key := _best_key(marginal_gains)):
            return
        shape_costs = [
            (shape, shape.cost_through(key))
            for shape in shapes_by_filter_column[key[0]]
        ]
        improved = [
            (shape, cost) for shape, cost in shape_costs if shape.gain(cost) > 0
        ]
        net_gain = math.floor(
            sum(round(shape.gain(cost)) for shape, cost in improved) - write_overhead
        )
        if 100 * net_gain <= min_gain_percent * table_time:
            return
        included_columns = sorted(
            {name for shape, _ in improved for name in shape.needed} - set(key)
        )
        statement_count = sum(shape.statements for shape, _ in improved)
        yield key, included_columns, statement_count, net_gain, table_time, rank
        for shape, cost in improved:
            shape.credit(marginal_gains, -1)
            shape.cost = cost
            shape.credit(marginal_gains, 1)


def _as_tuples(column: pa.Array) -> list:
    """Convert nested Arrow values to tuples column-wise rather than per value. Assumes no nulls."""
    if pa.types.is_struct(column.type):
        return list(zip(*map(_as_tuples, column.flatten())))
    if pa.types.is_nested(column.type):
        entries = tuple(_as_tuples(column.flatten()))
        offsets = column.offsets.to_numpy()
        return [
            entries[start:end]
            for start, end in pairwise((offsets - offsets[0]).tolist())
        ]
    return column.to_numpy(zero_copy_only=False).tolist()


def recommend_indexes_per_table(
    shapes: DataFrame, max_per_table: int | None, min_gain_percent: float
) -> DataFrame:
    """Recommend indexes for every table in a single pass, regardless of how many each needs."""
    return_type = DataType.fromDDL(_RECOMMENDATIONS_SCHEMA)
    arrow_type = to_arrow_type(return_type)

    def recommend_indexes(tables: pa.Array) -> pa.Array:
        recommendations = [
            list(
                islice(
                    _select_indexes(
                        list(starmap(_QueryShape, table)), min_gain_percent
                    ),
                    max_per_table,
                )
            )
            for start in range(0, len(tables), _TABLES_PER_BATCH)
            for table in _as_tuples(tables.slice(start, _TABLES_PER_BATCH))
        ]
        return pa.array(recommendations, arrow_type)

    by_table = repartition_by_keys(shapes, *OBJECT).groupBy(*OBJECT)
    shape = struct(*(field.name for field in fields(_QueryShape)))
    tables = by_table.agg(collect_list(shape).alias("shapes"))
    return tables.select(
        *OBJECT, inline(arrow_udf(recommend_indexes, return_type)("shapes"))
    )
