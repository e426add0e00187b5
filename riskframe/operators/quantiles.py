"""Exact quantiles and order statistics without a global sort or loading a whole column into one task.

Spark's ``percentile`` holds every distinct value in one buffer. This module instead builds a histogram on a logarithmic
grid, then rescans only the cells that contain a target rank, using a finer grid. Each additional scan shrinks those
cells about a thousandfold, so two scans handle roughly 500 million rows and three handle 500 billion. Only cell counts
are shuffled. The driver collects the fixed-size grid first, then one cell per target rank on each later scan.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import present
from riskframe.operators.aggregates import aggregate, unpivot_columns
from riskframe.sources.local import create_local_dataframe

# 256 cells for each factor of e between 1e-4 and 1e30, mirrored for negative values: 40,000 cells at most.
_GRID_CELL_SQL = (
    "INT(signum(value) * 256 * ln(1 + 1e4D * least(abs(DOUBLE(value)), 1e30D)))"
)
_SUBCELLS_PER_CELL = 1024
_MAX_SORTABLE_VALUES = 500_000


class GridCell(NamedTuple):
    """A histogram cell with ``n`` values from ``low`` to ``high``; ``below`` counts the series' smaller values."""

    series: int
    grid_cell: int
    below: int
    n: int
    low: float
    high: float

    def holds(self, rank: int) -> bool:
        """Return whether this cell contains the value at the given rank."""
        return self.below <= rank < self.below + self.n


@dataclass
class RankedSeries:
    """Order statistics for one series: its value count and the cells that contain the requested ranks."""

    count: int = 0
    cells: list[GridCell] = field(default_factory=list)

    def at(self, rank: int) -> float:
        """Return the value at a zero-based rank."""
        return next(cell.high for cell in self.cells if cell.holds(rank))

    def lower_quantile(self, probability: float) -> float:
        """Return the last observed value at or before position ``probability * (count - 1)``, without interpolating."""
        return self.at(math.floor(probability * (self.count - 1)))

    def quantile(self, probability: float) -> float | None:
        """Return the linearly interpolated value at position ``probability * (count - 1)``, or None if empty."""
        if not self.count:
            return None
        position = probability * (self.count - 1)
        lower = self.at(math.floor(position))
        upper = self.at(math.ceil(position))
        return lower if lower == upper else lower + (upper - lower) * (position % 1)

    def count_at_most(self, limit: float) -> int | None:
        """Return the number of values at or below ``limit``, or None if the stored cells cannot determine it."""
        low_by_start_rank = {cell.below: cell.low for cell in self.cells}
        for cell in self.cells:
            end_rank = cell.below + cell.n
            if limit == cell.high or cell.high < limit < low_by_start_rank.get(
                end_rank, cell.high
            ):
                return end_rank
        return None


def compute_order_statistics(
    values_df: DataFrame,
    rank_selector: Callable[[int, int], Iterable[int]],
    rank_error: float = 0.0,
    max_sortable_values: int = _MAX_SORTABLE_VALUES,
    values_of: Callable[[set[int]], DataFrame] | None = None,
) -> dict[int, RankedSeries]:
    """Compute the values at selected ranks for each of a small number of series.

    ``values_df`` has an integer ``series`` and a DOUBLE or BIGINT ``value``. ``rank_selector`` takes a series and its
    size and returns zero-based ranks. With a nonzero ``rank_error``, a cell is no longer refined once it contains at
    most that fraction of its series. ``values_of`` optionally provides a cheaper way to rescan a subset of the series.
    A series without values maps to an empty ``RankedSeries``.
    """
    value_type = values_df.schema["value"].dataType.simpleString()
    schema = f"series INT, grid_cell INT, below BIGINT, n BIGINT, low {value_type}, high {value_type}, ranks ARRAY<BIGINT>"

    results = defaultdict(RankedSeries)
    ranks = {}
    cells = []
    histogram = (
        _count_cells(_assign_grid_cells(values_df), ["grid_cell", "series"])
        .toArrow()
        .to_pandas()
    )
    for series, grid in histogram.sort_values("grid_cell").groupby("series"):
        end_ranks = grid.n.cumsum()
        results[series].count = int(end_ranks.iloc[-1])
        ranks[series] = sorted(set(rank_selector(series, results[series].count)))
        target_cells = grid.assign(below=end_ranks - grid.n).iloc[
            sorted(set(end_ranks.searchsorted(ranks[series], side="right")))
        ]
        cells += map(
            GridCell._make, target_cells[list(GridCell._fields)].itertuples(index=False)
        )

    while True:
        coarse_cells = []
        for cell in cells:
            if (
                cell.low == cell.high
                or cell.n <= rank_error * results[cell.series].count
            ):
                results[cell.series].cells.append(cell)
            else:
                coarse_cells.append(
                    (*cell, list(filter(cell.holds, ranks[cell.series])))
                )
        if not coarse_cells:
            return results
        rescan_df = (
            values_of({series for series, *_ in coarse_cells})
            if values_of
            else values_df
        )
        refined_df = _refine_cells(
            _assign_grid_cells(rescan_df),
            create_local_dataframe(values_df.sparkSession, coarse_cells, schema),
            max_sortable_values,
        )
        cells = list(
            map(GridCell._make, refined_df.selectExpr(*GridCell._fields).collect())
        )


def _assign_grid_cells(values_df: DataFrame) -> DataFrame:
    return values_df.where("value IS NOT NULL").selectExpr(
        "series", "value", f"{_GRID_CELL_SQL} AS grid_cell"
    )


def _count_cells(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate(
        values_df, keys, "count(*) AS n", "min(value) AS low", "max(value) AS high"
    )


def _refine_cells(
    binned_df: DataFrame, coarse_cells_df: DataFrame, max_sortable_values: int
) -> DataFrame:
    """Split small cells by distinct value and large ones by equal width, keeping the subcells with a target rank."""
    # A large cell's min and max get their own subcells, which resolves heavy ties and ensures every pass shrinks it.
    is_single_value = f"n <= {max_sortable_values} OR value IN (low, high)"
    parent_columns = ("series", "grid_cell", "ranks")
    subcell_values_df = (
        binned_df.join(F.broadcast(coarse_cells_df), ["series", "grid_cell"])
        .where("value BETWEEN low AND high")
        .selectExpr(
            *parent_columns,
            "below AS before",
            "value",
            f"IF({is_single_value}, value, NULL) AS single",
            f"IF({is_single_value}, NULL, floor((value - low) / (high - low) * {_SUBCELLS_PER_CELL})) AS part",
        )
    )
    return (
        _count_cells(subcell_values_df, [*parent_columns, "before", "single", "part"])
        .selectExpr(
            "*",
            "before + sum(n) OVER (PARTITION BY series, before ORDER BY low) - n AS below",
        )
        .where("exists(ranks, rank -> below <= rank AND rank < below + n)")
    )


def _make_rank_selector(
    probabilities: Sequence[float],
) -> Callable[[int, int], list[int]]:
    """Return a function that selects the lower and upper ranks needed to interpolate each quantile."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(
            f"Quantile shares must lie between 0 and 1: {list(probabilities)}"
        )
    return lambda series, count: [
        round_fn(p * (count - 1))
        for p in probabilities
        for round_fn in (math.floor, math.ceil)
    ]


def compute_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, RankedSeries]:
    """Compute order statistics for the given quantiles of several columns at once, ignoring missing values."""

    def read_series(series: set[int]) -> DataFrame:
        indices = sorted(series)
        unpivoted_df = unpivot_columns(df, [columns[index] for index in indices])
        return unpivoted_df.selectExpr(
            f"array({', '.join(map(str, indices))})[series] AS series", "value"
        )

    results = compute_order_statistics(
        unpivot_columns(df, columns),
        _make_rank_selector(probabilities),
        rank_error,
        values_of=read_series,
    )
    return {column: results[series] for series, column in enumerate(columns)}


def compute_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute exact, linearly interpolated quantiles of one column."""
    ranked_series = compute_column_quantiles(df, [column], probabilities)[column]
    return [ranked_series.quantile(p) for p in probabilities]


def compute_class_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> dict[int, list[float | None]]:
    """Compute exact quantiles of one column for each label: legitimate (0) and fraud (1)."""
    values_df = df.where("label IN (0, 1)").selectExpr(
        "INT(label) AS series", f"{present(column)} AS value"
    )
    results = compute_order_statistics(values_df, _make_rank_selector(probabilities))
    return {
        label: [results[label].quantile(p) for p in probabilities] for label in (0, 1)
    }
