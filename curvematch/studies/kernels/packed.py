"""Convert packed curves (Arrow rows with list columns `xs` and `ys`) into matrices of bounded size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of entries in a pair matrix and in the two curve matrices combined, respectively.
MAX_PAIRS = 500_000
MAX_CELLS = 2_000_000


class GridSamples:
    """Samples of packed curves that fall on a sorted `grid`, in coordinate format (`row`, `column`, `y`)."""

    def __init__(self, curves: pa.Table, grid: np.ndarray, value_col: str = "ys"):
        x = pc.list_flatten(curves["xs"]).to_numpy()
        row = np.repeat(np.arange(curves.num_rows), lengths(curves))
        column = np.minimum(np.searchsorted(grid, x), len(grid) - 1)
        on_grid = grid[column] == x
        self.shape = (curves.num_rows, len(grid))
        self.row = row[on_grid]
        self.column = column[on_grid]
        self.y = pc.list_flatten(curves[value_col]).to_numpy()[on_grid]

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum per-sample weights into a curve-by-position matrix."""
        flat_idx = self.row * self.shape[1] + self.column
        return np.bincount(flat_idx, weights, self.shape[0] * self.shape[1]).reshape(
            self.shape
        )

    def matrix(self) -> np.ndarray:
        """Return a dense matrix with NaN for missing values. Assumes positions are unique within each curve."""
        values = np.full(self.shape, np.nan)
        values[self.row, self.column] = self.y
        return values


def lengths(curves: pa.Table) -> np.ndarray:
    return pc.list_value_length(curves["xs"]).to_numpy()


def split_into_blocks(
    left: pa.Table, right: pa.Table
) -> Iterator[tuple[pa.Table, pa.Table, np.ndarray]]:
    """Bisect a tile until its matrices fit the size limits. Yield each block with its shared positions, if it has any."""
    if left.num_rows * right.num_rows <= MAX_PAIRS:
        grid = np.intersect1d(
            *(
                pc.unique(pc.list_flatten(side["xs"])).to_numpy()
                for side in (left, right)
            )
        )
        if (left.num_rows + right.num_rows) * len(grid) <= MAX_CELLS:
            if len(grid):
                yield left, right, grid
            return
    if left.num_rows >= right.num_rows:
        half = left.num_rows // 2
        yield from split_into_blocks(left.slice(0, half), right)
        yield from split_into_blocks(left.slice(half), right)
    else:
        half = right.num_rows // 2
        yield from split_into_blocks(left, right.slice(0, half))
        yield from split_into_blocks(left, right.slice(half))


def take_metadata_columns(
    curves: pa.Table, rows: np.ndarray
) -> dict[str, pa.ChunkedArray]:
    """Return the non-nested columns for the given row indices."""
    return {
        field.name: curves[field.name].take(rows)
        for field in curves.schema
        if not pa.types.is_nested(field.type)
    }


def collect_tile(kernel, schema: pa.Schema):
    """Adapt a kernel that yields dictionaries of columns to Spark's cogroup interface."""

    def apply_kernel(left: pa.Table, right: pa.Table) -> pa.Table:
        # Infinities and NaN are valid data here, so suppress floating-point warnings.
        with np.errstate(all="ignore"):
            batches = (
                list(kernel(left, right)) if left.num_rows and right.num_rows else []
            )
        tables = [
            pa.table({name: batch[name] for name in schema.names}).cast(schema)
            for batch in batches
        ]
        return pa.concat_tables([schema.empty_table(), *tables])

    return apply_kernel
