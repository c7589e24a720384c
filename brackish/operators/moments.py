"""Counts, means and centred cross-products of array-valued columns, as tables that can be merged.

One pass over the rows serves any number of regressions: fits need only the moments of the training rows, and squared
errors only those of the test rows. Each task adds up its own rows, and the few partial moments of a key are merged as a
stream, so a key with most of the rows is neither gathered nor sorted by rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Keys whose moments a task holds at once.
KEPT_KEYS = 64


class Moments:
    """Number of rows, means and centred cross-products of vectors."""

    def __init__(self, n: int, mean: np.ndarray, cross: np.ndarray):
        self.n, self.mean, self.cross = n, mean, cross

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        mean = rows.mean(axis=0)
        return cls(len(rows), mean, (rows - mean).T @ (rows - mean))

    def add(self, other: Moments) -> None:
        n, apart = self.n + other.n, other.mean - self.mean
        self.cross = self.cross + other.cross + np.outer(apart, apart) * (self.n * other.n / n)
        self.mean, self.n = self.mean + apart * (other.n / n), n

    def fit(self, x: list[int], y: list[int], scaled: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Intercepts and slopes (x by y) of least-squares fits, with the least norm where columns of x depend on each other.

        With `scaled`, columns of x are brought to equal variance before, as columns in different units need.
        """
        size = np.sqrt(np.diag(self.cross)[x]) if scaled else np.ones(len(x))
        slopes = np.linalg.pinv(self.cross[np.ix_(x, x)] / np.outer(size, size), rcond=1e-12, hermitian=True) @ (self.cross[np.ix_(x, y)] / size[:, None]) / size[:, None]
        return self.mean[y] - self.mean[x] @ slopes, slopes

    def varying(self, x: list[int]) -> list[int]:
        """The columns of x that aren't constant, up to rounding."""
        return [i for i in x if self.cross[i, i] > 1e-20 * self.n * max(1.0, self.mean[i] ** 2)]

    def squared_errors(self, x: list[int], y: list[int], intercepts: np.ndarray, slopes: np.ndarray) -> np.ndarray:
        """Sums over these rows of the squared errors of linear predictions of y."""
        own = np.diag(self.cross)[y] - 2 * (slopes * self.cross[np.ix_(x, y)]).sum(axis=0) + (slopes * (self.cross[np.ix_(x, x)] @ slopes)).sum(axis=0)
        return np.maximum(own, 0) + self.n * (self.mean[y] - intercepts - self.mean[x] @ slopes) ** 2


def read_moments(row: dict) -> Moments:
    size = len(row["mean"])
    return Moments(row["n"], np.array(row["mean"]), np.array(row["cross"]).reshape(size, size))


def vector_moments(rows: DataFrame, keys: list[str], values: str) -> DataFrame:
    """Moments of the arrays in `values` per `keys`: rows of the keys, n, mean and cross (row after row of the matrix).

    Arrays of a key have equal lengths and no nulls.
    """
    names = [*keys, "n", "mean", "cross"]
    schema = ", ".join([*[f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys], "n long, mean array<double>, cross array<double>"])

    def record(found: list[tuple[tuple, Moments]], kinds: list[pa.DataType]) -> pa.RecordBatch:
        columns = [pa.array([key[i] for key, _ in found], kind) for i, kind in enumerate(kinds)]
        columns += [pa.array([m.n for _, m in found], pa.int64()), pa.array([m.mean for _, m in found], pa.list_(pa.float64())),
                    pa.array([m.cross.ravel() for _, m in found], pa.list_(pa.float64()))]
        return pa.RecordBatch.from_arrays(columns, names)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, Moments] = {}
        for batch in batches:
            kinds = [c.type for c in batch.columns[:-1]]
            places: dict[tuple, list[int]] = {}
            for i, key in enumerate(zip(*(c.to_pylist() for c in batch.columns[:-1]))):
                places.setdefault(key, []).append(i)
            matrix = batch.column(len(keys)).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            for key, at in places.items():
                part = Moments.of(matrix[at])
                if key in found:
                    found[key].add(part)
                else:
                    found[key] = part
                if len(found) >= KEPT_KEYS:
                    yield record(list(found.items()), kinds)
                    found = {}
        if found:
            yield record(list(found.items()), kinds)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total, kinds = None, None, []
        for batch in batches:
            kinds = [c.type for c in batch.columns[:len(keys)]]
            for row in batch.to_pylist():
                key = tuple(row[k] for k in keys)
                if key == current:
                    total.add(read_moments(row))
                    continue
                if total:
                    yield record([(current, total)], kinds)
                current, total = key, read_moments(row)
        if total:
            yield record([(current, total)], kinds)

    partial = rows.select(*keys, values).mapInArrow(add_up, schema)
    return partial.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge, schema)
