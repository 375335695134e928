"""Vectors packed into blocks, so that one row carries a matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PACKED = "width int, part bigint, ids binary, vectors binary"


def pack_vectors(rows: int):
    """Pack rows of ``vec_id, vector`` into blocks of at most ``rows`` vectors of one width."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list]] = {}

        def packed(width: int) -> pa.RecordBatch:
            ids, vectors = waiting.pop(width)
            own, block = np.concatenate(ids), np.concatenate(vectors)
            columns = [
                pa.array([width], pa.int32()),
                pa.array([int(own[0])], pa.int64()),
                pa.array([own.tobytes()], pa.binary()),
                pa.array([block.tobytes()], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["width", "part", "ids", "vectors"])

        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            vectors = batch.column("vector")
            widths = np.diff(vectors.offsets.to_numpy())
            values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            starts = np.concatenate([[0], np.cumsum(widths)])
            for width in np.unique(widths).tolist():
                own = np.flatnonzero(widths == width)
                for i in range(0, len(own), rows):
                    chosen = own[i : i + rows]
                    held = waiting.setdefault(width, ([], []))
                    if held[0] and sum(map(len, held[0])) + len(chosen) > rows:
                        yield packed(width)
                        held = waiting.setdefault(width, ([], []))
                    held[0].append(ids[chosen])
                    held[1].append(values[starts[chosen][:, None] + np.arange(width)])
        for width in list(waiting):
            yield packed(width)

    return run


def finite(column: str) -> Column:
    """Whether a vector has components, and all of them are finite numbers."""
    bounded = F.forall(column, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce((F.size(column) > 0) & bounded, F.lit(False))
