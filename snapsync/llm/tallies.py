"""Named, fixed-length count arrays that are built per task and summed across the cluster.

Each task emits its arrays once, as compressed slices. Slices are partitioned by name and start offset before summing,
so neither a hot feature nor a hot name causes skew, and the result size is independent of the corpus size.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snapsync.scratch import save

TALLY_SCHEMA = "name string, start bigint, width bigint, counts binary"
MAX_CELLS = 1 << 26

_SLICE_CELLS = 1 << 12


def _encode_slice(name: str, start: int, counts: np.ndarray) -> dict:
    downcast = counts.astype(np.min_scalar_type(counts.max()))
    return {
        "name": name,
        "start": start,
        "width": downcast.itemsize,
        "counts": zlib.compress(downcast, 1),
    }


def _decode_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.frombuffer(zlib.decompress(row["counts"]), f"u{row['width']}")
            yield row["name"], row["start"], counts.astype(np.int64)


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(int)
    for name, start, counts in _decode_slices(batches):
        sums[name, start] += counts
    if sums:
        yield pa.RecordBatch.from_pylist(
            [_encode_slice(*key, counts) for key, counts in sums.items()]
        )


def encode_tally(name: str, counts: np.ndarray) -> pa.RecordBatch:
    """Encode a task's count array as `TALLY_SCHEMA` rows."""
    starts = range(0, len(counts), _SLICE_CELLS)
    return pa.RecordBatch.from_pylist(
        [_encode_slice(name, i, counts[i : i + _SLICE_CELLS]) for i in starts]
    )


def sum_tallies(
    df: DataFrame, length: int, max_cells: int = MAX_CELLS
) -> dict[str, np.ndarray]:
    """Sum the count arrays by name, checking their total size before collecting them to the driver."""
    summed = save(df.repartition("name", "start").mapInArrow(_sum_slices, TALLY_SCHEMA))
    n_tables = summed.n_rows // -(-length // _SLICE_CELLS)
    if n_tables * length > max_cells:
        raise ValueError(
            f"{n_tables} tables of {length} counts are more than {max_cells} cells; use fewer hash bits"
        )
    tables = defaultdict(lambda: np.zeros(length, np.int64))
    for name, start, counts in _decode_slices(summed.rows.toArrow().to_batches()):
        tables[name][start : start + len(counts)] = counts
    return dict(sorted(tables.items()))
