"""NumPy routines that tasks run on Arrow batches of vectors."""

from __future__ import annotations

import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks receive these functions by value, so executors do not need the package to be installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_CELLS_IN_MEMORY = 1 << 21
_BLAS_TOLERANCE = 1e-12
_LINK_COLUMNS = ["block", "feature", "slots"]
_LINK_BATCH_SIZE = 16_384

# A learned vector has one axis for each bit of the seed that it starts from.
_SEED_BITS = 64

# Unit vectors are scaled by this and made whole. Their sums and dot products are then exact in double precision.
QUANTIZATION_SCALE = 1 << 20


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more non-null vectors of one length as the rows of a double-precision matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray, missing: pa.Array | None = None) -> pa.Array:
    """The rows of a matrix as an Arrow list array, null where `missing`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=missing)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1. A row of zeros has no direction and is given the first axis."""
    directed = matrix.copy()
    directed[~matrix.any(axis=1), 0] = 1
    return directed / row_norms(directed)[:, None]


def _chunk_row_slices(n_rows: int, cells_per_row: int) -> list[slice]:
    step = max(1, _MAX_CELLS_IN_MEMORY // cells_per_row)
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def cosine_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    corpus: np.ndarray,
    k: int,
) -> pa.Table:
    """The `k` corpus rows with the greatest cosine for each query, ties going to the least id.

    A matrix product finds the contenders. Its last digits depend on a row's place in the matrix, so their cosines are
    computed again one by one, which gives equal vectors equal scores.
    """
    query_norms = row_norms(queries)
    corpus_norms = row_norms(corpus)
    unit_corpus = corpus / corpus_norms[:, None]
    k = min(k, len(ids))
    found = []
    for rows in _chunk_row_slices(len(queries), len(corpus)):
        scores = (queries[rows] / query_norms[rows, None]) @ unit_corpus.T
        cutoff = np.partition(scores, -k, axis=1)[:, -k, None] - _BLAS_TOLERANCE
        q, c = np.nonzero(scores >= cutoff)
        q += rows.start
        dots = [
            (queries[q[some]] * corpus[c[some]]).sum(axis=1)
            for some in _chunk_row_slices(len(q), corpus.shape[1])
        ]
        cosines = np.concatenate(dots) / (query_norms[q] * corpus_norms[c])
        order = np.lexsort((ids[c], -cosines, q))
        best = order[np.arange(len(q)) - np.searchsorted(q, q) < k]
        found.append(
            pa.table(
                {
                    "query_id": query_ids[q[best]],
                    "id": ids[c[best]],
                    "cosine": cosines[best],
                }
            )
        )
    return pa.concat_tables(found)


def quantize(matrix: np.ndarray) -> np.ndarray:
    return np.rint(normalize_rows(matrix) * QUANTIZATION_SCALE)


def nearest_centroids(points: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """For each point the numbers of its `n` nearest centres, nearest first."""
    half_squares = (centres * centres).sum(axis=1) / 2
    nearest = []
    for rows in _chunk_row_slices(len(points), len(centres)):
        remoteness = half_squares - points[rows] @ centres.T
        chosen = (
            np.argpartition(remoteness, n - 1, axis=1)[:, :n]
            if n > 1
            else remoteness.argmin(axis=1)[:, None]
        )
        order = np.take_along_axis(remoteness, chosen, axis=1).argsort(
            axis=1, kind="stable"
        )
        nearest.append(np.take_along_axis(chosen, order, axis=1))
    return np.concatenate(nearest).astype(np.int32)


def weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, n: int, iterations: int
) -> tuple[np.ndarray, ...]:
    """Up to `n` non-empty clusters, seeded by the first distinct points: their seeds' rows, centres and weights."""
    seeds = np.sort(np.unique(points, axis=0, return_index=True)[1])[:n]
    centres = points[seeds]
    weighted = np.column_stack([points * weights[:, None], weights])
    for _ in range(iterations):
        sums = np.zeros((len(centres), weighted.shape[1]))
        np.add.at(sums, nearest_centroids(points, centres, 1)[:, 0], weighted)
        seeds = seeds[sums[:, -1] > 0]
        sums = sums[sums[:, -1] > 0]
        centres = np.rint(sums[:, :-1] / sums[:, -1:])
    return seeds, centres, sums[:, -1].copy()


def add_hashed_features(matrix: np.ndarray, hashes: pa.Array, weight: float) -> None:
    """Add each row's hashed features to the matrix: the low bit gives the sign and the other bits the column."""
    values = np.asarray(hashes.flatten())
    rows = np.repeat(
        np.arange(len(hashes)), np.asarray(hashes.value_lengths().fill_null(0))
    )
    np.add.at(
        matrix,
        (rows, (values >> 1) % matrix.shape[1]),
        np.where(values & 1, weight, -weight),
    )


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All elements of non-null lists, and the row that each comes from."""
    return np.asarray(lists.flatten()), np.repeat(
        np.arange(len(lists)), np.asarray(lists.value_lengths())
    )


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts)[1:], strict=True))


def _to_lists(matrix: np.ndarray, kept: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, kept.sum(axis=1).cumsum()).astype(np.int32), matrix[kept]
    )


def _nearest_children(
    points: np.ndarray, cells: np.ndarray, parents: dict, n_children: int, n: int
) -> np.ndarray:
    """For each point on the grid the `n` nearest children of its row of `cells`, padded with -1."""
    distances = np.full((cells.size, n), np.inf)
    children = np.full((cells.size, n), -1)
    for parent, places in _group_indices_by_value(cells.ravel()).items():
        if parent in parents:
            inside = points[places // cells.shape[1]]
            centres = parents[parent]
            nearest = nearest_centroids(inside, centres, min(n, len(centres))).astype(
                np.int64
            )
            squares = (
                (inside * inside).sum(axis=1)[:, None]
                - 2 * (inside @ centres.T)
                + (centres**2).sum(axis=1)
            )
            distances[places, : nearest.shape[1]] = np.take_along_axis(
                squares, nearest, axis=1
            )
            children[places, : nearest.shape[1]] = parent * n_children + nearest
    distances = distances.reshape(len(points), -1)
    children = children.reshape(len(points), -1)
    return np.take_along_axis(
        children, np.lexsort((children, distances))[:, :n], axis=1
    )


def nearest_leaves(
    points: np.ndarray, levels: list[tuple[dict, int]], n: int
) -> pa.Array:
    """For each point on the grid up to `n` leaves of a tree. A level is its centres by parent, and its fan-out."""
    found = []
    for rows in _chunk_row_slices(len(points), n * n):
        cells = np.zeros((len(points[rows]), 1), np.int64)
        for parents, n_children in levels:
            cells = _nearest_children(points[rows], cells, parents, n_children, n)
        found.append(_to_lists(cells, cells >= 0))
    return pa.concat_arrays(found)


def cosine_top_k_in_cells(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    """The `best_matches` of each query among the corpus rows whose `cell` is in its `cells`, as one row of lists."""
    asking = queries["vector"].combine_chunks()
    held = corpus["vector"].combine_chunks()
    ids = corpus["id"].to_numpy()
    members = _group_indices_by_value(corpus["cell"].to_numpy())
    probed, askers = _flatten_lists(queries["cells"].combine_chunks())
    best = {
        "id": np.zeros((len(queries), k), np.int64),
        "cosine": np.full((len(queries), k), -np.inf),
    }
    for cell, places in _group_indices_by_value(probed).items():
        if cell in members:
            rows, inside = askers[places], members[cell]
            found = cosine_top_k(
                rows,
                to_matrix(asking.take(rows)),
                ids[inside],
                to_matrix(held.take(inside)),
                k,
            )
            both = {
                name: np.hstack(
                    [best[name][rows], found[name].to_numpy().reshape(len(rows), -1)]
                )
                for name in best
            }
            order = np.lexsort((both["id"], -both["cosine"]))[:, :k]
            for name, values in best.items():
                values[rows] = np.take_along_axis(both[name], order, axis=1)
    lists = {
        name: _to_lists(values, best["cosine"] > -np.inf)
        for name, values in best.items()
    }
    return pa.table({"query_id": queries["id"], **lists})


def _scatter_add_rows(
    matrix: np.ndarray, sources: np.ndarray, targets: np.ndarray, n_targets: int
) -> np.ndarray:
    """A double-precision matrix in which row `targets[i]` has had row `sources[i]` added, for every i."""
    return np.array(
        [
            np.bincount(targets, axis[sources], n_targets)
            for axis in np.ascontiguousarray(matrix.T)
        ]
    ).T


def group_edges_by_feature(edges: pa.Table) -> list[pa.RecordBatch]:
    """The (`block`, `feature`, `slot`) rows of one block as one row per feature, with its distinct `slots`."""
    features = edges["feature"].to_numpy()
    slots = edges["slot"].to_numpy()
    order = np.lexsort((slots, features))
    order = order[
        np.append(True, (np.diff(features[order]) != 0) | (np.diff(slots[order]) != 0))
    ]
    starts = np.unique(features[order], return_index=True)[1]
    lists = pa.ListArray.from_arrays(
        np.append(starts, len(order)).astype(np.int32), slots[order]
    )
    links = (
        edges.select(["block", "feature"])
        .take(order[starts])
        .append_column("slots", lists)
    )
    return links.to_batches(_LINK_BATCH_SIZE)


def _unpack_bits(numbers: np.ndarray) -> np.ndarray:
    """The 64 bits of each number as a row, the lowest first."""
    return np.unpackbits(
        numbers.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, _SEED_BITS)


def pack_counts(counts: np.ndarray) -> pa.Array:
    """Rows of 64 counts as lists whose nth number holds the nth bit of every count, so small counts take few bytes."""
    depths = np.frexp(counts.max(axis=1))[1]
    offsets = np.append(0, depths.cumsum()).astype(np.int32)
    planes = np.empty(offsets[-1], np.int64)
    for bit in range(depths.max()):
        rows = np.flatnonzero(depths > bit)
        planes[offsets[rows] + bit] = np.packbits(
            counts[rows] >> bit & 1, bitorder="little"
        ).view("<i8")
    return pa.ListArray.from_arrays(offsets, planes)


def unpack_counts(packed: pa.Array) -> np.ndarray:
    depths = np.asarray(packed.value_lengths())
    planes = np.asarray(packed.flatten())
    counts = np.zeros((len(packed), _SEED_BITS), np.int64)
    offsets = depths.cumsum() - depths
    for bit in range(depths.max()):
        rows = np.flatnonzero(depths > bit)
        counts[rows] += (
            _unpack_bits(planes[offsets[rows] + bit]).astype(np.int64) << bit
        )
    return counts


def with_item_counts(links: pa.RecordBatch, seeds: np.ndarray) -> pa.RecordBatch:
    """Add the packed `counts` of each link: per axis, how many of its items have that bit set in their seed."""
    slots, rows = _flatten_lists(links["slots"])
    drawn = seeds[slots]
    counts = np.array(
        [
            np.bincount(rows, drawn >> axis & 1, len(links))
            for axis in range(_SEED_BITS)
        ],
        np.int64,
    ).T
    return links.append_column("counts", pack_counts(counts))


def _with_feature_sizes(links: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The bare links with their feature's `n_items`, and the number of each link's feature, counted from 0."""
    owners = np.unique(links["feature"].to_numpy(), return_inverse=True)[1]
    n_items = np.bincount(
        owners, np.asarray(links["slots"].combine_chunks().value_lengths())
    ).astype(np.int64)
    return (
        links.select(_LINK_COLUMNS).append_column("n_items", pa.array(n_items[owners])),
        owners,
    )


def with_feature_counts(links: pa.Table) -> pa.Table:
    """Given all links of some features, put each feature's `n_items` and `counts` in place of their own counts."""
    counted, owners = _with_feature_sizes(links)
    totals = _scatter_add_rows(
        unpack_counts(links["counts"].combine_chunks()),
        np.arange(len(links)),
        owners,
        owners.max() + 1,
    )
    return counted.append_column(
        "counts", pack_counts(totals.astype(np.int64)).take(owners)
    )


def with_item_sums(links: pa.RecordBatch, items: np.ndarray) -> pa.RecordBatch:
    """Add the `sums` of each link's items in single precision, and the `rest` where that rounds something away."""
    exact = _scatter_add_rows(items, *_flatten_lists(links["slots"]), len(links))
    sums = exact.astype(np.float32)
    rest = (exact - sums).astype(np.float32)
    summed = links.append_column("sums", to_vectors(sums))
    return summed.append_column("rest", to_vectors(rest, pa.array(~rest.any(axis=1))))


def with_feature_directions(links: pa.Table) -> pa.Table:
    """Given all links of some features, put each feature's `n_items` and unit `vector` in place of their sums."""
    counted, owners = _with_feature_sizes(links)
    sums = to_matrix(links["sums"])
    rest = links["rest"].combine_chunks()
    sums[np.asarray(rest.is_valid())] += np.asarray(rest.flatten()).reshape(
        -1, sums.shape[1]
    )
    directions = normalize_rows(
        _scatter_add_rows(sums, np.arange(len(links)), owners, owners.max() + 1)
    ).astype(np.float32)
    return counted.append_column("vector", to_vectors(directions[owners]))


def _compute_feature_directions(links: pa.RecordBatch) -> np.ndarray:
    """Each link's `vector`, or the direction of the sum of signs that its `counts` stand for."""
    if "vector" in links.column_names:
        return to_matrix(links["vector"])
    return normalize_rows(
        unpack_counts(links["counts"]) - np.asarray(links["n_items"])[:, None] / 2
    ).astype(np.float32)


def compute_item_directions(
    batches: Iterable[pa.RecordBatch], n_slots: int
) -> tuple[list[pa.RecordBatch], np.ndarray]:
    """The bare links of one block, and per slot the direction of its features, each times its `weight`, or zeros."""
    links = []
    sums = np.zeros((n_slots, _SEED_BITS), order="F")
    for batch in batches:
        slots, rows = _flatten_lists(batch["slots"])
        weighted = np.asfortranarray(
            _compute_feature_directions(batch) * np.asarray(batch["weight"])[:, None]
        )
        for total, axis in zip(sums.T, weighted.T, strict=True):
            np.add.at(total, slots, axis[rows])
        # Taking the rows copies them, so that the batch's vectors can be freed.
        links.append(batch.select(_LINK_COLUMNS).take(np.arange(len(batch))))
    lengths = np.sqrt(sum(axis * axis for axis in sums.T))[:, None]
    return links, np.divide(sums, lengths, out=sums, where=lengths > 0).astype(
        np.float32
    )
