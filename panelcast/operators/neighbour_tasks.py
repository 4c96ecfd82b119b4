"""NumPy and Arrow kernels that the k-nearest-neighbour search runs on bounded batches of rows."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROOT = -1
TIE_DECIMALS = 9
# Added to every search radius so that donors tied with the k-th nearest are also found.
_TIE_MARGIN = 1e-7
_Z_ORDER_DIMENSIONS = 6
_ROWS_PER_CHUNK = 128
_BATCHES_PER_RANGE = 16

Batches = Iterator[pa.RecordBatch]


def to_matrix(vectors: pa.Array) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def apply_dct(vectors: pa.Array) -> np.ndarray:
    """Apply an orthonormal discrete cosine transform to each series, preserving distances.

    Most of the variance of a time series lies in the first few coefficients (level, trend and
    so on), which keeps bounding boxes tight.
    """
    series = to_matrix(vectors)
    steps = np.arange(series.shape[1])
    basis = np.cos(np.pi * np.outer(steps + 0.5, steps) / len(steps))
    return series @ (basis / np.linalg.norm(basis, axis=0))


def compute_z_order_keys(vectors: pa.Array, scale: float) -> pa.Array:
    """Compute Z-order keys from the leading DCT coefficients of vectors with norm <= `scale`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    points = np.zeros((len(vectors), _Z_ORDER_DIMENSIONS))
    for length in np.unique(lengths):
        mask = lengths == length
        points[mask, :length] = apply_dct(vectors.filter(mask))[:, :_Z_ORDER_DIMENSIONS]
    # Map zero to 1/3, which is never near a binary split, so small values of either sign stay close.
    quantized = ((points / scale / 4 + 1 / 3) * 2.0**32).astype(">u4")
    bits = np.unpackbits(quantized.view(np.uint8)).reshape(
        len(points), _Z_ORDER_DIMENSIONS, 32
    )
    interleaved = np.packbits(bits.transpose(0, 2, 1)).view(
        f"S{4 * _Z_ORDER_DIMENSIONS}"
    )
    return pa.array(interleaved, pa.binary(4 * _Z_ORDER_DIMENSIONS)).cast(pa.binary())


def pack(batches: Batches, node_rows: int, batch_rows: int) -> Batches:
    """Pack each range of sorted points or boxes into tree nodes with their bounding boxes."""
    node_ids = count(TaskContext.get().partitionId() << 32)
    for sorted_range in map(pa.concat_batches, batched(batches, _BATCHES_PER_RANGE)):
        is_target = sorted_range["is_target"].to_numpy(zero_copy_only=False)
        subset_keys = (
            2 * pc.dictionary_encode(sorted_range["search"]).indices.to_numpy()
            + is_target
        )
        for subset_key in np.unique(subset_keys):
            rows = sorted_range.filter(subset_keys == subset_key)
            low, high = _get_bounding_boxes(rows["member"])
            parts = split_evenly(
                (low + high) / 2, batch_rows if subset_key % 2 else node_rows
            )
            order = np.concatenate(parts)
            offsets = np.cumsum([0, *map(len, parts)])
            members = rows["member"].take(order)
            starts = offsets[:-1]
            groups = pc.dictionary_encode(
                members.field("group"), "encode"
            ).indices.to_numpy()
            is_mixed = np.minimum.reduceat(groups, starts) < np.maximum.reduceat(
                groups, starts
            )
            node_columns = {
                "node": [next(node_ids) for _ in parts],
                "low": list(np.minimum.reduceat(low[order], starts)),
                "high": list(np.maximum.reduceat(high[order], starts)),
                "group": members.field("group").take(pa.array(starts, mask=is_mixed)),
                "members": _lists(members, offsets),
            }
            first_rows = rows.drop_columns("member").take(order[starts])
            yield pa.record_batch(
                {
                    **dict(zip(first_rows.column_names, first_rows.columns)),
                    **node_columns,
                }
            )


def split_evenly(points: np.ndarray, max_size: int) -> list[np.ndarray]:
    """Repeatedly bisect points on the highest-variance axis into parts of at most `max_size`."""
    parts, stack = [], [np.arange(len(points))]
    while stack:
        part = stack.pop()
        if len(part) <= max_size:
            parts.append(part)
        else:
            split_axis = points[part].var(axis=0).argmax()
            sorted_indices = part[np.argsort(points[part, split_axis], kind="stable")]
            stack += np.split(
                sorted_indices, [-(-len(part) // max_size) // 2 * max_size]
            )
    return parts


def route(batches: Batches, nearest: int, whole_radius: bool) -> Batches:
    """Route each target at a node to the children that may contain one of its neighbours.

    Selects the `nearest` closest children or, with `whole_radius`, every child whose bounding box
    is within the target's search radius. Children beyond the radius, or containing only donors
    from the target's own group, are always pruned.
    """
    for visit, targets, radii, children in _iter_visits(batches):
        points, (low, high) = apply_dct(targets.field("vector")), _get_bounding_boxes(
            children
        )
        target_groups, child_groups = _encode_groups(targets, children)
        routing_mask = np.zeros((len(children), len(points)), bool)
        for chunk in _iter_chunk_slices(len(points)):
            box_dist, centre_dist = _compute_box_distances(points[chunk], low, high)
            eligible = (target_groups[chunk, None] != child_groups) & (
                box_dist <= radii[chunk, None]
            )
            ranks = (
                np.where(eligible, box_dist + centre_dist, np.inf)
                .argsort(axis=1)
                .argsort(axis=1)
            )
            routing_mask[:, chunk] = (eligible & (whole_radius | (ranks < nearest))).T
        for child_id, mask in zip(children.field("node").to_pylist(), routing_mask):
            if mask.any():
                yield _build_visit_row(
                    visit, child_id, targets.filter(mask), radii[mask]
                )


def sound_cells(batches: Batches, k: int) -> Batches:
    """Emit each target once for each of its k nearest donors in a leaf, with the distance."""
    for visit, targets, _, donors in _iter_visits(batches):
        target_idx, _, distances = find_k_nearest(targets, donors, k)
        yield _build_visit_row(visit, ROOT, targets.take(target_idx), distances)


def make_radius_estimator(k: int) -> Callable[[pa.Table], pa.Table]:
    """Return a function that reassembles a batch and sets each target's search radius.

    The radius is the target's k-th smallest distance, or infinity if it has fewer than k.
    """

    def estimate_radii(candidates):
        targets = pc.list_flatten(candidates["visitors"]).combine_chunks()
        distances = pc.list_flatten(candidates["radii"]).to_numpy()
        target_codes = pc.dictionary_encode(targets.field("id")).indices.to_numpy()
        order = np.lexsort((distances, target_codes))
        counts = np.bincount(target_codes)
        kth_idx = order[np.cumsum(counts) - counts + np.minimum(counts, k) - 1]
        radii = np.where(counts >= k, distances[kth_idx] + _TIE_MARGIN, np.inf)
        first_row = candidates.slice(0, 1).combine_chunks().to_batches()[0]
        return pa.table(_build_visit_row(first_row, ROOT, targets.take(kth_idx), radii))

    return estimate_radii


def search_cells(batches: Batches, k: int) -> Batches:
    """Yield (search, id, neighbour, distance) for each leaf's k nearest donors within the radius."""
    for visit, targets, radii, donors in _iter_visits(batches):
        target_idx, neighbours, distances = find_k_nearest(targets, donors, k)
        candidates = {
            "search": pa.repeat(visit["search"][0], len(target_idx)),
            "id": targets.field("id").take(target_idx),
            "neighbour": neighbours,
            "distance": distances,
        }
        yield pa.record_batch(candidates).filter(distances <= radii[target_idx])


def compare_circles(batches: Batches) -> Batches:
    """Compare the members of each neighbourhood pairwise.

    Yields (search, id, neighbour, distance, is_barred) rows that would improve a member's
    neighbour lists.
    """
    for batch in batches:
        members = batch["members"].flatten()
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        starts = np.cumsum(sizes) - sizes
        lengths = pc.list_value_length(members.field("vector")).to_numpy()[starts]
        for size, length in set(zip(sizes, lengths)):
            same_shape_idx = np.flatnonzero((sizes == size) & (lengths == length))
            for row_idx in (
                same_shape_idx[chunk]
                for chunk in _iter_chunk_slices(len(same_shape_idx))
            ):
                chunk_members = members.take(
                    (starts[row_idx, None] + np.arange(size)).ravel()
                )
                member_idx, donor_idx, distances, is_barred = _find_closer_candidates(
                    chunk_members, size
                )
                yield pa.record_batch(
                    {
                        "search": batch["search"].take(row_idx[member_idx // size]),
                        "id": chunk_members.field("id").take(member_idx),
                        "neighbour": chunk_members.field("id").take(donor_idx),
                        "distance": distances,
                        "is_barred": is_barred,
                    }
                )


def _find_closer_candidates(
    members: pa.StructArray, size: int
) -> tuple[np.ndarray, ...]:
    """Pair each member with the donors inside its radius, where at least one of the two is new.

    Pairs are formed within neighbourhoods, which must all have `size` members.
    """

    def as_column(name: str) -> np.ndarray:
        return members.field(name).to_numpy(zero_copy_only=False).reshape(-1, size, 1)

    def as_row(name: str) -> np.ndarray:
        return as_column(name).transpose(0, 2, 1)

    vectors = to_matrix(members.field("vector"))
    points = vectors.reshape(-1, size, vectors.shape[1])
    points = points - points[:, :1]
    sq_norms = np.einsum("cmv,cmv->cm", points, points)
    approx_sq_dist = (
        sq_norms[:, :, None]
        + sq_norms[:, None, :]
        - 2 * points @ points.transpose(0, 2, 1)
    )

    member_groups, donor_groups = _encode_groups(members, members)
    is_barred = member_groups.reshape(-1, size, 1) == donor_groups.reshape(-1, 1, size)
    radii = np.where(is_barred, as_column("barred_radius"), as_column("radius"))
    # A neighbour list that is not yet full has a NaN radius, which passes the negated comparison.
    mask = (
        ~(approx_sq_dist >= radii**2)
        & as_row("is_donor")
        & (as_column("is_new") | as_row("is_new"))
    )
    neighbourhood_idx, member_idx, donor_idx = np.nonzero(mask)
    member_idx = neighbourhood_idx * size + member_idx
    donor_idx = neighbourhood_idx * size + donor_idx
    return (
        member_idx,
        donor_idx,
        np.linalg.norm(vectors[member_idx] - vectors[donor_idx], axis=1),
        is_barred[mask],
    )


def find_k_nearest(
    targets: pa.StructArray, donors: pa.StructArray, k: int
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Find each target's k nearest donors outside its group.

    Returns the target indices, donor ids and distances.
    """
    donors = donors.sort(by="id")
    target_groups, donor_groups = _encode_groups(targets, donors)
    target_vectors, donor_vectors = (
        to_matrix(side.field("vector")) for side in (targets, donors)
    )
    target_idx, donor_idx, distances = map(
        np.concatenate,
        zip(
            *_iter_k_nearest(
                target_vectors, target_groups, donor_vectors, donor_groups, k
            )
        ),
    )
    return target_idx, donors.field("id").take(donor_idx), distances


def _iter_k_nearest(
    target_vectors: np.ndarray,
    target_groups: np.ndarray,
    donor_vectors: np.ndarray,
    donor_groups: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Select candidates with a matrix product, which loses precision, then rerank them exactly."""
    centroid = donor_vectors.mean(axis=0)
    left = target_vectors - centroid
    right = donor_vectors - centroid
    sq_norms = np.einsum("ij,ij->i", right, right)
    tolerance = 1e-8 * (1 + np.einsum("ij,ij->i", left, left) + sq_norms.max())
    kth = min(k, len(donor_vectors)) - 1
    for chunk in _iter_chunk_slices(len(target_vectors)):
        scores = (-2 * left[chunk]) @ right.T
        scores += sq_norms
        np.putmask(scores, target_groups[chunk, None] == donor_groups, np.inf)
        threshold = np.partition(scores, kth, axis=1)[:, kth] + tolerance[chunk]
        target_idx, donor_idx = np.divmod(
            np.flatnonzero(scores < threshold[:, None]), len(donor_vectors)
        )

        distances = np.linalg.norm(
            target_vectors[chunk][target_idx] - donor_vectors[donor_idx], axis=1
        )
        order = np.lexsort((donor_idx, distances.round(TIE_DECIMALS), target_idx))
        top_k = order[
            np.arange(len(target_idx)) - np.searchsorted(target_idx, target_idx) < k
        ]
        yield chunk.start + target_idx[top_k], donor_idx[top_k], distances[top_k]


def _compute_box_distances(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances from each point to each bounding box and to its centre.

    The distance to a box is a lower bound on the distance to any of its members.
    """
    box_sq_dist, centre_sq_dist = np.zeros((2, len(points), len(low)))
    for values, centres, half_widths in zip(
        points.T, ((low + high) / 2).T, ((high - low) / 2).T
    ):
        offsets = np.abs(values[:, None] - centres)
        centre_sq_dist += offsets**2
        box_sq_dist += np.maximum(offsets - half_widths, 0) ** 2
    return np.sqrt(box_sq_dist), np.sqrt(centre_sq_dist)


def _get_bounding_boxes(members: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper corners of each member. A point is its own bounding box."""
    if "vector" in members.type.names:
        points = apply_dct(members.field("vector"))
        return points, points
    return to_matrix(members.field("low")), to_matrix(members.field("high"))


def _encode_groups(
    left: pa.StructArray, right: pa.StructArray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode groups as integers that match across both sides only for the same non-null group."""
    groups = pc.unique(right.field("group")).drop_null()
    return (
        pc.index_in(left.field("group"), groups).fill_null(-1).to_numpy(),
        pc.index_in(right.field("group"), groups).fill_null(-2).to_numpy(),
    )


def _iter_visits(batches: Batches) -> Iterator[tuple]:
    """Yield each row with its targets, their search radii and the members of the visited node."""
    for batch in batches:
        for visit in (batch.slice(i, 1) for i in range(len(batch))):
            radii = visit["radii"].flatten().to_numpy()
            yield visit, visit["visitors"].flatten(), radii, visit["members"].flatten()


def _build_visit_row(
    source: pa.RecordBatch, node_id: int, targets: pa.StructArray, radii: np.ndarray
) -> pa.RecordBatch:
    offsets = [0, len(targets)]
    columns = {
        "node": [node_id],
        "visitors": _lists(targets, offsets),
        "radii": _lists(radii, offsets),
    }
    return pa.record_batch(
        {"search": source["search"], "batch": source["batch"], **columns}
    )


def _lists(
    values: pa.Array | np.ndarray, offsets: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _iter_chunk_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_PER_CHUNK)
        for start in range(0, n_rows, _ROWS_PER_CHUNK)
    )
