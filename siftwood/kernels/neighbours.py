"""Nearest-neighbour search for rows with missing values, within one block of imputation donors.

With p columns, the squared distance between two rows is p/s times the sum of squared differences over
the s columns present in both. NaN marks a missing value.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from siftwood.kernels.arrays import positions_by_value

# Squared distances are compared to six decimal places.
_PER_UNIT = 1e6
_LEAF_ROWS = 512
_ROUTED_PAIRS = 1 << 22
_COMPARED_ROWS = 1024


class KDTree(NamedTuple):
    """A k-d tree as parallel arrays. A leaf has column -1; otherwise the children are ``left`` and ``left + 1``.

    An infinite threshold separates rows where the column is present (left) from those where it is missing.
    A donor that is missing the column of a finite-threshold split stays at that node. ``low`` and ``high``
    are the node's bounds on its split column.
    """

    column: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_kd_tree(
    points: np.ndarray, leaf_size: int, column_weights: np.ndarray
) -> KDTree:
    """Build a k-d tree by splitting on the column with the largest weighted spread, down to ``leaf_size`` rows."""
    nodes, queue = [], [(np.arange(len(points)), {})]
    for point_idx, bounds in queue:
        split = (
            _choose_split(points, point_idx, leaf_size, column_weights)
            if len(point_idx) > leaf_size
            else None
        )
        if split is None:
            nodes.append((-1, 0.0, 0, 0.0, 0.0))
            continue
        column, threshold = split
        low, high = bounds.get(column, (-np.inf, np.inf))
        nodes.append((column, threshold, len(queue), low, high))
        goes_left = points[point_idx, column] <= threshold
        queue.append(
            (point_idx[goes_left], {**bounds, column: (low, min(threshold, high))})
        )
        queue.append((point_idx[~goes_left], {**bounds, column: (threshold, high)}))
    return KDTree(*map(np.array, zip(*nodes)))


def locate_nodes(tree: KDTree, rows: np.ndarray, to_leaf: bool) -> np.ndarray:
    """Return each row's node. With ``to_leaf``, a row missing the split column goes left, so all reach a leaf."""
    node = np.zeros(len(rows), np.int64)
    active_idx = np.arange(len(rows))
    while len(active_idx := active_idx[tree.column[node[active_idx]] >= 0]):
        current_node = node[active_idx]
        value = rows[active_idx, tree.column[current_node]]
        threshold = tree.threshold[current_node]
        if to_leaf:
            node[active_idx] = tree.left[current_node] + (value > threshold)
        else:
            can_descend = ~np.isnan(value) | np.isinf(threshold)
            active_idx = active_idx[can_descend]
            node[active_idx] = (tree.left[current_node] + ~(value <= threshold))[
                can_descend
            ]
    return node


def find_nodes_in_radius(
    tree: KDTree,
    rows: np.ndarray,
    radius: np.ndarray,
    has_donors: np.ndarray,
    probes: int | None,
    rest: bool = False,
):
    """Yield batches of (row, node) for non-empty nodes that may hold a donor within the row's squared ``radius``.

    With ``probes``, a row searches only its own branch and that many of the nearest other branches. A row
    whose radius is still infinite has too few donors, so it searches every branch. ``rest`` excludes the
    nodes that a search with radius 0 would return.
    """
    # A donor shares at most the row's non-missing columns, which gives a lower bound on the factor p/s.
    present_fraction = (~np.isnan(rows)).mean(axis=1)
    max_dist = (radius * (1 + 1e-9) + 1 / _PER_UNIT) * present_fraction
    tolerance = 1 / _PER_UNIT * present_fraction
    batch_size = max(_ROUTED_PAIRS // len(tree.column), 1)
    for start in range(0, len(rows), batch_size):
        row = np.arange(start, min(start + batch_size, len(rows)))
        node = np.zeros(len(row), np.int64)
        node_dist = np.zeros(len(row))
        matches = []
        while len(row):
            is_match = (
                has_donors[node] & (node_dist > tolerance[row])
                if rest
                else has_donors[node]
            )
            matches.append(np.stack([row, node])[:, is_match])
            is_internal = tree.column[node] >= 0
            row = row[is_internal]
            node = node[is_internal]
            node_dist = node_dist[is_internal]
            value = rows[row, tree.column[node]]
            threshold = tree.threshold[node]
            axis_offset = value - np.clip(value, tree.low[node], tree.high[node])
            extra_dist = np.nan_to_num(
                (value - threshold) ** 2 - axis_offset**2, nan=0.0, posinf=0.0
            )
            goes_right = value > threshold
            far_in_range = node_dist + extra_dist <= max_dist[row]
            node = np.concatenate(
                [
                    tree.left[node] + goes_right,
                    (tree.left[node] + ~goes_right)[far_in_range],
                ]
            )
            row = np.concatenate([row, row[far_in_range]])
            node_dist = np.concatenate(
                [node_dist, (node_dist + extra_dist)[far_in_range]]
            )
            if probes is not None:
                order = np.lexsort((node_dist, row))
                rank = np.arange(len(row)) - np.searchsorted(row[order], row[order])
                probed_idx = order[(rank <= probes) | np.isinf(radius[row[order]])]
                row = row[probed_idx]
                node = node[probed_idx]
                node_dist = node_dist[probed_idx]
        yield np.concatenate(matches, axis=1)


def find_nearest_donors(
    rows: np.ndarray,
    wanted: np.ndarray,
    radius: np.ndarray,
    donors: np.ndarray,
    count: int,
    slack: float,
    probes: int | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, donor, squared distance) for each row's nearest donors with a value in its ``wanted`` column.

    Donors beyond the row's squared ``radius`` are not needed, and ties go to the lower donor index.
    A node is pruned unless it could improve on the k-th nearest distance by more than the factor ``slack``.
    """
    tree = build_kd_tree(donors, _LEAF_ROWS, (~np.isnan(rows)).mean(axis=0))
    donors_by_node = dict(positions_by_value(locate_nodes(tree, donors, to_leaf=False)))
    has_donors = np.isin(np.arange(len(tree.column)), list(donors_by_node))
    distance = np.full((len(rows), count), np.inf)
    neighbours = np.full((len(rows), count), -1)
    node_has_column = np.zeros((len(tree.column), donors.shape[1]), bool)
    for node, donor_idx in donors_by_node.items():
        node_has_column[node] = ~np.isnan(donors[donor_idx]).all(axis=0)

    def search_nodes(query_idx: np.ndarray, nodes: np.ndarray) -> None:
        has_wanted_column = node_has_column[nodes, wanted[query_idx]]
        query_idx = query_idx[has_wanted_column]
        nodes = nodes[has_wanted_column]
        for node, positions in positions_by_value(nodes):
            for query_start in range(0, len(positions), _COMPARED_ROWS):
                query_batch = query_idx[
                    positions[query_start : query_start + _COMPARED_ROWS]
                ]
                for donor_start in range(0, len(donors_by_node[node]), 2 * _LEAF_ROWS):
                    donor_batch = donors_by_node[node][
                        donor_start : donor_start + 2 * _LEAF_ROWS
                    ]
                    limit = np.minimum(radius[query_batch], distance[query_batch, -1])
                    row, donor = _shortlist(
                        rows[query_batch],
                        wanted[query_batch],
                        limit,
                        donors[donor_batch],
                        count,
                    )
                    if len(row):
                        row, donor = query_batch[row], donor_batch[donor]
                        _merge_top_k(
                            distance,
                            neighbours,
                            row,
                            donor,
                            _distances(rows[row], donors[donor]),
                        )

    def search_within_radius(search_radius: np.ndarray, rest: bool) -> None:
        for row, node in find_nodes_in_radius(
            tree, rows, search_radius, has_donors, probes, rest
        ):
            is_other_node = node != query_leaf[row]
            search_nodes(row[is_other_node], node[is_other_node])

    query_leaf = locate_nodes(tree, rows, to_leaf=True)
    is_exact = slack == 1 and probes is None
    search_nodes(np.arange(len(rows)), query_leaf)
    if is_exact:
        # Across splits on a column missing from the row or donor, donors can be as close as those in the
        # row's own leaf. Searching them first shrinks the radius.
        search_within_radius(np.zeros(len(rows)), rest=False)
    search_within_radius(np.minimum(radius, distance[:, -1]) / slack**2, rest=is_exact)
    row, rank = np.nonzero(neighbours >= 0)
    return row, neighbours[row, rank], distance[row, rank]


def _choose_split(
    points: np.ndarray,
    point_idx: np.ndarray,
    leaf_size: int,
    column_weights: np.ndarray,
):
    sample = points[point_idx[:: len(point_idx) // 128 + 1]]
    spread = np.nansum(np.abs(np.diff(sample, axis=0)), axis=0) * column_weights
    for column in np.argsort(-spread, kind="stable")[
        : np.count_nonzero(spread)
    ].tolist():
        values = points[point_idx, column]
        if np.isnan(values).any():
            return column, np.inf
        median = np.median(values)
        for threshold in (median, np.nextafter(median, -np.inf)):
            if (
                leaf_size / 8
                <= np.count_nonzero(values <= threshold)
                <= len(values) - leaf_size / 8
            ):
                return column, float(threshold)
    return None


def _shortlist(
    rows: np.ndarray,
    wanted: np.ndarray,
    limit: np.ndarray,
    donors: np.ndarray,
    count: int,
):
    """Return the (row, donor) pairs that may be within ``limit``, using matrix products with a rounding tolerance."""
    origin = np.nan_to_num(np.fmin.reduce(donors, axis=0))
    row_present = ~np.isnan(rows)
    donor_present = ~np.isnan(donors)
    a = np.where(row_present, rows - origin, 0.0)
    b = np.where(donor_present, donors - origin, 0.0)
    sum_squares = (
        np.hstack([a * a, -2 * a, row_present]) @ np.hstack([donor_present, b, b * b]).T
    )
    tolerance = (
        1e-12 * ((a * a).sum(axis=1) + (b * b).sum(axis=1).max()) + 1 / _PER_UNIT
    )
    # Filter early: most rows have no donor within their limit, even assuming it shares all their columns.
    limit = limit / rows.shape[1]
    candidate_idx = np.flatnonzero(
        ~(
            sum_squares.min(axis=1) / np.maximum(row_present.sum(axis=1), 1)
            > limit + tolerance
        )
    )
    sum_squares = sum_squares[candidate_idx]
    limit = limit[candidate_idx]
    tolerance = tolerance[candidate_idx]

    n_shared = row_present[candidate_idx].astype(np.float32) @ donor_present.T.astype(
        np.float32
    )
    is_eligible = (n_shared > 0) & donor_present.T[wanted[candidate_idx]]
    mean_square = np.divide(
        sum_squares, n_shared, out=np.full_like(sum_squares, np.inf), where=is_eligible
    )
    exceeds_count = np.count_nonzero(mean_square <= limit[:, None], axis=1) > count
    if exceeds_count.any():
        limit[exceeds_count] = np.partition(
            mean_square[exceeds_count], count - 1, axis=1
        )[:, count - 1]
    row, donor = np.divmod(
        np.flatnonzero(is_eligible & (mean_square <= (limit + tolerance)[:, None])),
        len(donors),
    )
    return candidate_idx[row], donor


def _distances(rows: np.ndarray, donors: np.ndarray) -> np.ndarray:
    squared_diffs = (rows - donors) ** 2
    squared_dist = (
        rows.shape[1]
        / (~np.isnan(squared_diffs)).sum(axis=1)
        * np.nansum(squared_diffs, axis=1)
    )
    return np.floor(squared_dist * _PER_UNIT + 0.5) / _PER_UNIT


def _merge_top_k(
    distance: np.ndarray,
    neighbours: np.ndarray,
    row: np.ndarray,
    donor: np.ndarray,
    candidate_dist: np.ndarray,
) -> None:
    """Merge new (row, donor, distance) candidates into each row's sorted top-k neighbours, in place."""
    updated_rows = np.unique(row)
    count = distance.shape[1]
    row = np.concatenate([row, np.repeat(updated_rows, count)])
    donor = np.concatenate([donor, neighbours[updated_rows].ravel()])
    candidate_dist = np.concatenate([candidate_dist, distance[updated_rows].ravel()])
    order = np.lexsort((donor, candidate_dist, row))
    top_k = order[np.searchsorted(row[order], updated_rows)[:, None] + np.arange(count)]
    distance[updated_rows], neighbours[updated_rows] = (
        candidate_dist[top_k],
        donor[top_k],
    )
