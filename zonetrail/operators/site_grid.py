"""An adaptive spatial grid that lists the candidate nearest sites for each cell.

Cells are coarse where sites are sparse and recursively subdivided where they are dense.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell near a site is subdivided while it has more candidates than this.
SHORTLIST_SIZE = 6

# Cells start at 10 degrees. Each subdivision splits a cell 4 by 4, down to about 270 metres.
_COARSEST_DEGREES = 10
_SUBDIVISION_FACTOR = 4
_FINEST_LEVEL = 6
_ROWS = 180 // _COARSEST_DEGREES
_COLUMNS = 360 // _COARSEST_DEGREES

# A cell id encodes the level, row and column as digits in this base.
_CELL_ID_BASE = 10**6

# Candidates are pruned against this many of the sites nearest to the cell centre.
_NUM_PRUNING_SITES = 6


class SiteGrid:
    """Grid of the sites that may be among the ``rank`` nearest to a point in each cell.

    ``sites`` must be ``(id, lat, lng)`` tuples sorted by id. ``table`` has one row per ``_cell``,
    with its candidate ``_sites`` in id order, including their unit vectors (``x``, ``y``, ``z``).
    ``entries`` is the total number of candidates across all cells.
    """

    def __init__(self, sites: list[tuple[int, float, float]], rank: int):
        ids, lats, lngs = map(np.array, zip(*sites))
        self._vectors = _unit_vectors(lats, lngs)
        self._rank = rank
        self._shortlists: dict[int, np.ndarray] = {}
        self._cut_cells: dict[int, list[int]] = defaultdict(list)
        self._add_cells(0, np.mgrid[:_ROWS, :_COLUMNS], np.arange(len(ids)))

        field_names = ["id", "lat", "lng", "x", "y", "z"]
        site_structs = pa.StructArray.from_arrays(
            [ids, lats, lngs, *self._vectors.T], field_names
        )
        site_indices = np.concatenate(list(self._shortlists.values()))
        offsets = np.cumsum([0, *map(len, self._shortlists.values())], dtype=np.int32)
        shortlists = pa.ListArray.from_arrays(offsets, site_structs.take(site_indices))
        self.table = pa.table({"_cell": list(self._shortlists), "_sites": shortlists})
        self.entries = len(site_indices)

    def cell_of_point(self) -> Column:
        """Return the id of the cell containing ``lat``, ``lon``, which must be valid."""
        cell_sql = _cell_id_sql(len(self._cut_cells))
        for level in sorted(self._cut_cells, reverse=True):
            split_ids = ", ".join(map(str, self._cut_cells[level]))
            cell_sql = f"if({_cell_id_sql(level)} IN ({split_ids}), {cell_sql}, {_cell_id_sql(level)})"
        return F.expr(cell_sql)

    def _add_cells(
        self, level: int, cell_indices: np.ndarray, candidates: np.ndarray
    ) -> None:
        rows, columns = cell_indices.reshape(2, -1)
        cell_deg = _COARSEST_DEGREES / _SUBDIVISION_FACTOR**level
        centres = _unit_vectors(
            (rows + 0.5) * cell_deg - 90, (columns + 0.5) * cell_deg - 180
        )
        cell_radius = math.radians(cell_deg) / math.sqrt(2)
        site_vectors = self._vectors[candidates]
        cosine_sim = _dot_products(centres, site_vectors)
        candidate_masks = (
            _count_dominating_sites(cosine_sim, site_vectors, cell_radius) < self._rank
        )
        is_near_site = cosine_sim.max(axis=1) > math.cos(2 * cell_radius)
        split_mask = (
            is_near_site
            & (candidate_masks.sum(axis=1) > SHORTLIST_SIZE)
            & (level < _FINEST_LEVEL)
        )

        for row, column, candidate_mask, should_split in zip(
            rows.tolist(), columns.tolist(), candidate_masks, split_mask
        ):
            cell_id = (level * _CELL_ID_BASE + row) * _CELL_ID_BASE + column
            if should_split:
                self._cut_cells[level].append(cell_id)
                children = np.mgrid[
                    row * _SUBDIVISION_FACTOR : (row + 1) * _SUBDIVISION_FACTOR,
                    column * _SUBDIVISION_FACTOR : (column + 1) * _SUBDIVISION_FACTOR,
                ]
                self._add_cells(level + 1, children, candidates[candidate_mask])
            else:
                self._shortlists[cell_id] = candidates[candidate_mask]


def _cell_id_sql(level: int) -> str:
    """Return SQL for a point's cell id at ``level``. Scaling by 4 is exact, so cells nest."""
    scale = _SUBDIVISION_FACTOR**level
    row = (
        f"least(floor((lat + 90) / {_COARSEST_DEGREES} * {scale}), {_ROWS * scale - 1})"
    )
    column = f"least(floor((lon + 180) / {_COARSEST_DEGREES} * {scale}), {_COLUMNS * scale - 1})"
    return f"({level * _CELL_ID_BASE} + {row}) * {_CELL_ID_BASE} + {column}"


def _count_dominating_sites(
    cosine_sim: np.ndarray, site_vectors: np.ndarray, cell_radius: float
) -> np.ndarray:
    """For each cell and site, count the pruning sites that are closer everywhere in the cell.

    The closer of two sites dominates if their bisecting plane does not intersect the cell.
    """
    counts = np.zeros(cosine_sim.shape, dtype=np.int8)
    for pruning_indices in np.argsort(-cosine_sim, axis=1)[:, :_NUM_PRUNING_SITES].T:
        margin = (
            np.take_along_axis(cosine_sim, pruning_indices[:, None], axis=1)
            - cosine_sim
        )
        chord_lengths = np.sqrt(
            np.maximum(
                2 - 2 * _dot_products(site_vectors[pruning_indices], site_vectors), 0
            )
        )
        # The epsilon absorbs floating-point error between nearly coincident sites.
        counts += margin > cell_radius * (chord_lengths + 1e-7)
    return counts


def _dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ik,jk->ij", left, right)


def _unit_vectors(lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    phi, lam = np.radians(lats), np.radians(lons)
    return np.column_stack(
        [np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)]
    )
