"""Find the nearest site, such as a city, for each point.

A small site list is indexed as a broadcast spatial grid, where each cell lists the few candidate
sites that can be nearest to a point inside it. This avoids shuffling the points and needs only a
few comparisons per point. If the list or its grid is too large to broadcast, the search falls back
to distance joins with an expanding radius. Both strategies use the same ordering and return the
same result as a brute-force search.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonetrail.functions.geo import ANTIPODE_KM, haversine_km, unit_vector
from zonetrail.operators.proximity import distance_join
from zonetrail.operators.ranking import top_per_group
from zonetrail.operators.site_grid import SHORTLIST_SIZE, SiteGrid
from zonetrail.operators.skew import salted_join
from zonetrail.sources.scratch import materialise

MAX_BROADCAST_SITES = 20_000
# Limit on candidate entries across all cells. At 64 bytes per entry, a grid is at most 64 MB.
MAX_GRID_ENTRIES = 1_000_000

# Tie tolerance in Earth radii (64 nm): above floating-point error, below any real difference.
_TIE_MARGIN = 1e-14

_INITIAL_SEARCH_RADIUS_KM = 2.0
_RADIUS_GROWTH_FACTOR = 4


class SiteIndex:
    """Nearest-site index. ``sites`` must have a unique ``id`` and valid ``lat`` and ``lng``."""

    def __init__(self, sites: DataFrame):
        self._sites = sites.select("id", "lat", "lng")
        self._head = sorted(self._sites.take(MAX_BROADCAST_SITES + 1))
        if len({site.id for site in self._head}) < len(self._head):
            raise ValueError("an id occurs twice in the list of sites")
        self._grids: dict[int, SiteGrid] = {}
        self.fits_broadcast = len(self._head) <= MAX_BROADCAST_SITES

    def with_nearest(self, points: DataFrame, name: str, rank: int = 1) -> DataFrame:
        """Add a struct column with the ``distance_km`` and ``id`` of the ``rank``-th nearest site.

        ``points`` must have valid ``lat`` and ``lon``. Both fields are null if no such site exists.
        """
        if len(self._head) < rank:
            return points.withColumn(
                name, F.lit(None).cast("struct<distance_km:double,id:long>")
            )
        search = self._look_up if self._has_small_grid(rank) else self._search_outwards
        return search(points, rank).withColumnRenamed("_nearest", name)

    def _has_small_grid(self, rank: int) -> bool:
        if not self.fits_broadcast:
            return False
        if rank not in self._grids:
            self._grids[rank] = SiteGrid(self._head, rank)
        return self._grids[rank].entries <= MAX_GRID_ENTRIES

    def _look_up(self, points: DataFrame, rank: int) -> DataFrame:
        grid = self._grids[rank]
        target_key_sql = (
            "array_min(_orders)" if rank == 1 else f"array_sort(_orders)[{rank - 1}]"
        )
        distance = haversine_km("lat", "lon", "_site.lat", "_site.lng").alias(
            "distance_km"
        )
        return (
            points.withColumns(
                {"_cell": grid.cell_of_point(), **_unit_vector_columns()}
            )
            .join(
                F.broadcast(points.sparkSession.createDataFrame(grid.table)),
                "_cell",
                "left",
            )
            .withColumn(
                "_chords", _transform_shortlist("_sites", lambda site, _: _chord(site))
            )
            .withColumn("_least", F.array_min("_chords"))
            .withColumn("_orders", _transform_shortlist("_chords", _order))
            .withColumn(
                "_site",
                F.expr(f"_sites[int(array_position(_orders, {target_key_sql})) - 1]"),
            )
            .withColumn("_nearest", F.struct(distance, "_site.id"))
            .select(*points.columns, "_nearest")
        )

    def _search_outwards(self, points: DataFrame, rank: int) -> DataFrame:
        coord_cols = ["lat", "lon"]
        sites = materialise(self._sites.toDF("id", "other_lat", "other_lon"))
        pending = materialise(points.select(*coord_cols).distinct())
        resolved = None
        radius_km = _INITIAL_SEARCH_RADIUS_KM
        while True:
            candidates = distance_join(pending, sites, radius_km)
            # A site on the search boundary may tie with one just outside it.
            is_final = F.col("distance_km") < radius_km * (1 - 1e-9)
            matches = materialise(
                top_per_group(
                    _with_distance_order(candidates), coord_cols, ["_order", "id"], rank
                )
                .filter((F.col("rank") == rank) & is_final)
                .select(*coord_cols, F.struct("distance_km", "id").alias("_nearest"))
            )
            resolved = matches if resolved is None else resolved.unionByName(matches)
            pending = materialise(pending.join(matches, coord_cols, "left_anti"))
            if radius_km > ANTIPODE_KM or pending.isEmpty():
                located = salted_join(points, resolved, coord_cols, "left")
                return located.select(*points.columns, "_nearest")
            radius_km *= _RADIUS_GROWTH_FACTOR


def _unit_vector_columns() -> dict[str, Column]:
    return {f"_{axis}": value for axis, value in unit_vector("lat", "lon").items()}


def _chord(site: str) -> str:
    """Return SQL for the chord distance to a site, which sorts like great-circle distance."""
    return (
        "sqrt(" + " + ".join(f"pow({site}.{axis} - _{axis}, 2)" for axis in "xyz") + ")"
    )


def _order(chord: str, place: str) -> str:
    """Return SQL for a site's sort key. Sites tied for nearest sort first, in id order."""
    return f"if({chord} <= _least + {_TIE_MARGIN}, -1d / (1 + {place}), {chord})"


def _with_distance_order(candidates: DataFrame) -> DataFrame:
    point_window = Window.partitionBy("lat", "lon")
    site_vector = unit_vector("other_lat", "other_lon")
    site = F.struct(*(value.alias(axis) for axis, value in site_vector.items()))
    return (
        candidates.withColumns({"_site": site, **_unit_vector_columns()})
        .select(
            "lat", "lon", "id", "distance_km", F.expr(_chord("_site")).alias("_chord")
        )
        .withColumn("_least", F.min("_chord").over(point_window))
        .withColumn("_place", F.row_number().over(point_window.orderBy("id")))
        .withColumn("_order", F.expr(_order("_chord", "_place")))
    )


def _transform_shortlist(
    array_col: str, build_sql: Callable[[str, str], str]
) -> Column:
    """Transform an array using the SQL expression from ``build_sql(element, index)``.

    Spark evaluates lambdas without codegen, so the common case of a short array is unrolled.
    """
    unrolled_sql = ", ".join(
        build_sql(f"get({array_col}, {i})", str(i)) for i in range(SHORTLIST_SIZE)
    )
    transform_sql = (
        f"transform({array_col}, (element, place) -> {build_sql('element', 'place')})"
    )
    return F.expr(
        f"if(size({array_col}) <= {SHORTLIST_SIZE}, array({unrolled_sql}), {transform_sql})"
    )
