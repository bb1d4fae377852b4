"""Spatial distribution of messages: heatmaps, hotspots and city list coverage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonetrail.operators.components import connected_components
from zonetrail.operators.skew import salted_join
from zonetrail.operators.zoning import ZoneMap
from zonetrail.plans.inputs import Inputs
from zonetrail.sources.scratch import materialise, materialise_and_aggregate

ZOOM_LEVELS = (1, 10, 100)
HOTSPOT_CELLS_PER_DEGREE = 100
HOTSPOT_DENSITY = 2
REMOTE_KM = 30.0
BORDER_KM = 1.0

_CELLS_PER_ROW = 360 * HOTSPOT_CELLS_PER_DEGREE


def activity_heatmap(messages: DataFrame) -> DataFrame:
    """Compute message and sender counts and the most frequent zone per grid cell and zoom level."""
    scale = F.col("cells_per_degree")
    return (
        messages.withColumn("cells_per_degree", F.explode(F.lit(list(ZOOM_LEVELS))))
        .groupBy(
            scale,
            _cell("lat", scale).alias("cell_y"),
            _cell("lon", scale).alias("cell_x"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("user_id").alias("senders"),
            F.mode("zone_id", deterministic=True).alias("main_zone_id"),
        )
    )


def activity_hotspots(messages: DataFrame) -> DataFrame:
    """Cluster adjacent grid cells with at least twice the mean sender count into hotspots.

    A hotspot is identified by its southernmost cell, with ties going to the westernmost.
    """
    cell_id = _encode_cell_id(
        *(_cell(axis, F.lit(HOTSPOT_CELLS_PER_DEGREE)) for axis in ("lat", "lon"))
    )
    cell_users = messages.filter(F.isnotnull("user_id")).select(
        cell_id.alias("id"), "user_id"
    )
    cell_users, sender_total = materialise_and_aggregate(
        cell_users.distinct(), F.count("*")
    )
    cells = cell_users.groupBy("id").agg(F.count("*").alias("senders"))
    cell_total = cells.agg(F.count("*")).scalar()
    is_dense = F.col("senders") * cell_total >= HOTSPOT_DENSITY * sender_total
    dense_cells = materialise(cells.filter(is_dense))

    y, x = _decode_cell_id("id")
    # Include a self-loop so that an isolated dense cell also forms a hotspot.
    neighbours = F.array(
        *(_encode_cell_id(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1))
    )
    edges = dense_cells.select(
        F.col("id").alias("src"), F.explode(neighbours).alias("dst")
    )
    edges = edges.join(dense_cells.select(F.col("id").alias("dst")), "dst", "left_semi")
    hotspots = connected_components(materialise(edges))
    sender_counts = (
        salted_join(cell_users, hotspots, ["id"])
        .groupBy("component")
        .agg(F.count_distinct("user_id").alias("hotspot_senders"))
    )
    hotspot_y, hotspot_x = _decode_cell_id("component")
    return salted_join(
        dense_cells.join(hotspots, "id"), sender_counts, ["component"]
    ).select(
        y.alias("cell_y"),
        x.alias("cell_x"),
        "senders",
        hotspot_y.alias("hotspot_y"),
        hotspot_x.alias("hotspot_x"),
        F.col("size").alias("hotspot_cells"),
        "hotspot_senders",
    )


def city_coverage(messages: DataFrame, zones: ZoneMap) -> DataFrame:
    """Compute distance statistics and total, remote and near-border message counts per city."""
    distance = F.col("distance_km")
    zone_stats = (
        zones.with_runner_up(messages.select("zone_id", "distance_km", "lat", "lon"))
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("messages"),
            F.avg(distance).alias("mean_km"),
            F.max(distance).alias("max_km"),
            F.count_if(distance > REMOTE_KM).alias("remote_messages"),
            F.count_if(F.col("runner_up_km") - distance < BORDER_KM).alias(
                "border_messages"
            ),
        )
    )
    return (
        zones.cities.select(F.col("id").alias("zone_id"), "city")
        .join(zone_stats, "zone_id", "left")
        .fillna(0, ["messages", "remote_messages", "border_messages"])
    )


def _cell(coordinate_col: str, cells_per_degree: Column) -> Column:
    return F.floor(F.col(coordinate_col) * cells_per_degree).cast("int")


def _encode_cell_id(y: Column, x: Column) -> Column:
    """Encode a hotspot grid cell as a row-major ID. Columns wrap at the antimeridian."""
    return y.cast("long") * _CELLS_PER_ROW + F.pmod(
        x + _CELLS_PER_ROW // 2, _CELLS_PER_ROW
    )


def _decode_cell_id(cell_id: str) -> tuple[Column, Column]:
    row = F.floor(F.col(cell_id) / _CELLS_PER_ROW)
    column = F.pmod(cell_id, _CELLS_PER_ROW)
    return row.cast("int"), (column - _CELLS_PER_ROW // 2).cast("int")


def query_activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message and sender counts per grid cell at three zoom levels."""
    return activity_heatmap(Inputs(spark, data_dir).messages)


def query_activity_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjacent dense grid cells clustered into hotspots of arbitrary shape."""
    return activity_hotspots(Inputs(spark, data_dir).messages)


def query_city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics on how well the city list covers message locations."""
    inputs = Inputs(spark, data_dir)
    return city_coverage(inputs.messages, inputs.zones)
