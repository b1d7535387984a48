"""Location reports: depot activity, braking hotspots and stop sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    least,
    struct,
    to_date,
    try_divide,
    when,
)

from axlehouse.functions.clock import event_date
from axlehouse.functions.geo import grid_cell, has_fix
from axlehouse.operators.components import connected_components
from axlehouse.operators.joins import as_of_join, lookup_join
from axlehouse.plans.driving import filter_valid_readings
from axlehouse.plans.vehicles import build_attribute_history
from axlehouse.sources.datasets import read_table, read_tables
from axlehouse.storage import checkpoint_dataframe

# Adjacency is symmetric, so four of a cell's eight neighbour offsets are enough to find every edge.
NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def compute_depot_activity(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute daily totals by each vehicle's depot and status as of the reading's event time.

    Assignments change only when the vehicle master is loaded. A vehicle's readings before a day's
    first load share one assignment, as do those after its last load, so both groups are
    pre-aggregated before the as-of join.
    """
    # One row per date, so this is small enough to broadcast.
    daily_load_bounds = vehicles.groupBy(to_date("load_ts").alias("event_date")).agg(
        F.min("load_ts").alias("first_load"), F.max("load_ts").alias("last_load")
    )
    as_of_ts = when(
        col("event_ts") >= col("first_load"), least("event_ts", "last_load")
    ).otherwise(col("event_date").cast("timestamp_ntz"))
    partial_aggregates = (
        filter_valid_readings(telemetry)
        .withColumn("event_date", event_date())
        .join(broadcast(daily_load_bounds), "event_date", "left")
        .groupBy("vehicle_id", "event_date", as_of_ts.alias("moment"))
        .agg(
            count("*").alias("readings"),
            count_if("harsh_braking").alias("harsh_braking_events"),
            F.sum("speed_kmph").alias("speed_sum"),
            count("speed_kmph").alias("speed_count"),
        )
    )
    assignments = build_attribute_history(vehicles, ["depot", "status"])
    return (
        as_of_join(
            partial_aggregates, assignments, "vehicle_id", "moment", "valid_from"
        )
        .groupBy("depot", "status", "event_date")
        .agg(
            F.sum("readings").alias("readings"),
            count_distinct("vehicle_id").alias("vehicles"),
            F.sum("harsh_braking_events").alias("harsh_braking_events"),
            try_divide(F.sum("speed_sum"), F.sum("speed_count")).alias(
                "avg_speed_kmph"
            ),
        )
    )


def depot_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily depot activity, attributing readings to the vehicle's depot at event time."""
    return compute_depot_activity(
        *read_tables(spark, data_dir, "telemetry", "vehicles")
    )


def find_braking_hotspots(
    telemetry: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Return the grid cells with any harsh braking, with their event counts and braking rates."""
    braking_vehicle_id = when(col("harsh_braking"), col("vehicle_id"))
    return (
        telemetry.filter(has_fix())
        .groupBy(*grid_cell(cells_per_degree))
        .agg(
            count("*").alias("readings"),
            count_if("harsh_braking").alias("harsh_braking_events"),
            count_distinct(braking_vehicle_id).alias("braking_vehicles"),
        )
        .filter("harsh_braking_events > 0")
        .withColumn("braking_rate", col("harsh_braking_events") / col("readings"))
    )


def harsh_braking_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate harsh braking events into grid cells about one kilometre wide."""
    return find_braking_hotspots(read_table(spark, data_dir, "telemetry"))


def cluster_stop_sites(
    telemetry: DataFrame, cells_per_degree: int = 1000, min_readings: int = 3
) -> DataFrame:
    """Cluster adjacent grid cells with frequent stops into sites, keyed by their minimum cell."""
    stops = checkpoint_dataframe(
        telemetry.filter(has_fix() & (col("speed_kmph") == 0))
        .groupBy(struct(*grid_cell(cells_per_degree)).alias("cell"), "vehicle_id")
        .agg(
            count("*").alias("readings"),
            F.sum("gps_lat").alias("lat_sum"),
            F.sum("gps_lon").alias("lon_sum"),
        )
    )
    dense_cells = (
        stops.groupBy("cell")
        .agg(F.sum("readings").alias("readings"))
        .filter(col("readings") >= min_readings)
        .select("cell")
    )
    neighbours = [
        expr(
            f"struct(cell.cell_lat + {lat_offset} AS cell_lat, cell.cell_lon + {lon_offset} AS cell_lon)"
        )
        for lat_offset, lon_offset in NEIGHBOUR_OFFSETS
    ]
    edges = dense_cells.select(
        col("cell").alias("origin"), explode(array(*neighbours)).alias("cell")
    ).join(dense_cells, "cell", "left_semi")
    cell_to_site = (
        dense_cells.withColumn("site", col("cell"))
        .union(connected_components(edges))
        .groupBy("cell")
        .agg(F.min("site").alias("site"))
    )
    return (
        lookup_join(stops, cell_to_site, ["cell"])
        .groupBy("site.cell_lat", "site.cell_lon")
        .agg(
            count_distinct("cell").alias("cells"),
            F.sum("readings").alias("readings"),
            count_distinct("vehicle_id").alias("vehicles"),
            (F.sum("lat_sum") / F.sum("readings")).alias("center_lat"),
            (F.sum("lon_sum") / F.sum("readings")).alias("center_lon"),
        )
    )


def stop_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify yards and customer sites by clustering the positions of stationary vehicles."""
    return cluster_stop_sites(read_table(spark, data_dir, "telemetry"))
