"""Vehicle master data: current state, upserts, history, change feed and entity resolution."""

from collections.abc import Sequence
from datetime import timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    translate,
    trim,
    when,
)
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from axlehouse.operators.components import connected_components
from axlehouse.operators.joins import lookup_join
from axlehouse.operators.versions import latest_per_key, diff_rows, upsert
from axlehouse.plans.loads import load_feed
from axlehouse.schemas import (
    LANDING_ORDER,
    LANDING_METADATA_SCHEMA,
    VEHICLE_SCHEMA,
    VEHICLE_ATTRIBUTES,
    schema_of,
)
from axlehouse.sources.datasets import read_table
from axlehouse.sources.landing import VEHICLE_FEED
from axlehouse.sources.versioned import SnapshotTable
from axlehouse.storage import checkpoint_dataframe, new_work_folder

IS_RETIRED = "(upper(trim(status)) <=> 'RETIRED')"

_MERGE_METADATA_SCHEMA = schema_of(merge_action=StringType(), merged_rows=LongType())


def get_current_attributes(vehicles: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest landed row for each non-null vehicle ID."""
    return latest_per_key(vehicles, ["vehicle_id"], LANDING_ORDER, columns)


def get_vehicle_make_models(vehicles: DataFrame) -> DataFrame:
    """Return each vehicle's current make and model as the struct ``kind``, a null-safe join key."""
    attributes = get_current_attributes(vehicles, "make", "model")
    return attributes.select("vehicle_id", struct("make", "model").alias("kind"))


def current_vehicles(vehicles: DataFrame) -> DataFrame:
    """Return the latest landed row for each vehicle, plus all rows with a null ID.

    Deduplication uses landing order because the source changes rows without updating
    ``last_updated``.
    """
    return latest_per_key(
        vehicles, ["vehicle_id"], LANDING_ORDER, VEHICLE_ATTRIBUTES, keep_null_keys=True
    )


class VehicleTable(SnapshotTable):
    """Snapshot table of current vehicles, unmasked, with source metadata and last merge action."""

    def __init__(self, spark: SparkSession, path: str):
        lineage_schema = schema_of(
            LANDING_METADATA_SCHEMA, arrived_at=TimestampNTZType()
        )
        super().__init__(
            spark,
            path,
            schema_of(VEHICLE_SCHEMA, lineage_schema, _MERGE_METADATA_SCHEMA),
        )

    def merge(self, updates: DataFrame, label: str | None = None) -> None:
        """Upsert landed rows. Readers see the previous snapshot until the new one is complete.

        Staged rows are ordered by file arrival time rather than load time. Rows with no arrival
        time predate the stage and are treated as older than any staged row.
        """
        if "arrived_at" not in updates.columns:
            updates = updates.withColumn("arrived_at", lit(None).cast("timestamp_ntz"))
        fallback_load_ts = when(col("arrived_at").isNull(), col("load_ts"))
        order_by = ["arrived_at", fallback_load_ts, "source_file", "line_no"]
        self.write(
            upsert(
                self.read().drop(*_MERGE_METADATA_SCHEMA.names),
                updates,
                "vehicle_id",
                order_by,
            ),
            label,
        )

    def _write_files(self, df: DataFrame, folder: str) -> None:
        super()._write_files(df, folder)
        merged = self._scan(
            self._folders.glob(f"{folder}/_part=*"), _MERGE_METADATA_SCHEMA
        )
        count_exprs = [
            "zeroifnull(sum(merged_rows))",
            "count_if(merge_action = 'inserted')",
        ]
        self._keep_tally(merged.selectExpr(count_exprs), folder)


def merge_vehicle_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert staged snapshots into the vehicle table and return each row with its merge action."""
    output = output or new_work_folder(spark, "merge")
    table = VehicleTable(spark, f"{output}/vehicles_processed")
    table.merge(read_table(spark, data_dir, "vehicles"), label="history")
    landing = load_feed(spark, data_dir, VEHICLE_FEED, output)
    # Includes this run's load and any loads from runs that were interrupted before merging.
    pending_loads = sorted(set(landing.labels()) - set(table.labels()))
    table.merge(landing.read_batches(*pending_loads), label=pending_loads[-1])
    for load_id in pending_loads[:-1]:
        table.mark_written(load_id)
    return table.read().select(*VEHICLE_SCHEMA.names, "merge_action")


def as_of(landing: DataFrame, timestamp: Column) -> DataFrame:
    """Return a landing table as of ``timestamp``. Relies on landing tables being append-only."""
    return landing.filter(col("load_ts") <= timestamp)


def vehicles_as_of(
    spark: SparkSession,
    data_dir: str,
    before_last_load: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Return the vehicle landing table as of its latest load time minus ``before_last_load``."""
    vehicles = read_table(spark, data_dir, "vehicles")
    return as_of(
        vehicles, vehicles.agg(F.max("load_ts") - lit(before_last_load)).scalar()
    )


def diff_snapshots(vehicles: DataFrame) -> DataFrame:
    """Diff each load date's snapshot against the snapshot from the previous load date."""
    keys = ["snapshot_date", "vehicle_id"]
    dated_vehicles = vehicles.withColumn("snapshot_date", to_date("load_ts"))
    snapshots = latest_per_key(dated_vehicles, keys, LANDING_ORDER, VEHICLE_ATTRIBUTES)
    # There is one row per date, so the unpartitioned window and the broadcast both stay small.
    date_pairs = (
        dated_vehicles.select("snapshot_date")
        .distinct()
        .withColumn(
            "next_date", lead("snapshot_date").over(Window.orderBy("snapshot_date"))
        )
        .dropna()
    )
    previous_snapshots = snapshots.join(
        broadcast(date_pairs), "snapshot_date"
    ).withColumn("snapshot_date", col("next_date"))
    return diff_rows(previous_snapshots, snapshots, keys, VEHICLE_ATTRIBUTES)


def vehicle_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of inserts, updates and deletes from consecutive vehicle snapshots."""
    return diff_snapshots(read_table(spark, data_dir, "vehicles"))


def build_attribute_history(vehicles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a row with ``valid_from`` for each load that set or changed a vehicle's ``columns``.

    Rows are first deduplicated per vehicle and load, so the number of loads bounds the size of
    each window partition.
    """
    values = struct(*columns)
    previous_values = lag(values).over(
        Window.partitionBy("vehicle_id").orderBy("load_ts")
    )
    return (
        latest_per_key(vehicles, ["vehicle_id", "load_ts"], LANDING_ORDER, columns)
        .withColumn("is_change", ~values.eqNullSafe(previous_values))
        .filter("is_change")
        .select("vehicle_id", *columns, col("load_ts").alias("valid_from"))
    )


def versions(vehicles: DataFrame) -> DataFrame:
    """Return each vehicle's SCD Type 2 history, with version numbers and validity periods."""
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("valid_from")
    return build_attribute_history(vehicles, VEHICLE_ATTRIBUTES).select(
        *VEHICLE_SCHEMA.names,
        row_number().over(vehicle_window).alias("version_no"),
        "valid_from",
        lead("valid_from").over(vehicle_window).alias("valid_to"),
    )


def vehicle_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return all versions of every vehicle, including those the upsert overwrites."""
    history = versions(read_table(spark, data_dir, "vehicles"))
    output = output or new_work_folder(spark, "history")
    table = SnapshotTable(spark, f"{output}/vehicle_history", history.schema)
    table.write(history)
    return table.read()


def resolve_vehicle_identities(vehicles: DataFrame) -> DataFrame:
    """Group vehicle IDs that are transitively linked by a shared VIN or registration number."""
    vehicles_with_id = vehicles.filter("vehicle_id IS NOT NULL")
    normalised_value = translate(trim("value"), ascii_lowercase, ascii_uppercase)
    identifiers = checkpoint_dataframe(
        vehicles_with_id.unpivot(
            "vehicle_id", ["vin", "registration_no"], "kind", "value"
        )
        .withColumn("value", normalised_value)
        .distinct()
    )
    # Link each ID to the minimum ID sharing its identifier. A star graph avoids all-pairs edges.
    hubs = (
        identifiers.filter("value <> ''")
        .groupBy("kind", "value")
        .agg(F.min("vehicle_id").alias("hub"), count("*").alias("ids"))
        .filter("ids > 1")
    )
    edges = lookup_join(identifiers, hubs, ["kind", "value"]).select(
        "vehicle_id", "hub"
    )
    components = connected_components(edges).toDF("vehicle_id", "group_id")

    members = (
        identifiers.selectExpr("vehicle_id", "vehicle_id AS group_id")
        .unionByName(components)
        .groupBy("vehicle_id")
        .agg(F.min("group_id").alias("group_id"))
    )
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    return lookup_join(members, group_sizes, ["group_id"], "left").selectExpr(
        "vehicle_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )


def vehicle_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the vehicle IDs that refer to the same physical vehicle."""
    return resolve_vehicle_identities(read_table(spark, data_dir, "vehicles"))
