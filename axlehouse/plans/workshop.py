"""Work order analytics: cost, workload, downtime and service intervals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    grouping_id,
    lag,
    lead,
    least,
    lower,
    make_dt_interval,
    median,
    percentile,
    product,
    sequence,
    to_date,
    trim,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from axlehouse.functions.clock import interval_seconds
from axlehouse.operators.joins import lookup_join
from axlehouse.operators.medians import with_median_candidate
from axlehouse.operators.sequences import assign_interval_groups
from axlehouse.operators.versions import latest_per_key
from axlehouse.plans.vehicles import (
    IS_RETIRED,
    build_attribute_history,
    get_current_attributes,
)
from axlehouse.schemas import LANDING_ORDER, WORK_ORDER_SCHEMA
from axlehouse.sources.datasets import read_table, read_tables
from axlehouse.storage import checkpoint_dataframe

HOURS_PER_YEAR = 8760

# Approximate ratio of interquartile range (IQR) to median for intervals between random failures.
RANDOM_SPREAD = 1.6
# Weight, in number of intervals, of the prior that a work type occurs at random.
PRIOR_INTERVALS = 5


def get_latest_orders(maintenance: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each work order's latest landed row, with a ``versions`` count.

    Logs contain duplicates and corrections of earlier orders. All rows with a null ID are kept.
    """
    version_count = count("*").alias("versions")
    return latest_per_key(
        maintenance,
        ["work_order_id"],
        LANDING_ORDER,
        columns,
        [version_count],
        keep_null_keys=True,
    )


def visits(maintenance: DataFrame) -> DataFrame:
    """Return distinct (vehicle, service date, work type) rows, dropping any with nulls."""
    return (
        maintenance.select("vehicle_id", "service_date", "work_type")
        .dropna()
        .distinct()
    )


def get_service_days(maintenance: DataFrame) -> DataFrame:
    """Return the distinct service dates for each vehicle."""
    return maintenance.select("vehicle_id", "service_date").dropna().distinct()


def _service_month() -> Column:
    return trunc("service_date", "month").alias("service_month")


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def latest_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-sent and corrected work orders, keeping the latest version of each."""
    return get_latest_orders(
        read_table(spark, data_dir, "maintenance"), *WORK_ORDER_SCHEMA.names[1:]
    )


def build_cost_rollup(maintenance: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Roll up by current depot, work type and month; ``rollup_level`` counts rolled-up keys."""
    measures = ("parts_cost_inr", "labour_hours", "downtime_hours")
    return (
        get_latest_orders(
            maintenance, "vehicle_id", "work_type", "service_date", *measures
        )
        .groupBy("vehicle_id", "work_type", _service_month())
        .agg(count("*").alias("work_orders"), *_sums(*measures))
        .join(get_current_attributes(vehicles, "depot"), "vehicle_id", "left")
        .rollup("depot", "work_type", "service_month")
        .agg(
            bit_count(grouping_id()).alias("rollup_level"),
            *_sums("work_orders", *measures),
        )
        .select(
            "rollup_level",
            "depot",
            "work_type",
            "service_month",
            "work_orders",
            *measures,
        )
    )


def maintenance_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, cost, labour and downtime by depot, work type and month, with subtotals."""
    return build_cost_rollup(*read_tables(spark, data_dir, "maintenance", "vehicles"))


def compute_running_costs(vehicles: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Compute parts cost per kilometre between each vehicle's first and last odometer readings."""
    odometer_periods = (
        vehicles.filter(
            "vehicle_id IS NOT NULL AND last_updated IS NOT NULL AND odometer_km >= 0"
        )
        .groupBy("vehicle_id")
        .agg(
            F.min("last_updated").alias("from_date"),
            F.max("last_updated").alias("to_date"),
            (F.max("odometer_km") - F.min("odometer_km")).alias("km"),
        )
    )
    daily_costs = (
        get_latest_orders(maintenance, "vehicle_id", "service_date", "parts_cost_inr")
        .groupBy(col("vehicle_id").alias("serviced_id"), "service_date")
        .agg(count("*").alias("work_orders"), *_sums("parts_cost_inr"))
    )
    in_period = "vehicle_id = serviced_id AND service_date > from_date AND service_date <= to_date"
    return (
        odometer_periods.join(daily_costs, expr(in_period), "left")
        .groupBy(*odometer_periods.columns)
        .agg(*_sums("work_orders", "parts_cost_inr"))
        .fillna(0, ["work_orders", "parts_cost_inr"])
        .withColumn(
            "cost_per_km", try_divide(col("parts_cost_inr").cast("double"), "km")
        )
    )


def cost_per_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's parts cost per kilometre."""
    return compute_running_costs(
        *read_tables(spark, data_dir, "vehicles", "maintenance")
    )


def find_repeat_visits(maintenance: DataFrame, within_days: int = 30) -> DataFrame:
    """Find visits within ``within_days`` of the previous one for the same vehicle and work type."""
    visit_keys = ["vehicle_id", "work_type", "service_date"]
    visit_window = Window.partitionBy("vehicle_id", "work_type").orderBy("service_date")
    return (
        get_latest_orders(maintenance, *visit_keys, "parts_cost_inr")
        .dropna(subset=visit_keys)
        .groupBy(*visit_keys)
        .agg(count("*").alias("work_orders"), *_sums("parts_cost_inr"))
        .withColumn("previous_date", lag("service_date").over(visit_window))
        .withColumn("days_between", datediff("service_date", "previous_date"))
        .filter(col("days_between") <= within_days)
        .select(
            *visit_keys,
            "previous_date",
            "days_between",
            "work_orders",
            "parts_cost_inr",
        )
    )


def repeat_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repairs that were repeated within 30 days."""
    return find_repeat_visits(read_table(spark, data_dir, "maintenance"))


def compute_technician_workload(maintenance: DataFrame) -> DataFrame:
    """Aggregate orders, vehicles, labour and exact median downtime per technician and month."""
    keys = ["technician", "service_month"]
    columns = ["technician", "vehicle_id", "labour_hours", "downtime_hours"]
    orders = get_latest_orders(maintenance, "service_date", *columns).select(
        _service_month(), *columns
    )
    return (
        with_median_candidate(orders, keys, "downtime_hours", "middle_downtime")
        .groupBy(*keys)
        .agg(
            count("*").alias("work_orders"),
            count_distinct("vehicle_id").alias("vehicles"),
            *_sums("labour_hours"),
            median("middle_downtime").alias("median_downtime_hours"),
        )
    )


def technician_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each technician's monthly workload and median vehicle downtime."""
    return compute_technician_workload(read_table(spark, data_dir, "maintenance"))


def merge_downtime_intervals(maintenance: DataFrame) -> DataFrame:
    """Merge each vehicle's overlapping or adjacent downtime intervals.

    Each interval starts at midnight on its service date. Downtime longer than a year is treated
    as a data entry error and excluded.
    """
    duration = make_dt_interval(
        secs=F.round(F.max("downtime_hours") * 3600).cast("long")
    )
    intervals = (
        get_latest_orders(maintenance, "vehicle_id", "service_date", "downtime_hours")
        .filter("vehicle_id IS NOT NULL AND service_date IS NOT NULL")
        .filter(f"downtime_hours > 0 AND downtime_hours <= {HOURS_PER_YEAR}")
        .groupBy("vehicle_id", col("service_date").cast("timestamp_ntz").alias("start"))
        .agg(count("*").alias("work_orders"), duration.alias("duration"))
        .withColumn("end", col("start") + col("duration"))
    )
    return (
        assign_interval_groups(intervals, "vehicle_id", "start", reach=col("end"))
        .groupBy("vehicle_id", "spell")
        .agg(
            F.min("start").alias("spell_start"),
            F.max("end").alias("spell_end"),
            *_sums("work_orders"),
        )
        .withColumn(
            "off_road_hours",
            interval_seconds(col("spell_end") - col("spell_start")) / 3600,
        )
        .drop("spell")
    )


def vehicle_downtime_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's downtime intervals, merged to avoid double counting."""
    return merge_downtime_intervals(read_table(spark, data_dir, "maintenance"))


def availability(maintenance: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute the fraction of vehicle-hours available per depot for each day of the log.

    A depot's fleet is the non-retired vehicles assigned to it on that day; see
    :func:`_build_depot_assignments`. The date range runs from the first service date to the last
    service or load date. Availability is null for a depot with no vehicles.
    """
    assignments = checkpoint_dataframe(_build_depot_assignments(vehicles))
    active_assignments = assignments.filter("NOT is_retired")
    day_start = col("day").cast("timestamp_ntz")
    day_end = date_add("day", 1).cast("timestamp_ntz")
    overlap_seconds = interval_seconds(
        least("spell_end", day_end) - greatest("spell_start", day_start)
    )
    daily_downtime = (
        merge_downtime_intervals(maintenance)
        .withColumn(
            "day", explode(sequence(to_date("spell_start"), to_date("spell_end")))
        )
        .join(active_assignments, "vehicle_id")
        .filter("day >= since AND (day < until OR until IS NULL)")
        .select("depot", "day", (overlap_seconds / 3600).alias("hours"))
        .filter("hours > 0")
    )
    fleet_deltas = active_assignments.selectExpr(
        "depot", "stack(2, since, 1, until, -1) AS (day, joined)"
    )
    date_range = maintenance.filter("service_date IS NOT NULL").selectExpr(
        "sequence(min(service_date), max(greatest(service_date, to_date(load_ts))))"
    )
    date_spine = (
        assignments.select("depot")
        .distinct()
        .withColumn("days", date_range.scalar())
        .selectExpr("depot", "explode(days) AS day", "true AS is_logged")
    )
    # There is one row per depot and day, so the number of days bounds each window partition.
    fleet_size = F.sum("joined").over(Window.partitionBy("depot").orderBy("day"))
    return (
        date_spine.unionByName(
            fleet_deltas.filter("day IS NOT NULL"), allowMissingColumns=True
        )
        .unionByName(daily_downtime, allowMissingColumns=True)
        .groupBy("depot", "day")
        .agg(
            bool_or("is_logged").alias("is_logged"),
            zeroifnull(F.sum("joined")).alias("joined"),
            count("hours").alias("vehicles_off_road"),
            zeroifnull(F.sum("hours")).alias("off_road_hours"),
        )
        .withColumn("vehicles", fleet_size)
        .filter("is_logged")
        .select("depot", "day", "vehicles", "vehicles_off_road", "off_road_hours")
        .withColumn(
            "availability", expr("1 - try_divide(off_road_hours, 24 * vehicles)")
        )
    )


def _build_depot_assignments(vehicles: DataFrame) -> DataFrame:
    """Return each vehicle's depot and retirement status per ``[since, until)`` date range.

    Changes take effect on their load date. There is no history before the first snapshot, so it
    is backdated to cover all earlier days. Vehicles added later count only from their first load.
    """
    first_load_date = vehicles.agg(to_date(F.min("load_ts"))).scalar()
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("valid_from")
    load_date = to_date("valid_from")
    min_date = expr("DATE '0001-01-01'")
    flagged_vehicles = vehicles.withColumn("is_retired", expr(IS_RETIRED))
    return (
        build_attribute_history(flagged_vehicles, ["depot", "is_retired"])
        .withColumn(
            "since", when(load_date > first_load_date, load_date).otherwise(min_date)
        )
        .withColumn("until", lead("since").over(vehicle_window))
    )


def depot_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fleet downtime and availability for each depot."""
    return availability(*read_tables(spark, data_dir, "maintenance", "vehicles"))


def estimate_interval_survival(
    maintenance: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of days between services for each make.

    The interval after a vehicle's last service is right-censored at the end of the log. Every
    window runs over distinct days, so the date range bounds the partition size.
    """
    next_service = lead("service_date").over(
        Window.partitionBy("vehicle_id").orderBy("service_date")
    )
    interval_end = coalesce(
        "next_service", maintenance.agg(F.max("service_date")).scalar()
    )
    interval_counts = (
        get_service_days(maintenance)
        .withColumn("next_service", next_service)
        .withColumn("interval_days", datediff(interval_end, "service_date"))
        .join(get_current_attributes(vehicles, "make"), "vehicle_id")
        .groupBy("make", "interval_days")
        .agg(count("*").alias("intervals"), count("next_service").alias("serviced"))
    )
    make_window = Window.partitionBy("make")
    at_risk = F.sum("intervals").over(make_window.orderBy(desc("interval_days")))
    survival = product(expr("1 - serviced / at_risk")).over(
        make_window.orderBy("interval_days")
    )
    return (
        interval_counts.select(
            "make", "interval_days", at_risk.alias("at_risk"), "serviced"
        )
        .filter("serviced > 0")
        .withColumn("survival", survival)
    )


def service_interval_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability, per make, that a service interval exceeds a given number of days."""
    return estimate_interval_survival(
        *read_tables(spark, data_dir, "maintenance", "vehicles")
    )


def estimate_due_dates(
    maintenance: DataFrame, vehicles: DataFrame, max_spread: float = 1.0
) -> DataFrame:
    """Estimate due dates per vehicle and work type as last visit plus the fleet's median interval.

    Only non-retired vehicles in the vehicle master are included. Work orders are deduplicated to
    their latest version, and work types are trimmed and lowercased.

    Unscheduled repairs have no due date: a work type counts as scheduled only if the IQR-to-median
    ratio of its intervals is at most ``max_spread``. The ratio is shrunk towards ``RANDOM_SPREAD``
    according to the sample size ``intervals``, so a few regular intervals carry little weight.
    ``days_overdue`` is measured at the end of the log. Intervals are whole days, so the date range
    bounds the number of distinct values the exact percentile holds in memory.
    """
    orders = get_latest_orders(maintenance, "vehicle_id", "service_date", "work_type")
    visit_window = Window.partitionBy("vehicle_id", "work_type").orderBy("service_date")
    visit_intervals = checkpoint_dataframe(
        visits(orders.withColumn("work_type", lower(trim("work_type")))).withColumn(
            "interval_days",
            datediff(lead("service_date").over(visit_window), "service_date"),
        )
    )
    is_scheduled = f"""
        intervals * (quartiles[2] - quartiles[0]) + {PRIOR_INTERVALS * RANDOM_SPREAD} * quartiles[1]
        <= (intervals + {PRIOR_INTERVALS}) * {max_spread} * quartiles[1]
    """
    median_intervals = (
        visit_intervals.groupBy("work_type")
        .agg(
            percentile("interval_days", [0.25, 0.5, 0.75]).alias("quartiles"),
            count("interval_days").alias("intervals"),
        )
        .selectExpr(
            "work_type",
            "intervals",
            f"if({is_scheduled}, quartiles[1], NULL) usual_days",
        )
    )
    active_vehicles = get_current_attributes(vehicles, "status").filter(
        f"NOT {IS_RETIRED}"
    )
    last_visits = visit_intervals.filter("interval_days IS NULL").join(
        active_vehicles, "vehicle_id", "left_semi"
    )
    due_date = date_add("service_date", ceil("usual_days").cast("int"))
    return lookup_join(last_visits, median_intervals, ["work_type"]).select(
        "vehicle_id",
        "work_type",
        col("service_date").alias("last_service_date"),
        "intervals",
        "usual_days",
        due_date.alias("due_date"),
        datediff(visit_intervals.agg(F.max("service_date")).scalar(), due_date).alias(
            "days_overdue"
        ),
    )


def service_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next due date for each active vehicle and scheduled work type."""
    return estimate_due_dates(*read_tables(spark, data_dir, "maintenance", "vehicles"))
