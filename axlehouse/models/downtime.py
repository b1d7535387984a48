"""Predict vehicle downtime for each work order.

A few orders wait weeks for spare parts, so the model predicts medians, which minimise absolute
error. The hierarchy has three levels: fleet, work type, and work type by make. Each level's median
is shrunk towards its parent's estimate, with stronger shrinkage for groups with fewer orders.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, percentile_approx
from pyspark.sql.types import DoubleType, StringType

from axlehouse.operators.joins import lookup_join
from axlehouse.plans.vehicles import get_current_attributes
from axlehouse.plans.workshop import HOURS_PER_YEAR, get_latest_orders
from axlehouse.schemas import schema_of
from axlehouse.sources.datasets import read_tables
from axlehouse.sources.versioned import SnapshotTable
from axlehouse.storage import checkpoint_dataframe, new_work_folder

# The first service date that is held out of training.
DEFAULT_SPLIT = date(2024, 11, 1)

# Nulls mark rollup rows: a null make covers all makes, and a null job covers all jobs.
MODEL = schema_of(job=StringType(), make=StringType(), hours=DoubleType())

# Prior strength: the order count at which a group's median and its parent have equal weight.
JOB_PRIOR_ORDERS = 1
MAKE_PRIOR_ORDERS = 100


def prepare_orders(maintenance: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return the latest version of each order with normalised ``make`` and ``job`` (work type)."""
    orders_with_id = maintenance.filter("work_order_id IS NOT NULL")
    orders = get_latest_orders(
        orders_with_id, "vehicle_id", "service_date", "work_type", "downtime_hours"
    )
    normalised_cols = {
        name: expr(f"coalesce(lower(trim({source})), '')")
        for name, source in (("job", "work_type"), ("make", "make"))
    }
    makes = get_current_attributes(vehicles, "make")
    return lookup_join(orders, makes, ["vehicle_id"], "left").withColumns(
        normalised_cols
    )


def train(orders: DataFrame) -> DataFrame:
    """Fit the model and return it as a table of expected ``hours`` per job and known make."""
    median = percentile_approx("downtime_hours", 0.5)
    medians = checkpoint_dataframe(
        orders.filter(col("downtime_hours").between(0, HOURS_PER_YEAR))
        .rollup("job", "make")
        .agg(count("*").alias("orders"), median.alias("median"))
    )
    fleet_median = medians.filter("job IS NULL").agg(F.max("median")).scalar()

    def shrink_towards(parent_col: str, prior_orders: int) -> str:
        return f"(orders * median + {prior_orders} * {parent_col}) / (orders + {prior_orders})"

    job_hours = expr(
        f"if(make IS NULL, {shrink_towards('fleet_hours', JOB_PRIOR_ORDERS)}, NULL)"
    )
    hours = (
        f"if(make IS NULL, job_hours, {shrink_towards('job_hours', MAKE_PRIOR_ORDERS)})"
    )
    return (
        medians.withColumn("fleet_hours", fleet_median)
        .withColumn("job_hours", F.max(job_hours).over(Window.partitionBy("job")))
        .filter("make IS DISTINCT FROM ''")
        .selectExpr("job", "make", f"{hours} AS hours")
    )


def predict(model: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``predicted_hours`` from the most specific level of ``model`` that matches each order."""
    job_estimates = model.filter("make IS NULL").selectExpr("job", "hours AS job_hours")
    fleet_hours = model.filter("job IS NULL").agg(F.max("hours")).scalar()
    joined = lookup_join(orders, model, ["job", "make"], "left")
    joined = lookup_join(joined, job_estimates, ["job"], "left")
    hours = coalesce("hours", "job_hours", fleet_hours, lit(0.0))
    return joined.select(*orders.columns, hours.alias("predicted_hours"))


def predict_downtime(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: date = DEFAULT_SPLIT,
) -> DataFrame:
    """Train and save a model on orders before ``split``, then score orders on or after it."""
    orders = prepare_orders(*read_tables(spark, data_dir, "maintenance", "vehicles"))
    model_table = SnapshotTable(
        spark, f"{output or new_work_folder(spark, 'models')}/downtime", MODEL
    )
    model_table.write(train(orders.filter(col("service_date") < lit(split))))
    return predict(
        model_table.read(), orders.filter(col("service_date") >= lit(split))
    ).select("work_order_id", "work_type", "downtime_hours", "predicted_hours")
