"""Full refresh of the warehouse from staged files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from axlehouse.sources.stages import Stage, table_stages
from axlehouse.storage import new_work_folder
from axlehouse.warehouse.layout import Warehouse
from axlehouse.warehouse.live import LiveWarehouse


def full_refresh(warehouse: Warehouse, stages: Mapping[str, Stage]) -> None:
    """Rebuild the tables from the stages, validate row counts and publish the masked views.

    Reuses the streaming pipes and tasks with bounded batch sizes, so they can later resume from
    their checkpoints without rereading any files.
    """
    live_warehouse = LiveWarehouse(warehouse, stages)
    warehouse.reset()
    live_warehouse.load_new_files()
    live_warehouse.process_new_rows()
    warehouse.check_row_counts()
    warehouse.publish()


def fleet_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str = "fleet_refresh",
) -> DataFrame:
    """Build a warehouse from the stages in ``data_dir`` and return the active alerts."""
    warehouse = Warehouse(
        spark, output or new_work_folder(spark, "warehouse"), namespace
    )
    full_refresh(warehouse, table_stages(spark, data_dir))
    return warehouse.view("vw_active_alerts")
