"""The warehouse's tables, their names in the catalog, and the tasks that connect them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, isnull

from axlehouse.functions.alert_rules import DEFAULT_RULES, AlertRules
from axlehouse.functions.masking import ANALYST
from axlehouse.functions.sql_text import quoted
from axlehouse.plans.publishing import (
    create_namespace,
    get_table_relations,
    publish_views,
    role_namespace,
)
from axlehouse.plans.snapshot import replace_snapshot
from axlehouse.plans.vehicles import VehicleTable
from axlehouse.schemas import (
    DATED_READING_SCHEMA,
    SNAPSHOT_READING_SCHEMA,
    TABLE_SCHEMAS,
    WORK_ORDER_SCHEMA,
)
from axlehouse.session import run_concurrently
from axlehouse.sources.datasets import read_table, stream_table
from axlehouse.sources.landing import FEEDS, LandingTable
from axlehouse.sources.tables import AppendTable, CatalogTable
from axlehouse.streaming.processing import (
    backfill,
    maintenance_task,
    open_readings_table,
    telemetry_task,
    vehicles_task,
)
from axlehouse.streaming.tasks import RunLog, Task

# Tables that the views union with historical data read in place, and the columns both sides share.
REPORTING_SOURCE_SCHEMAS = {
    "vehicles": TABLE_SCHEMAS["vehicles"],
    "telemetry_processed": DATED_READING_SCHEMA,
}


class Warehouse:
    """Three landing tables, three processed tables and a wide snapshot, under ``root``.

    Opening a warehouse creates any missing objects. The tables hold unmasked data and are
    registered in the working ``namespace``, which is for jobs and admins. :meth:`publish` creates
    a separate reporting namespace for each role.

    ``history`` is an optional directory of historical data. Once used, it must be passed every
    time the warehouse is opened. Its landing tables are consumed like the warehouse's own, and the
    views query its typed readings in place, without copying them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = "fleet",
        history: str | None = None,
    ):
        self.spark = spark
        self.namespace = namespace
        self.history = history
        self.landing = {
            feed.target: LandingTable(spark, f"{root}/{feed.target}", feed)
            for feed in FEEDS
        }
        self.vehicles = VehicleTable(spark, f"{root}/vehicles_processed")
        self.readings = open_readings_table(spark, f"{root}/telemetry_processed")
        self.orders = AppendTable(
            spark, f"{root}/maintenance_processed", WORK_ORDER_SCHEMA
        )
        self.snapshot = AppendTable(spark, f"{root}/telemetry", SNAPSHOT_READING_SCHEMA)
        self.log = RunLog(spark, f"{root}/task_runs")
        self._root = root

        create_namespace(spark, namespace, f"{root}/namespaces/{namespace}")
        for name, table in self.tables.items():
            table.register(f"{quoted(namespace)}.{name}")

    @property
    def tables(self) -> dict[str, CatalogTable]:
        """All tables keyed by name, with the landing tables last."""
        return {
            "vehicles_processed": self.vehicles,
            "telemetry_processed": self.readings,
            "maintenance_processed": self.orders,
            "telemetry": self.snapshot,
            **self.landing,
        }

    def reset(self) -> None:
        """Truncate all tables, downstream first, so an interrupted reset causes no duplicates."""
        for table in self.tables.values():
            table.reset()

    def tasks(self) -> list[Task]:
        """Build the tasks that load new rows from the landing tables into the processed tables."""
        return [
            vehicles_task(self._landing_stream("vehicles"), self.vehicles, self.log),
            telemetry_task(
                self._landing_stream("telemetry_raw"), self.readings, self.log
            ),
            maintenance_task(
                self._landing_stream("maintenance"), self.orders, self.log
            ),
        ]

    def backfill(self) -> None:
        """Rebuild the processed readings from all landed documents. Suspend the tasks first."""
        backfill(self._landing_stream("telemetry_raw"), self.readings)

    def refresh_snapshot(self) -> None:
        """Rebuild the wide snapshot, which includes every sensor, from all landed documents."""
        replace_snapshot(self.snapshot, self.landed("telemetry_raw"))

    def publish(self, role: str = ANALYST, rules: AlertRules = DEFAULT_RULES) -> str:
        """Publish the reporting views, masked for ``role``, and return their namespace."""
        relations = {name: f"{quoted(self.namespace)}.{name}" for name in self.tables}
        if self.history:
            history_relations = get_table_relations(self.history)
            for name, schema in REPORTING_SOURCE_SCHEMAS.items():
                select = f"SELECT {', '.join(schema.names)} FROM"
                relations[name] = (
                    f"({select} {relations[name]} UNION ALL {select} {history_relations[name]})"
                )
        namespace = role_namespace(self.namespace, role)
        create_namespace(self.spark, namespace, f"{self._root}/namespaces/{namespace}")
        publish_views(self.spark, namespace, relations, role, rules)
        return namespace

    def view(self, name: str, role: str = ANALYST) -> DataFrame:
        """Read a view published for ``role``."""
        return self.spark.table(
            f"{quoted(role_namespace(self.namespace, role))}.{quoted(name)}"
        )

    def check_row_counts(self) -> None:
        """Reconcile row counts, failing unless every loaded record is processed or quarantined.

        The counts match whenever the tasks have caught up with the landing tables.
        """
        vehicle_count = count_distinct("vehicle_id") + count_if(isnull("vehicle_id"))
        expected_counts = {
            **{
                table: table.history().agg(F.sum("rows_parsed"))
                for table in self.landing.values()
            },
            self.vehicles: self.landed("vehicles").agg(vehicle_count),
            self.readings: self.landed("telemetry_raw").agg(count("*")),
            self.orders: self.landed("maintenance").agg(count("*")),
        }

        def check_row_count(table: CatalogTable) -> None:
            table.expect_rows(expected_counts[table].first()[0] or 0)

        run_concurrently(self.spark, check_row_count, expected_counts)

    def landed(self, name: str) -> DataFrame:
        """Return all rows of a landing table, including historical data."""
        landing_df = self.landing[name].read()
        if not self.history:
            return landing_df
        history_df = read_table(self.spark, self.history, name)
        return landing_df.unionByName(history_df, allowMissingColumns=True)

    def _landing_stream(self, name: str) -> DataFrame:
        landing_df = self.landing[name].stream()
        if not self.history:
            return landing_df
        history_df = stream_table(self.spark, self.history, name)
        return landing_df.unionByName(history_df, allowMissingColumns=True)
