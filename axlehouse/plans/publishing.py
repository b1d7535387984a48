"""Publish catalog views with role-based column masking.

Each role gets its own namespace of views. Masking is part of the view definitions, so the role
cannot reach unmasked values through filters or joins, and the underlying tables are never modified.
Grant each role access to its own namespace only.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from axlehouse.functions.alert_rules import DEFAULT_RULES, AlertRules
from axlehouse.functions.masking import (
    ADMIN,
    ANALYST,
    IDENTIFIER_MASKS,
    masked_select_exprs,
)
from axlehouse.functions.sql_text import literal, quoted
from axlehouse.plans.reporting import build_view_statements
from axlehouse.schemas import LANDING_ORDER, VEHICLE_SCHEMA
from axlehouse.sources.datasets import table_relation
from axlehouse.storage import new_work_folder

# Tables that contain sensitive identifiers, mapped to the columns exposed in their masked views.
SENSITIVE_TABLES = {
    "vehicles": VEHICLE_SCHEMA.names + LANDING_ORDER,
    "vehicles_processed": VEHICLE_SCHEMA.names,
}


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a catalog database if it does not exist. Spark requires a directory for it."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)} LOCATION {literal(location)}"
    )


def role_namespace(prefix: str, role: str | None) -> str:
    """Return the name of the namespace that holds the views for ``role``."""
    return f"{prefix}_{(role or 'no_role').lower()}"


def publish_masked_tables(
    spark: SparkSession, namespace: str, tables: Mapping[str, str], role: str | None
) -> dict[str, str]:
    """Create a masked view per sensitive table and return ``tables`` with those views substituted.

    ``tables`` maps table names to the SQL relations that hold their unmasked rows.
    """
    relations = dict(tables)
    for name, columns in SENSITIVE_TABLES.items():
        statement = f"SELECT {', '.join(masked_select_exprs(columns, role))} FROM {tables[name]}"
        relations[name] = _create_view(spark, namespace, name, statement)
    return relations


def publish_views(
    spark: SparkSession,
    namespace: str,
    tables: Mapping[str, str],
    role: str | None = ANALYST,
    rules: AlertRules = DEFAULT_RULES,
) -> None:
    """Create or replace the masked views and the six reporting views on top of them."""
    relations = publish_masked_tables(spark, namespace, tables, role)
    for name, statement in build_view_statements(rules).items():
        relations[name] = _create_view(
            spark, namespace, name, statement.format(**relations)
        )


def _create_view(spark: SparkSession, namespace: str, name: str, statement: str) -> str:
    qualified_name = f"{quoted(namespace)}.{name}"
    spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS {statement}")
    return qualified_name


def get_table_relations(data_dir: str) -> dict[str, str]:
    """Return the SQL relations for :func:`publish_views`, reading directly from ``data_dir``."""
    vehicles = table_relation(data_dir, "vehicles")
    telemetry = table_relation(data_dir, "telemetry")
    sort_key = f"struct({', '.join(LANDING_ORDER)})"
    current_vehicles = f"""(
        SELECT latest.* FROM (
            SELECT max_by(struct({", ".join(VEHICLE_SCHEMA.names)}), {sort_key}) AS latest FROM {vehicles}
            GROUP BY vehicle_id, if(vehicle_id IS NULL, {sort_key}, NULL)
        )
    )"""
    return {
        "vehicles": vehicles,
        "vehicles_processed": current_vehicles,
        "telemetry_processed": f"(SELECT *, to_date(event_ts) AS event_date FROM {telemetry})",
        "maintenance_processed": table_relation(data_dir, "maintenance"),
    }


def describe_views(spark: SparkSession, namespace: str) -> DataFrame:
    """Read each reporting view from the catalog and return its column names and row count."""
    views = {
        name: spark.table(f"{quoted(namespace)}.{name}")
        for name in build_view_statements()
    }
    summaries = [
        view.agg(
            lit(name).alias("view_name"),
            lit(",".join(view.columns)).alias("column_names"),
            count("*").alias("row_count"),
        )
        for name, view in views.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def publish_reporting_views(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "reporting",
    role: str | None = ANALYST,
) -> DataFrame:
    """Publish the reporting views in the role's namespace and check that each can be queried."""
    namespace = role_namespace(prefix, role)
    create_namespace(spark, namespace, new_work_folder(spark, "namespace"))
    publish_views(spark, namespace, get_table_relations(data_dir), role)
    return describe_views(spark, namespace)


def masked_vehicles_by_role(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str | None] = (ADMIN, ADMIN.upper(), ANALYST, None),
    prefix: str = "masked",
) -> DataFrame:
    """Publish the masked vehicle views for each role and return the identifiers visible to it."""

    def publish_and_read(role: str | None) -> DataFrame:
        namespace = role_namespace(prefix, role)
        create_namespace(spark, namespace, new_work_folder(spark, "namespace"))
        relations = publish_masked_tables(
            spark, namespace, get_table_relations(data_dir), role
        )
        return spark.table(relations["vehicles_processed"]).select(
            lit(role).cast("string").alias("role_name"), "vehicle_id", *IDENTIFIER_MASKS
        )

    return reduce(DataFrame.unionByName, map(publish_and_read, roles))
