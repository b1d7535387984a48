"""Views shared by all roles, with dynamic data masking based on the querying session.

The reader's role is stored in a session variable that the views check at query time. Spark only
allows session variables in temporary views, so these are global temporary views, shared by all
sessions of one Spark application. The caller that opens a session assigns its role and must block
``SET VARIABLE`` statements. To share across applications, use the ``plans.publishing`` namespaces.
"""

from collections.abc import Mapping
from itertools import product

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from axlehouse.functions.alert_rules import DEFAULT_RULES, AlertRules
from axlehouse.functions.masking import ADMIN, ANALYST, IDENTIFIER_MASKS
from axlehouse.functions.sql_text import literal, quoted
from axlehouse.plans.loads import load_feed
from axlehouse.plans.publishing import (
    SENSITIVE_TABLES,
    create_namespace,
    get_table_relations,
)
from axlehouse.plans.reporting import build_view_statements
from axlehouse.plans.vehicles import current_vehicles
from axlehouse.session import run_concurrently
from axlehouse.sources.datasets import read_table
from axlehouse.sources.landing import VEHICLE_FEED
from axlehouse.sources.versioned import SnapshotTable
from axlehouse.storage import new_work_folder

AUDITED_ROLES = (ADMIN, ANALYST, None)
AUDITED_VIEWS = ("vehicles", "dim_vehicle", "vehicle_rejects")

_ROLE = "system.session.reader_role"
_READER_IS_ADMIN = f"(lower({_ROLE}) <=> {literal(ADMIN)})"
_ACCESS_DENIED_MESSAGE = "only the admin role may read rejected records"


def open_session(spark: SparkSession, role: str | None) -> SparkSession:
    """Create a session for ``role``. Only sessions created this way can query the shared views."""
    session = spark.newSession()
    session.sql(
        f"DECLARE VARIABLE {_ROLE} STRING DEFAULT {literal(role) if role else 'NULL'}"
    )
    return session


def share_views(
    session: SparkSession,
    tables: Mapping[str, str],
    rejects: Mapping[str, str],
    rules: AlertRules = DEFAULT_RULES,
) -> None:
    """Publish the masked tables, the reporting views and ``rejects`` as ``global_temp.<name>``.

    ``tables`` and ``rejects`` map names to unmasked SQL relations. The role of the publishing
    ``session`` does not affect what readers can see.
    """

    def create_global_view(name: str, statement: str) -> str:
        session.sql(f"CREATE OR REPLACE GLOBAL TEMPORARY VIEW {name} AS {statement}")
        return f"global_temp.{name}"

    def mask_column(column: str) -> str:
        if column not in IDENTIFIER_MASKS:
            return column
        return f"if({_READER_IS_ADMIN}, {column}, {literal(IDENTIFIER_MASKS[column])}) AS {column}"

    relations = dict(tables)
    for name, columns in SENSITIVE_TABLES.items():
        select_list = ", ".join(map(mask_column, columns))
        relations[name] = create_global_view(
            name, f"SELECT {select_list} FROM {tables[name]}"
        )
    for name, statement in build_view_statements(rules).items():
        relations[name] = create_global_view(name, statement.format(**relations))
    for name, relation in rejects.items():
        # The second UNION branch reads no table, so non-admins are denied even with no rejects.
        nulls = ", ".join(
            "NULL" for _ in session.sql(f"SELECT * FROM {relation}").columns
        )
        access_check = f"SELECT {nulls} WHERE if({_READER_IS_ADMIN}, false, raise_error('{_ACCESS_DENIED_MESSAGE}'))"
        create_global_view(
            name,
            f"SELECT * FROM {relation} WHERE {_READER_IS_ADMIN} UNION ALL {access_check}",
        )


def check_view_access(
    session: SparkSession, view: str
) -> tuple[bool, int | None, int | None, int | None]:
    """Query ``view`` and return (allowed, row count, distinct VINs, distinct registrations)."""
    try:
        df = session.sql(f"SELECT * FROM global_temp.{view}")
        distinct_counts = (
            count_distinct(c) if c in df.columns else lit(None)
            for c in IDENTIFIER_MASKS
        )
        return True, *df.agg(count("*"), *distinct_counts).first()
    except SparkRuntimeException as error:
        if _ACCESS_DENIED_MESSAGE not in str(error):
            raise
        return False, None, None, None


def shared_view_access_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str = "fleet_shared",
) -> DataFrame:
    """Publish the shared views as analyst and then as admin, auditing each role's access to both."""
    output = output or new_work_folder(spark, "sharing")
    landed_vehicles = read_table(spark, data_dir, "vehicles")
    source_dfs = {
        "vehicles": landed_vehicles,
        "vehicles_processed": current_vehicles(landed_vehicles),
        "vehicle_rejects": load_feed(spark, data_dir, VEHICLE_FEED, output).rejects(
            ADMIN
        ),
    }
    create_namespace(spark, namespace, f"{output}/namespace")

    def save_table(name: str) -> str:
        table = SnapshotTable(spark, f"{output}/clear/{name}", source_dfs[name].schema)
        table.write(source_dfs[name])
        table.register(relation := f"{quoted(namespace)}.{name}")
        return relation

    tables = get_table_relations(data_dir) | dict(
        zip(source_dfs, run_concurrently(spark, save_table, source_dfs))
    )
    sessions = {role: open_session(spark, role) for role in AUDITED_ROLES}
    audit_rows = []
    for publisher_role in (ANALYST, ADMIN):
        share_views(
            sessions[publisher_role],
            tables,
            {"vehicle_rejects": tables["vehicle_rejects"]},
        )
        for role, view in product(AUDITED_ROLES, AUDITED_VIEWS):
            audit_rows.append(
                (
                    publisher_role,
                    role or "none",
                    view,
                    *check_view_access(sessions[role], view),
                )
            )
    return spark.createDataFrame(
        audit_rows,
        "published_by string, reader string, relation_name string, allowed boolean,"
        " row_count long, distinct_vins long, distinct_registrations long",
    )
