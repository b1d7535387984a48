"""Connected components of a graph given as a table of edges."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, greatest, least, lit

from axlehouse.operators.joins import choose_join_strategy
from axlehouse.storage import Folders, checkpoint_dataframe, new_work_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's smallest node.

    ``edges`` must have two columns of the same orderable type. The smallest node of each component
    has no row in the result.

    Follows Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components" (2019).
    Path lengths halve in every iteration, the edge count never grows, and adjacency lists are never
    materialised. Each iteration is written to shared storage, which truncates the lineage and
    limits recomputation after an executor failure to the current iteration.
    """
    spark = edges.sparkSession
    folders = Folders(spark, new_work_folder(spark, "components"))
    pairs = edges.toDF("a", "b").withColumn("moved", lit(True))
    for iteration in count():
        unique_edges = (
            pairs.filter("a <> b")
            .groupBy(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
            .agg(bool_or("moved").alias("moved"))
        )
        iteration_path = f"{folders.root}/pass-{iteration}"
        with folders.publish(iteration_path) as staging_path:
            unique_edges.write.mode("append").parquet(staging_path)
        folders.discard(f"{folders.root}/pass-{iteration - 1}")
        unique_edges = spark.read.schema(unique_edges.schema).parquet(iteration_path)
        if unique_edges.filter("moved").isEmpty():
            return unique_edges.selectExpr("high AS node", "low AS component")
        pairs = _shortcut_edges(unique_edges.drop("moved"))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Move each edge up one level, where a node's parent is its smallest neighbour.

    An edge to a parent is redirected to the grandparent. Any other edge is replaced by an edge
    between the parents of its endpoints.
    """
    parents = checkpoint_dataframe(edges.groupBy("high").agg(F.min("low")))
    join_fn = choose_join_strategy(parents)
    edges = join_fn(edges, parents.toDF("high", "high_parent"), ["high"], "inner")
    edges = join_fn(edges, parents.toDF("low", "low_parent"), ["low"], "left")
    return edges.selectExpr(
        "if(low = high_parent, high, high_parent) AS a",
        "coalesce(low_parent, low) AS b",
        "low <> high_parent OR low_parent IS NOT NULL AS moved",
    )
