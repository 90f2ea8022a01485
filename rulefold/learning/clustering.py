"""Suggest families by clustering items on the options used in their rule conditions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rulefold.operators.ordering import collect_in_order, with_ordinal
from rulefold.operators.relational import with_group_aggregates
from rulefold.session import materialize


def cluster_items(rules: DataFrame, clusters: int = 20, seed: int = 1) -> DataFrame:
    """Cluster items, using the fraction of their rule lines that test each option as features.

    ``distance`` is the exact Euclidean distance from the item to its cluster centroid.
    """
    group_columns = ["item_number", "parent_segment"]
    counts = rules.select(*group_columns).dropna().groupBy(*group_columns).count()
    frequencies = materialize(
        with_group_aggregates(
            counts, ["item_number"], F.sum("count").alias("line_count")
        )
    ).withColumn("share", F.col("count") / F.col("line_count"))
    assignments = _assign_clusters(frequencies, clusters, seed)

    frequencies = frequencies.join(assignments, "item_number")
    centroids = materialize(
        frequencies.groupBy("cluster_no", "parent_segment")
        .agg(F.sum("share").alias("total"))
        .join(assignments.groupBy("cluster_no").count(), "cluster_no")
        .selectExpr("cluster_no", "parent_segment", "total / count AS mean")
    )
    squared_norms = centroids.groupBy("cluster_no").agg(
        F.count("*").alias("options"), F.expr("sum(mean * mean)").alias("norm")
    )
    # Each option that an item does not test contributes its squared centroid value.
    untested_squares = "if(tested = options, 0, greatest(norm - tested_norm, 0))"
    return (
        frequencies.join(centroids, ["cluster_no", "parent_segment"])
        .groupBy("item_number", "line_count", "cluster_no")
        .agg(
            F.count("*").alias("tested"),
            F.expr("sum(mean * mean)").alias("tested_norm"),
            F.expr("sum(pow(share - mean, 2))").alias("squares"),
        )
        .join(squared_norms, "cluster_no")
        .withColumn("distance", F.expr(f"sqrt(squares + {untested_squares})"))
        .select("item_number", "line_count", "cluster_no", "distance")
    )


def _assign_clusters(frequencies: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Assign each item a ``cluster_no`` using k-means."""
    option_index = with_ordinal(
        frequencies.select("parent_segment").distinct(), "axis", ["parent_segment"]
    )
    if not (dimensions := option_index.count()):
        return frequencies.selectExpr("item_number", "0L AS cluster_no")
    # Match Spark's sparse vector schema so a JSON round trip can build the vector in the JVM.
    sparse_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(dimensions).alias("size"),
        collect_in_order("axis", "axis").alias("indices"),
        collect_in_order("share", "axis").alias("values"),
    )
    vector = F.from_json(F.to_json(F.array(sparse_struct)), ArrayType(VectorUDT()))[0]
    item_features = materialize(
        frequencies.join(option_index, "parent_segment")
        .groupBy("item_number")
        .agg(vector.alias("features"))
    )
    # The block solver fails when there are fewer distinct feature vectors than clusters.
    model = KMeans(k=clusters, seed=seed, maxIter=10, solver="row").fit(item_features)
    return materialize(
        model.transform(item_features).selectExpr(
            "item_number", "bigint(prediction) AS cluster_no"
        )
    )
