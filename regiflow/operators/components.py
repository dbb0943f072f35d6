"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiflow.session import work_dir


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and the node itself.

    ``larger_only``: the neighbours above the node (a large star), else those below it (a small star).
    The minimum is aggregated before the shuffle, so a hub's neighbours never meet in one task.
    """
    both = edges if not larger_only else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = both.join(least, "a")
    if larger_only:
        return linked.where("b > a and b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Each node ``a`` of the links ``a``-``b`` with the smallest node of its component as ``b``, but for that node itself.

    Nodes may be of any type that has an order. Links to itself, repeated and reversed links are allowed. Every pass is
    written to the shared folder; the passes needed grow with the logarithm of
    the longest path.
    """
    spark = edges.sparkSession
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    schema = edges.schema
    while True:
        path = work_dir(spark, "components")
        edges.write.parquet(path)
        edges = spark.read.schema(schema).parquet(path)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.crc32(F.concat_ws(",", "a", "b")))).first()
        if now == before or not now[0]:
            return edges
        before = now
        edges = _to_smallest(_to_smallest(edges, larger_only=True), larger_only=False)
