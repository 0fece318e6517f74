"""Graphs derived from the order tables.

* Order chain: orders are vertices; within a customer (NULL customers form one
  group), orders sorted by date then key, and each order links to the previous
  one when it is at most 365 days later.  It has many components, isolated orders
  and paths far longer than five links.
* Order-part graph: ``2 * l_orderkey`` and ``2 * l_partkey + 1`` are vertices and each
  lineitem row links its order to its part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_chain_edges(orders: DataFrame) -> DataFrame:
    """Undirected order-chain links as ``(src, dst)``, one row per link.

    Orders without a date link to nothing.  Orders of one customer and day follow each
    other by key.  Between days, the first order of a day follows the last of the
    customer's day before, so the window over a customer has one row per day, whatever
    the number of orders.
    """
    dated = orders.where("o_orderdate IS NOT NULL").select("o_custkey", "o_orderdate", "o_orderkey")
    within = Window.partitionBy("o_custkey", "o_orderdate").orderBy("o_orderkey")
    same_day = dated.select(F.col("o_orderkey").alias("src"), F.lag("o_orderkey").over(within).alias("dst"))
    days = dated.groupBy("o_custkey", "o_orderdate").agg(F.min("o_orderkey").alias("first"), F.max("o_orderkey").alias("last"))
    by_day = Window.partitionBy("o_custkey").orderBy("o_orderdate")
    days = days.withColumn("before", F.lag(F.struct("o_orderdate", "last")).over(by_day))
    near = days.where(F.col("o_orderdate") <= F.col("before.o_orderdate") + F.expr("INTERVAL 365 DAYS"))
    return same_day.where("dst IS NOT NULL").union(near.select(F.col("first").alias("src"), F.col("before.last").alias("dst")))


def order_vertices(orders: DataFrame) -> DataFrame:
    return orders.select(F.col("o_orderkey").alias("vid")).where(F.col("vid").isNotNull()).distinct()


def order_part_edges(lineitem: DataFrame) -> DataFrame:
    return lineitem.where(F.col("l_partkey").isNotNull()).select(
        (F.col("l_orderkey") * 2).alias("src"), (F.col("l_partkey") * 2 + 1).alias("dst")
    )


def order_part_vertices(lineitem: DataFrame) -> DataFrame:
    return (
        lineitem.select(F.explode(F.array(F.col("l_orderkey") * 2, F.col("l_partkey") * 2 + 1)).alias("vid"))
        .where(F.col("vid").isNotNull())
        .distinct()
    )
