"""Products bought together: companions of each product by shared orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.parsing import trim_space

COMPANIONS = 10


def order_products(lines: DataFrame) -> DataFrame:
    """Distinct ``product`` per order; titles that differ only in case or spacing are one product."""
    spaced = F.regexp_replace(F.lower("item_name"), r"[\s\p{Z}]+", " ")
    return lines.select("shop_id", "order_name", trim_space(spaced).alias("product")).distinct()


def bought_together(lines: DataFrame, companions: int = COMPANIONS) -> DataFrame:
    """Each product's top ``companions`` by orders that hold both, ties in code-point order.

    Every pair of an order is made once, in name order, and mirrored only after
    the pairs are counted, so the shuffles move half of them.
    """
    baskets = order_products(lines)
    pairs = (baskets.alias("a").join(baskets.alias("b"), ["shop_id", "order_name"])
             .where(F.col("a.product") < F.col("b.product"))
             .groupBy("shop_id", F.col("a.product").alias("first"), F.col("b.product").alias("second"))
             .agg(F.count(F.lit(1)).alias("orders_together")))
    both = F.array(F.struct(F.col("first").alias("product"), F.col("second").alias("companion")),
                   F.struct(F.col("second").alias("product"), F.col("first").alias("companion")))
    sided = pairs.select("shop_id", "orders_together", F.inline(both))
    sizes = baskets.groupBy("shop_id", "product").agg(F.count(F.lit(1)).alias("_orders"))
    shops = lines.groupBy("shop_id").agg(F.countDistinct("order_name").alias("_all"))
    ranked = Window.partitionBy("shop_id", "product").orderBy(F.col("orders_together").desc(), "companion")
    top = sided.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= companions)
    others = sizes.select("shop_id", F.col("product").alias("companion"), F.col("_orders").alias("_others"))
    together = F.col("orders_together").cast("double")
    return (top.join(sizes, ["shop_id", "product"]).join(others, ["shop_id", "companion"]).join(shops, "shop_id")
            .select("shop_id", "product", "rank", "companion", "orders_together",
                    (together / F.col("_orders")).alias("confidence"),
                    (together * F.col("_all") / (F.col("_orders").cast("double") * F.col("_others"))).alias("lift")))
