"""Products that are bought together.

Job
---
``bought_together``  for each product, the products most often found beside it in one
                     checkout, more often than chance.

A basket is one row with the sorted array of its products.  Its pairs are formed between
blocks of that array, so a basket with thousands of products is spread over many tasks
instead of holding up one.  Only pairs in rising order are counted (before the shuffle as
well), and each count then serves both products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deckhand.operators.membership import bounded_broadcast
from deckhand.session import shared_dir
from deckhand.sources import Tables

TOP_PRODUCTS = 10
# Products of a basket that are paired in one go.
BLOCK = 256


def completed_baskets(t: Tables) -> DataFrame:
    """``products`` of each completed checkout, every product once, in rising order."""
    completed = t.checkouts.filter("is_complete").select(F.col("id").alias("order_id"))
    return (t.order_items.select("order_id", "product_id").join(completed, "order_id", "left_semi")
            .groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products")).select("products"))


def pair_counts(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """``low, high, orders_together`` for every two products that share a basket."""
    blocks = F.ceil(F.size("products") / block).cast("int")

    def part(number: str) -> F.Column:
        return F.slice("products", F.col(number) * block + 1, block)

    small = baskets.filter(F.size("products").between(2, block)).select(
        F.col("products").alias("left"), F.col("products").alias("right"))
    # First a row for each block, dealt anew, then one for each later block beside it.
    large = (baskets.filter(F.size("products") > block)
             .select("products", blocks.alias("blocks"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("i"))
             .repartition(F.xxhash64("products"), "i")
             .select("products", "i", F.explode(F.sequence(F.col("i"), F.col("blocks") - 1)).alias("j"))
             .select(part("i").alias("left"), part("j").alias("right")))
    return (small.unionByName(large)
            .select(F.explode("left").alias("low"), "right")
            .select("low", F.explode("right").alias("high"))
            .filter("low < high")
            .groupBy("low", "high").agg(F.count("*").alias("orders_together")))


def bought_together(t: Tables, k: int = TOP_PRODUCTS) -> DataFrame:
    """The ``k`` products most often bought with each one, with confidence and lift.

    Only pairs that occur more often than chance (lift above 1) are listed, by the number of
    baskets with both, then by lift, then by product id.
    """
    shared_dir(t.spark)
    # Read three times: for all baskets, for those of each product, and for pairs.
    baskets = completed_baskets(t).checkpoint()
    total = baskets.count()
    sizes = bounded_broadcast(baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(
        F.count("*").alias("baskets")))
    counts = (pair_counts(baskets)
              .join(sizes.select(F.col("product_id").alias("low"), F.col("baskets").alias("low_baskets")), "low")
              .join(sizes.select(F.col("product_id").alias("high"), F.col("baskets").alias("high_baskets")), "high"))
    # Whole numbers, so that a lift of exactly 1 is told from one just above.
    wide = "decimal(19,0)"
    together = F.col("orders_together").cast(wide) * F.lit(total).cast(wide)
    by_chance = F.col("low_baskets").cast(wide) * F.col("high_baskets").cast(wide)
    lifted = counts.filter(together > by_chance).withColumn("lift", together.cast("double") / by_chance.cast("double"))
    both = lifted.select(F.inline(F.array(*(
        F.struct(F.col(one).alias("product_id"), F.col(other).alias("other_product_id"), "orders_together",
                 (F.col("orders_together") / F.col(f"{one}_baskets")).alias("confidence"), "lift",
                 F.col(f"{other}_baskets").alias("other_baskets"))
        for one, other in (("low", "high"), ("high", "low"))))))
    # Of pairs with equal counts, the rarer partner has the higher lift.
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "other_baskets", "other_product_id")
    return (both.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("product_id", "rank", "other_product_id", "orders_together", "confidence", "lift"))


def run_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return bought_together(Tables(spark, root))


BOUGHT_TOGETHER_SQL = """
WITH basket AS (
  SELECT DISTINCT i.order_id, i.product_id
  FROM order_items i JOIN checkouts c ON c.id = i.order_id WHERE c.is_complete
), held AS (SELECT product_id, count(*) AS n FROM basket GROUP BY product_id),
total AS (SELECT count(DISTINCT order_id) AS n FROM basket),
pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS together
  FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id
), ranked AS (
  SELECT p.*, x.n AS nx, y.n AS ny, total.n AS n, row_number() OVER (
    PARTITION BY p.product_id ORDER BY p.together DESC, y.n, p.other_product_id) AS place
  FROM pairs p JOIN held x ON x.product_id = p.product_id JOIN held y ON y.product_id = p.other_product_id, total
  WHERE CAST(p.together AS HUGEINT) * total.n > CAST(x.n AS HUGEINT) * y.n
)
SELECT product_id, CAST(place AS INTEGER) AS rank, other_product_id, together AS orders_together,
  together / nx AS confidence, CAST(together AS DOUBLE) * n / (CAST(nx AS DOUBLE) * ny) AS lift
FROM ranked WHERE place <= 10
"""
