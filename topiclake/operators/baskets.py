"""Products that the same users order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1000


def bought_together(orders: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair of products that some user ordered both of, with the strength of the pair.

    ``orders`` holds user_id and product_id; orders without either are left out. A user with
    many products is cut into blocks of about ``block`` products, and each pair of blocks is a
    task of its own, so that no task meets all products of a heavy user.
    """
    held = orders.select("user_id", "product_id").dropna().distinct()
    users = held.select("user_id").distinct().count()
    sizes = held.groupBy("user_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    rows = held.join(sizes, "user_id").withColumn("block", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = rows.withColumn("other", others).select(
        "user_id", "product_id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    one = met.withColumnsRenamed({"product_id": "product_a", "block": "block_a"})
    two = met.withColumnsRenamed({"product_id": "product_b", "block": "block_b"})
    # Two products of one block meet only where the block is paired with itself.
    apart = (F.col("block_a") != F.col("block_b")) | (F.col("low") == F.col("high"))
    both = (one.join(two, ["user_id", "low", "high"]).where((F.col("product_a") < F.col("product_b")) & apart)
            .groupBy("product_a", "product_b").agg(F.count("*").alias("users_both")))
    each = held.groupBy("product_id").agg(F.count("*").alias("users"))
    for side in "ab":
        both = both.join(each.withColumnsRenamed({"product_id": f"product_{side}", "users": f"users_{side}"}), f"product_{side}")
    lift = F.col("users_both").cast("double") * users / (F.col("users_a").cast("double") * F.col("users_b"))
    return both.select("product_a", "product_b", "users_both", "users_a", "users_b", lift.alias("lift"))


# Reference SQL (DuckDB dialect) over a view ``held`` of distinct (user_id, product_id); the tests compare.
BOUGHT_TOGETHER_SQL = """
WITH n AS (SELECT product_id, count(*) AS users FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS users_both,
       any_value(x.users) AS users_a, any_value(y.users) AS users_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT user_id) FROM held) / (any_value(x.users)::DOUBLE * any_value(y.users)) AS lift
FROM held a JOIN held b ON a.user_id = b.user_id AND encode(a.product_id) < encode(b.product_id)
JOIN n x ON x.product_id = a.product_id JOIN n y ON y.product_id = b.product_id
GROUP BY ALL
"""
