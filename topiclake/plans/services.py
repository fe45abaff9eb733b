"""Shop and catalog jobs: service responses, order intake, enrichment, revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiclake.functions import jsonval as J
from topiclake.operators import baskets
from topiclake.operators import catalogs as C
from topiclake.operators.ordered import previous_row
from topiclake.operators.profile import deduplicated
from topiclake.operators.publish import publish
from topiclake.session import job_dir
from topiclake.sources.store import TopicStore
from topiclake.sources.tables import read_log, read_table


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_snapshots")


def catalog_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product rows of the product service's array responses; bad responses quarantined."""
    root = job_dir(spark, "catalog_products")
    rows, _, rejected = C.product_rows(_snapshots(spark, folder))
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    return rows


def catalog_users(spark: SparkSession, folder: str) -> DataFrame:
    """User rows of the user service's array responses; bad responses quarantined."""
    root = job_dir(spark, "catalog_users")
    rows, _, rejected = C.user_rows(_snapshots(spark, folder))
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    return rows


def _product_table(spark: SparkSession, folder: str) -> C.CatalogTable:
    rows, valid, _ = C.product_rows(_snapshots(spark, folder))
    table = C.CatalogTable(spark, f"{job_dir(spark, 'products')}", ["name", "price"])
    C.apply_in_batches(table, rows, valid)
    return table


def product_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current products merged snapshot batch by batch, with deletions and revivals."""
    return _product_table(spark, folder).current().drop("renamed")


def user_directory_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current users merged snapshot batch by batch, with a rename flag."""
    rows, valid, _ = C.user_rows(_snapshots(spark, folder))
    table = C.CatalogTable(spark, f"{job_dir(spark, 'users')}", ["name"])
    C.apply_in_batches(table, rows, valid)
    return table.current()


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per period in which a product's price stayed the same."""
    root = job_dir(spark, "product_price_history")
    rows, valid, _ = C.product_rows(_snapshots(spark, folder))
    C.price_history(rows, valid).write.mode("overwrite").parquet(f"{root}/history")
    return spark.read.parquet(f"{root}/history")


def catalog_export(spark: SparkSession, folder: str) -> DataFrame:
    """The current products written back as one JSON array text file."""
    current = _product_table(spark, folder).current().where(~F.col("deleted"))
    as_int = F.col("id").try_cast("bigint")
    obj = F.to_json(F.struct("id", "name", "price"), {"ignoreNullFields": "false"})
    ordered = current.select(as_int.isNull().cast("int").alias("_k1"), as_int.alias("_k2"),
                             F.col("id").alias("_k3"), obj.alias("_j"))
    rn = F.row_number().over(Window.orderBy("_k1", "_k2", "_k3"))
    lines = ordered.select(F.lit(1).alias("_part"), rn.alias("_rn"),
                           F.when(rn == 1, F.col("_j")).otherwise(F.concat(F.lit(","), F.col("_j"))).alias("value"))
    frame = spark.createDataFrame([(0, 0, "["), (2, 0, "]")], "_part int, _rn int, value string")
    path = f"{job_dir(spark, 'catalog_export')}/products.json"
    # The array is one file, so it is written by one task.
    (lines.unionByName(frame).coalesce(1).sortWithinPartitions("_part", "_rn").select("value")
     .write.mode("overwrite").text(path))
    return spark.read.text(path, wholetext=True).select(F.col("value").alias("body"))


def _shop_orders(spark: SparkSession, folder: str) -> DataFrame:
    return shop_order_rows(read_log(spark, folder))


def shop_order_rows(log: DataFrame) -> DataFrame:
    """Records of 'orders' holding a JSON object with a productId or userId member."""
    recs = log.where(F.col("topic") == "orders")
    obj = J.json_object(J.utf8_text("value"))
    o = F.col("_o")
    has = J.member(o, "productId").isNotNull() | J.member(o, "userId").isNotNull()
    fields = F.struct(J.member_text(o, "productId").alias("product_id"),
                      J.member_text(o, "userId").alias("user_id"),
                      J.member_integer(o, "quantity").alias("quantity"))
    # The object is parsed once per record; a generator keeps the filter
    # from being pushed below the parse and repeating it.
    parsed = recs.select("partition", "offset", "timestamp", "key", "value", obj.alias("_o"))
    kept = parsed.select("partition", "offset", "timestamp", "key", "value", F.inline(
        F.when(o.isNotNull() & has, F.array(fields)).otherwise(F.array().cast(
            "array<struct<product_id:string,user_id:string,quantity:bigint>>"))))
    return kept


def catalog_lookups(snapshots: DataFrame, until) -> tuple[DataFrame, ...]:
    """Validity spans and listings of the product and user catalogs.

    The catalogs are service responses, bounded by the catalog size and the
    fetch schedule rather than by the log, so they are parsed once and
    checkpointed for the lookups.
    """
    # Bodies are parsed once and kept for the four lookups built from them.
    parsed = C.parsed_snapshots(snapshots).persist()
    p_rows, p_valid, _ = C.product_rows(parsed)
    u_rows, u_valid, _ = C.user_rows(parsed)
    p_spans, p_lst = C.catalog_versions(p_rows, p_valid, until)
    u_spans, u_lst = C.catalog_versions(u_rows, u_valid, until)
    out = tuple(df.checkpoint() for df in (p_spans, p_lst, u_spans, u_lst))
    parsed.unpersist()
    return out


def enrich_with(orders: DataFrame, lookups: tuple[DataFrame, ...]) -> DataFrame:
    """Product name and price, user name and total for shop order rows."""
    p_spans, p_lst, u_spans, u_lst = lookups
    out = C.as_of_lookup(orders, "timestamp", "product_id", p_spans, p_lst,
                         {"name": "product_name", "price": "price"})
    out = C.as_of_lookup(out, "timestamp", "user_id", u_spans, u_lst, {"name": "user_name"})
    total = (F.col("price").try_cast("decimal(18,2)") * F.col("quantity").try_cast("decimal(20,0)"))
    return out.withColumn("total", total.try_cast("decimal(18,2)"))


def enrich(spark: SparkSession, folder: str, orders: DataFrame) -> DataFrame:
    """Enrich shop order rows against the catalogs stored in ``folder``."""
    until = read_log(spark, folder).where(F.col("topic") == "orders").agg(F.max("timestamp")).first()[0]
    return enrich_with(orders, catalog_lookups(_snapshots(spark, folder), until))


ENRICHED = ["partition", "offset", "product_id", "user_id", "quantity", "product_name", "price", "user_name", "total"]


def order_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Shop orders with product name, price, user name and total as of their time."""
    return enrich(spark, folder, _shop_orders(spark, folder)).select(*ENRICHED)


def shop_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per product and day, after removing retried copies."""
    kept = deduplicated(read_log(spark, folder).where(F.col("topic") == "orders")).select("partition", "offset")
    e = enrich(spark, folder, _shop_orders(spark, folder).join(kept, ["partition", "offset"], "left_semi"))
    return e.groupBy(F.to_date("timestamp").alias("day"), "product_id").agg(
        F.max_by("product_name", F.struct("timestamp", "offset")).alias("product_name"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("units"),
        F.sum(F.coalesce("total", F.lit(0).cast("decimal(18,2)"))).cast("decimal(18,2)").alias("revenue"),
        F.sum(F.col("product_name").isNull().cast("int")).cast("bigint").alias("unknown"))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that the same users order, for recommendations; retried copies count once."""
    kept = deduplicated(read_log(spark, folder).where(F.col("topic") == "orders"))
    return baskets.bought_together(shop_order_rows(kept))


def judged_requests(requests: DataFrame) -> DataFrame:
    """(request_id, received_at, accepted, body, reason) of POST /orders requests.

    ``body`` is what an accepted request stores, ``reason`` why another one is rejected.
    """
    media = F.lower(F.trim(F.split(F.coalesce("content_type", F.lit("")), ";")[0]))
    skip_body = (media != "application/json") | F.col("body").isNull() | (F.col("body") == "")
    parsed = requests.select("request_id", "received_at", "body", skip_body.alias("_skip"), J.json_value(F.col("body")).alias("_v"))
    return parsed.select(
        "request_id", "received_at",
        (F.col("_skip") | F.coalesce(J.is_object(F.col("_v")) | J.is_array(F.col("_v")), F.lit(False)))
        .alias("accepted"),
        F.when(F.col("_skip"), F.lit("{}")).otherwise(J.ordered_json(F.col("body"), F.col("_v"))).alias("body"),
        F.when(F.col("_v").isNull(), F.lit("malformed_json")).otherwise(F.lit("not_object_or_array")).alias("reason"))


def shop_order_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Landed POST /orders requests forwarded, unvalidated and keyless, to a new orders topic."""
    decided = judged_requests(read_table(spark, folder, "order_requests"))
    root = job_dir(spark, "shop_order_intake")
    decided.where(~F.col("accepted")).select("request_id", "reason").write.mode(
        "overwrite").parquet(f"{root}/rejected")
    store = TopicStore(spark, root)
    receipts = publish(store, decided.where(F.col("accepted")), "orders", 1, ["received_at", "request_id"],
                       value=F.col("body"), keyless=F.lit(0))
    stored = store.read("orders").select("offset", F.col("value").cast("string").alias("value"))
    acc = receipts.join(stored, "offset").select("request_id", F.lit(True).alias("accepted"), "offset", "value")
    rej = decided.where(~F.col("accepted")).select("request_id", F.lit(False).alias("accepted"),
                                                  F.lit(None).cast("bigint").alias("offset"),
                                                  F.lit(None).cast("string").alias("value"))
    return acc.unionByName(rej)


def order_request_retries(spark: SparkSession, folder: str, window_seconds: float = 10.0) -> DataFrame:
    """Requests repeating the exact body of a request received shortly before."""
    req = read_table(spark, folder, "order_requests").where(F.col("body").isNotNull() & (F.col("body") != ""))
    req = req.select("request_id", "received_at", "body")
    # Minute chunks split a hot body's requests over many tasks.
    prev = previous_row(req, ["body"], ["received_at", "request_id"], F.floor(F.unix_seconds("received_at") / 60),
                        ["request_id", "received_at"])
    gap = F.unix_micros("received_at") - F.unix_micros("prev_received_at")
    return (prev.where(F.col("prev_request_id").isNotNull()).withColumn("gap_us", gap)
            .where(F.col("gap_us") <= F.lit(int(window_seconds * 1_000_000)))
            .select("request_id", F.col("prev_request_id").alias("previous_request_id"), "gap_us"))


# Reference SQL (DuckDB dialect) for the resend finder; the tests compare.
ORDER_REQUEST_RETRIES_SQL = """
WITH r AS (SELECT request_id, received_at, body FROM order_requests WHERE body IS NOT NULL AND body <> ''),
l AS (SELECT request_id, received_at,
             lag(request_id) OVER w AS prev_id, lag(received_at) OVER w AS prev_at
      FROM r WINDOW w AS (PARTITION BY body ORDER BY received_at NULLS FIRST, request_id NULLS FIRST))
SELECT request_id, prev_id AS previous_request_id, epoch_us(received_at) - epoch_us(prev_at) AS gap_us
FROM l WHERE prev_id IS NOT NULL AND epoch_us(received_at) - epoch_us(prev_at) <= 10000000
"""
