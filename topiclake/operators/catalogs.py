"""Product and user catalogs from stored service responses.

A valid snapshot is a 200 response whose body is one JSON array.  Snapshot
rows are merged into current tables that are stored in hash buckets of the
id; a merge rewrites only the buckets its ids fall in, and applying the same
snapshots twice leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topiclake.functions import jsonval as J
from topiclake.sources.tables import path_exists

BUCKETS = 16
_PLAIN_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"


def parse_snapshots(snapshots: DataFrame, service: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(element rows, valid snapshots, rejected snapshots with reason) of one service.

    A ``_v`` column already holding the parsed body (see ``parsed_snapshots``)
    is used as is.
    """
    snaps = snapshots.where(F.col("service") == service)
    if "_v" not in snaps.columns:
        snaps = snaps.withColumn("_v", J.json_value(F.col("body")))
    checked = snaps.withColumn(
        "reason",
        F.when(F.col("status") != 200, F.concat(F.lit("status_"), F.col("status").cast("string")))
        .when(F.col("body").isNull(), F.lit("null_body"))
        .when(F.col("_v").isNull(), F.lit("malformed_json"))
        .when(~J.is_array(F.col("_v")), F.lit("not_array")))
    valid = checked.where(F.col("reason").isNull())
    rejected = checked.where(F.col("reason").isNotNull()).select("snapshot_id", "fetched_at", "status", "reason")
    elems = valid.select("snapshot_id", "fetched_at", F.posexplode(
        F.call_function("try_variant_get", F.col("_v"), F.lit("$"), F.lit("array<variant>"))).alias("pos", "_e"))
    elems = elems.where(J.is_object(F.col("_e")))
    return elems, valid.select("snapshot_id", "fetched_at"), rejected


def parsed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots with their body parsed once into ``_v``, for several catalog jobs to share."""
    return snapshots.withColumn("_v", J.json_value(F.col("body")))


def _price(e: Column) -> Column:
    text = J.member_string(e, "price")
    return F.coalesce(J.member_number(e, "price"),
                      F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double")))


def product_rows(snapshots: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    elems, valid, rejected = parse_snapshots(snapshots, "product-service")
    rows = elems.select("snapshot_id", "fetched_at", F.col("pos").cast("int"),
                        J.member_string(F.col("_e"), "id").alias("id"),
                        J.member_string(F.col("_e"), "name").alias("name"), _price(F.col("_e")).alias("price"))
    return rows, valid, rejected


def user_rows(snapshots: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    elems, valid, rejected = parse_snapshots(snapshots, "user-service")
    rows = elems.select("snapshot_id", "fetched_at", F.col("pos").cast("int"),
                        J.member_string(F.col("_e"), "id").alias("id"),
                        J.member_string(F.col("_e"), "name").alias("name"))
    return rows, valid, rejected


def listings(rows: DataFrame) -> DataFrame:
    """Rows with an id, one per (snapshot, id): a repeated id keeps its greatest pos."""
    return (rows.where(F.col("id").isNotNull()).groupBy("snapshot_id", "fetched_at", "id")
            .agg(F.max_by(F.struct(*[c for c in rows.columns if c not in ("snapshot_id", "fetched_at", "id", "pos")]),
                          F.col("pos")).alias("_r"))
            .select("snapshot_id", "fetched_at", "id", "_r.*"))


class CatalogTable:
    """A current-state table keyed by id, merged snapshot batch by snapshot batch.

    Stored per id: the fields of the last listing, first_seen and last_seen,
    and name bounds for rename detection.  The time of the latest valid
    snapshot applied is kept beside it; ``deleted`` is derived from it.
    """

    def __init__(self, spark: SparkSession, path: str, fields: list[str]):
        self.spark, self.path, self.fields = spark, path.rstrip("/"), fields

    @property
    def rows_path(self) -> str:
        return f"{self.path}/rows"

    @property
    def as_of_path(self) -> str:
        return f"{self.path}/as_of"

    def state(self) -> DataFrame | None:
        if not path_exists(self.spark, self.rows_path):
            return None
        return self.spark.read.parquet(self.rows_path)

    def as_of(self):
        if not path_exists(self.spark, self.as_of_path):
            return None
        return self.spark.read.parquet(self.as_of_path).first()["as_of"]

    def merge(self, batch: DataFrame, batch_snapshots: DataFrame) -> None:
        """Apply listings of a batch of valid snapshots."""
        last = F.struct("fetched_at", "snapshot_id")
        fresh = batch.groupBy("id").agg(
            F.max_by(F.struct(*self.fields), last).alias("_f"),
            F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
            F.min("name").alias("_name_min"), F.max("name").alias("_name_max"),
            F.max(F.col("name").isNull().cast("int")).alias("_name_null"),
            F.max(F.col("name").isNotNull().cast("int")).alias("_name_set"),
        ).select("id", "_f.*", "first_seen", "last_seen", "_name_min", "_name_max", "_name_null", "_name_set")
        fresh = fresh.withColumn("_bucket", F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int"))
        old = self.state()
        if old is None:
            merged = fresh
        else:
            touched = fresh.select("_bucket").distinct()
            old = old.join(touched, "_bucket", "left_semi")
            o, f = old.alias("o"), fresh.alias("f")
            j = o.join(f, ["_bucket", "id"], "full_outer")
            newer = F.col("o.last_seen").isNull() | (F.col("f.last_seen") > F.col("o.last_seen"))
            pick = lambda c: F.when(newer, F.col(f"f.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
            either = lambda fn, c: fn(F.col(f"o.{c}"), F.col(f"f.{c}")).alias(c)
            merged = j.select(
                "_bucket", "id", *[pick(c) for c in self.fields],
                F.least(F.col("o.first_seen"), F.col("f.first_seen")).alias("first_seen"),
                F.greatest(F.col("o.last_seen"), F.col("f.last_seen")).alias("last_seen"),
                either(F.least, "_name_min"), either(F.greatest, "_name_max"),
                either(F.greatest, "_name_null"), either(F.greatest, "_name_set"))
        # Materialize before overwriting the buckets the batch touched.
        merged = merged.checkpoint()
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(self.rows_path)
        latest = batch_snapshots.agg(F.max("fetched_at").alias("as_of")).first()["as_of"]
        prev = self.as_of()
        as_of = max(x for x in (latest, prev) if x is not None) if (latest or prev) else None
        self.spark.createDataFrame([(as_of,)], "as_of timestamp").write.mode("overwrite").parquet(self.as_of_path)

    def current(self) -> DataFrame:
        """The merged rows; none before any valid snapshot was merged."""
        st = self.state()
        if st is None:
            kinds = ", ".join(f"{c} {'double' if c == 'price' else 'string'}" for c in self.fields)
            return self.spark.createDataFrame([], f"id string, {kinds}, first_seen timestamp, last_seen timestamp, "
                                                  "deleted boolean, renamed boolean")
        as_of = self.as_of()
        renamed = ((F.col("_name_min") != F.col("_name_max")) | ((F.col("_name_null") == 1) & (F.col("_name_set") == 1)))
        return st.select("id", *self.fields, "first_seen", "last_seen",
                         (F.col("last_seen") < F.lit(as_of).cast("timestamp")).alias("deleted"),
                         F.coalesce(renamed, F.lit(False)).alias("renamed"))


def apply_in_batches(table: CatalogTable, rows: DataFrame, valid: DataFrame, batches: int = 2) -> None:
    """Merge snapshots in consecutive time ranges of equal length."""
    # Snapshots are parsed and de-duplicated once; each merge reads the result.
    lst, valid = listings(rows).checkpoint(), valid.checkpoint()
    at = F.unix_micros("fetched_at")
    first, last = valid.agg(F.min(at), F.max(at)).first()
    if first is None:
        return
    part = F.floor((at - first) * batches / (last - first + 1))
    for n in range(batches):
        if not valid.where(part == n).isEmpty():
            table.merge(lst.where(part == n), valid.where(part == n))


def price_history(rows: DataFrame, valid: DataFrame) -> DataFrame:
    """Validity periods of each product's price across consecutive valid snapshots."""
    # Valid snapshots are few (one per fetch), so one ordered numbering is cheap.
    snaps = valid.select("snapshot_id", "fetched_at").withColumn(
        "seq", F.row_number().over(Window.orderBy("fetched_at", "snapshot_id")))
    lst = listings(rows).join(snaps.select("snapshot_id", "seq"), "snapshot_id")
    w = Window.partitionBy("id").orderBy("seq")
    starts = lst.withColumn("_prev_seq", F.lag("seq").over(w)).withColumn("_prev_price", F.lag("price").over(w))
    new_period = (F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq") - 1)
                  | ~F.col("price").eqNullSafe(F.col("_prev_price")))
    periods = starts.withColumn("_p", F.sum(new_period.cast("int")).over(w))
    per = periods.groupBy("id", "_p").agg(F.first("price").alias("price"), F.min("fetched_at").alias("valid_from"),
                                          F.max("seq").alias("_last"))
    nxt = snaps.select((F.col("seq") - 1).alias("_last"), F.col("fetched_at").alias("valid_to"))
    return per.join(nxt, "_last", "left").select("id", "price", "valid_from", "valid_to")


def catalog_versions(rows: DataFrame, valid: DataFrame, until) -> tuple[DataFrame, DataFrame]:
    """(snapshot validity intervals listed per day, listings) for as-of lookups.

    Each interval runs from a snapshot to the next one; the last stays open
    and is listed up to ``until`` (the latest time to be looked up).
    """
    w = Window.orderBy("fetched_at", "snapshot_id")
    spans = valid.select("snapshot_id", F.col("fetched_at").alias("valid_from"),
                         F.lead("fetched_at").over(w).alias("valid_to"))
    end = F.coalesce(F.col("valid_to"), F.greatest(F.col("valid_from"), F.lit(until).cast("timestamp")))
    spans = spans.withColumn("_day", F.explode(F.sequence(F.to_date("valid_from"), F.to_date(end))))
    return spans, listings(rows)


def as_of_lookup(df: DataFrame, ts: str, key: str, spans: DataFrame, lst: DataFrame,
                 fields: dict[str, str]) -> DataFrame:
    """Add catalog fields of ``key`` from the latest valid snapshot at or before ``ts``.

    An equi-join on the day finds the few intervals of that day; the time
    condition picks the one holding ``ts``.  Rows before the first snapshot
    keep null fields.
    """
    d = df.withColumn("_day", F.to_date(ts))
    sp = spans.select(F.col("_day").alias("_sday"), F.col("snapshot_id").alias("_snap"),
                      F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    cond = ((F.col("_day") == F.col("_sday")) & (F.col(ts) >= F.col("_from"))
            & (F.col("_to").isNull() | (F.col(ts) < F.col("_to"))))
    picked = d.join(sp, cond, "left").select(*df.columns, "_snap")
    lk = lst.select(F.col("snapshot_id").alias("_lsnap"), F.col("id").alias("_lid"),
                    *[F.col(src).alias(dst) for src, dst in fields.items()])
    out = picked.join(lk, (F.col("_snap") == F.col("_lsnap")) & (F.col(key) == F.col("_lid")), "left")
    return out.select(*df.columns, *[F.col(dst) for dst in fields.values()])
