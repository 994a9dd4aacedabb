"""Structured Streaming jobs over the order extracts.

Each job reads an extract folder as a file stream, keeps its progress in a
checkpoint folder, and writes every micro-batch idempotently: a batch's
output goes to a folder named after its batch id, written only if that
folder has not been committed yet, so a batch replayed after a restart adds
nothing twice. State is either in the state store (seen line ids, exception
sums per order), which is checkpointed with the query, or in a table keyed by
order id that each batch updates (current orders, completeness of orders).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlet.functions import exprs as X
from martlet.sinks import keyed
from martlet.sinks import writers as W
from martlet.sources.current import current_order_headers
from martlet.sources.tables import SOURCE_SCHEMAS


def _stream(spark: SparkSession, path: str, table: str, max_files: int | None) -> DataFrame:
    """A file stream over ``path``: a folder that files arrive in, or one file.

    A single file is streamed as the only match of a name filter on its
    folder, since the file source watches folders.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if W.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _batch_writer(out_dir: str):
    """foreachBatch sink writing batch ``id`` under ``out_dir/batch=id`` once.

    Each attempt gets its own folder; a batch that already has a committed
    attempt (one with ``_SUCCESS``) is skipped when it is replayed.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if committed_attempt(spark, f"{out_dir}/batch={batch_id}") is not None:
            return
        df.write.mode("errorifexists").parquet(f"{out_dir}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    return write


def committed_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    for name in W.list_dirs(spark, batch_dir):
        if W.path_exists(spark, f"{batch_dir}/{name}/_SUCCESS"):
            return f"{batch_dir}/{name}"
    return None


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of every batch's committed attempt, with the batch id as ``batch``."""
    paths = []
    for name in W.list_dirs(spark, out_dir):
        if name.startswith("batch="):
            hit = committed_attempt(spark, f"{out_dir}/{name}")
            if hit is not None:
                paths.append(hit)
    return spark.read.option("basePath", out_dir).parquet(*paths).drop("attempt")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


LINE_COLUMNS = [f.name for f in SOURCE_SCHEMAS["sales_order_detail"].fields]


def line_rule_names(headers: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Adds ``rules``: the names of the line rules a streamed line breaks."""
    h = headers.select("sales_order_id").distinct().withColumn("_order", F.lit(True))
    p = products.select("product_id").withColumn("_product", F.lit(True))
    checked = lines.join(h, "sales_order_id", "left").join(p, "product_id", "left")
    broken = F.array_compact(F.array(
        F.when(F.col("order_qty") <= 0, F.lit("quantity")),
        F.when(F.col("unit_price") < F.lit(X.MONEY_CENT), F.lit("unit_price")),
        F.when((F.col("unit_price_discount") < 0) | (F.col("unit_price_discount") > F.lit(X.DISCOUNT_CAP)),
               F.lit("discount")),
        F.when(F.col("_order").isNull(), F.lit("order_fk")),
        F.when(F.col("_product").isNull(), F.lit("product_fk")),
    ))
    return checked.withColumn("rules", broken).drop("_order", "_product")


def streaming_line_ingest(spark: SparkSession, lines_path: str, headers: DataFrame, products: DataFrame,
                          target: str, max_files: int | None = None) -> DataFrame:
    """Ingest detail rows as they arrive: good lines once each, bad ones quarantined.

    Re-delivered copies are dropped by a streaming de-duplication on the
    line id, whose seen-ids state is checkpointed; headers and products are
    static reference tables joined to each batch. Good lines go to
    ``target/lines``, bad ones with their rule names to
    ``target/quarantine``. Returns the ingested line table.
    """
    stream = _stream(spark, lines_path, "sales_order_detail", max_files).dropDuplicates(["sales_order_detail_id"])

    def write(df: DataFrame, batch_id: int) -> None:
        checked = line_rule_names(headers, products, df).persist()
        try:
            good = checked.filter(F.size("rules") == 0).select(*LINE_COLUMNS)
            bad = checked.filter(F.size("rules") > 0).select(*LINE_COLUMNS, "rules")
            _batch_writer(f"{target}/lines")(good, batch_id)
            _batch_writer(f"{target}/quarantine")(bad, batch_id)
        finally:
            checked.unpersist()

    q = (stream.writeStream.foreachBatch(write)
         .option("checkpointLocation", f"{target}/_checkpoint")
         .trigger(availableNow=True).start())
    _run(q)
    return read_batches(spark, f"{target}/lines").drop("batch")


def _upserting(stream: DataFrame, target: str, fold, keys_per_part: int) -> None:
    """Run ``stream`` until its input is read, merging every batch into the table keyed by order at ``target/orders``."""

    def write(df: DataFrame, batch_id: int) -> None:
        batch = df.persist()
        try:
            keyed.upsert(f"{target}/orders", batch, batch_id, fold, "sales_order_id", keys_per_part)
        finally:
            batch.unpersist()

    _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{target}/_checkpoint").trigger(availableNow=True).start())


def streaming_header_upsert(spark: SparkSession, headers_path: str, target: str, max_files: int | None = None,
                            keys_per_part: int = keyed.KEYS_PER_PART) -> DataFrame:
    """Keep a current-orders table up to date from a stream of header rows.

    The table at ``target/orders`` is keyed by order id and always holds one row per order, the one with the highest
    revision that has arrived. A batch rewrites only the id ranges it has orders of, and no streaming state is kept.
    Reports read the table when its path is given as ``current_headers`` to ``read_sources``.
    """
    _upserting(_stream(spark, headers_path, "sales_order_header", max_files), target, current_order_headers, keys_per_part)
    return keyed.read_keyed_table(spark, f"{target}/orders")


def _order_state(rows: DataFrame) -> DataFrame:
    """One row per order from header and line events and earlier states: newest header, distinct lines, and what they mean."""
    total = F.aggregate("lines", F.lit(0).cast(X.LINE_TOTAL), lambda sum_, line: (sum_ + line["line_total"]).cast(X.LINE_TOTAL))
    state = (F.when(F.col("header").isNull(), "NoHeader").when(F.col("lines_count") == 0, "NoLines")
             .when(F.abs(F.col("header.sub_total") - F.col("lines_total")) <= F.lit(X.MONEY_CENT), "Complete").otherwise("Mismatch"))
    known = rows.groupBy("sales_order_id").agg(F.max("header").alias("header"), F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"))
    return known.withColumns({"lines_count": F.size("lines").cast("bigint"), "lines_total": total}).withColumn("state", state)


def streaming_order_completeness(spark: SparkSession, headers_path: str, lines_path: str, target: str, max_files: int | None = None,
                                 keys_per_part: int = keyed.KEYS_PER_PART) -> DataFrame:
    """Which orders are complete, off their subtotal, or lack their header or lines, as both stream in independently.

    Both streams feed one state per order, kept in a table keyed by order id: the newest header revision and the distinct
    lines so far. New rows are merged into it by rules that do not depend on order or repetition, so a line may come months
    before or after its header, and batches may be cut, repeated or restarted anywhere.
    """
    header = F.struct("revision_number", "sub_total")
    line = F.struct("sales_order_detail_id", "line_total")
    heads = _stream(spark, headers_path, "sales_order_header", max_files).select("sales_order_id", header.alias("header"))
    lines = _stream(spark, lines_path, "sales_order_detail", max_files).select("sales_order_id", F.array(line).alias("lines"))
    # Earlier states carry their columns back into the fold, which derives them anew.
    events = heads.unionByName(lines, allowMissingColumns=True)
    _upserting(events, target, _order_state, keys_per_part)
    return keyed.read_keyed_table(spark, f"{target}/orders").select(
        "sales_order_id", "state", "lines_count", "lines_total", F.col("header.sub_total").alias("sub_total"))


def streaming_daily_exception_trend(spark: SparkSession, lines_path: str, headers: DataFrame, products: DataFrame,
                                    target: str, max_files: int | None = None) -> DataFrame:
    """Per day and exception type, distinct orders and revenue as lines stream in.

    ``headers`` are the current order headers (one row per order, as
    ``Sources.headers`` gives them, folded or read from a maintained
    current-orders table). Lines are de-duplicated on their id, joined to
    those static headers and products, typed (price first, then a product ended by the order's
    date), and summed per (day, type, order) in the state store. Each batch
    appends the groups it changed; the result takes the latest sum per group
    and counts orders per day and type, so a line arriving weeks late still
    updates its day.
    """
    heads = headers.select("sales_order_id", "order_date")
    prods = products.select("product_id", "sell_end_date")
    stream = _stream(spark, lines_path, "sales_order_detail", max_files).dropDuplicates(["sales_order_detail_id"])
    typed = stream.join(heads, "sales_order_id", "inner").join(prods, "product_id", "inner")
    kind = (F.when(F.col("unit_price") <= 0, F.lit("NegativePrice"))
            .when(X.ended_by(F.col("sell_end_date"), F.col("order_date")), F.lit("DiscontinuedSKU")))
    per_order = (
        typed.select(F.to_date("order_date").alias("order_day"), kind.alias("exception_type"), "sales_order_id",
                     "line_total")
        .filter(F.col("exception_type").isNotNull())
        .groupBy("order_day", "exception_type", "sales_order_id")
        .agg(F.sum("line_total").cast(X.LINE_TOTAL).alias("revenue"))
    )
    q = (per_order.writeStream.outputMode("update")
         .foreachBatch(_batch_writer(f"{target}/changes"))
         .option("checkpointLocation", f"{target}/_checkpoint")
         .trigger(availableNow=True).start())
    _run(q)
    return read_daily_trend(spark, target)


def read_daily_trend(spark: SparkSession, target: str) -> DataFrame:
    """Latest per-order sums folded into the per-day, per-type trend."""
    from pyspark.sql import Window

    changes = read_batches(spark, f"{target}/changes")
    w = Window.partitionBy("order_day", "exception_type", "sales_order_id").orderBy(F.col("batch").desc())
    latest = changes.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return latest.groupBy("order_day", "exception_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast(X.LINE_TOTAL).alias("revenue_at_risk"),
    )
