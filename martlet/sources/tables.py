"""The raw source extracts: their declared schemas and how to read them.

Each source table is one Parquet dataset named after the table inside a
folder. ``Sources`` bundles lazy DataFrames over them; nothing is scanned
until an operator's result is acted on, and Catalyst prunes every scan to
the columns the operator uses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_T = {
    "long": LongType(),
    "int": IntegerType(),
    "short": ShortType(),
    "bool": BooleanType(),
    "str": StringType(),
    "ts": TimestampNTZType(),
    "money": DecimalType(19, 4),
    "disc": DecimalType(5, 4),
    "line": DecimalType(38, 6),
    "rate": DecimalType(10, 4),
    "weight": DecimalType(8, 2),
    "share": DecimalType(4, 3),
    "amount": DecimalType(38, 7),
}


def table_schema(spec: str) -> StructType:
    """``"name type, name type?"``; a trailing ``?`` marks a nullable column."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        nullable = kind.endswith("?")
        fields.append(StructField(name, _T[kind.rstrip("?")], nullable))
    return StructType(fields)


# Declared columns of every source table; NOT NULL where no ``?`` follows.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "sales_order_header": table_schema(
        "sales_order_id long, revision_number short, order_date ts, due_date ts, ship_date ts?, "
        "status short?, online_order_flag bool, sales_order_number str, purchase_order_number str?, "
        "account_number str, customer_id long, territory_id int?, bill_to_address_id long, "
        "ship_to_address_id long?, ship_method_id int, sub_total money, tax_amt money, freight money, "
        "total_due money, comment str?, modified_date ts"
    ),
    "sales_order_detail": table_schema(
        "sales_order_id long, sales_order_detail_id long, carrier_tracking_number str?, order_qty int, "
        "product_id long, special_offer_id int, unit_price money, unit_price_discount disc, "
        "line_total line, modified_date ts"
    ),
    "sales_customer": table_schema(
        "customer_id long, person_id long?, store_id long?, territory_id int?, account_number str, modified_date ts"
    ),
    "person": table_schema(
        "business_entity_id long, person_type str, title str?, first_name str?, middle_name str?, "
        "last_name str?, suffix str?, email_promotion int, modified_date ts"
    ),
    "retail_store": table_schema(
        "business_entity_id long, name str, sales_person_id long?, demographics str?, modified_date ts"
    ),
    "address": table_schema(
        "address_id long, address_line1 str, address_line2 str?, city str, state_province_id int, "
        "postal_code str, modified_date ts"
    ),
    "product": table_schema(
        "product_id long, name str, product_number str, make_flag bool, finished_goods_flag bool, color str?, "
        "safety_stock_level short, reorder_point short, standard_cost money, list_price money, size str?, "
        "weight weight?, days_to_manufacture int, product_line str?, product_subcategory_id int?, "
        "sell_start_date ts?, sell_end_date ts?, discontinued_date ts?, modified_date ts"
    ),
    "special_offer": table_schema(
        "special_offer_id int, description str?, discount_pct rate, type str, category str?, start_date ts, "
        "end_date ts, min_qty int, max_qty int?, modified_date ts"
    ),
    "sales_territory": table_schema(
        "territory_id int, name str, country_region_code str, territory_group str, sales_ytd money, modified_date ts"
    ),
    "state_province": table_schema(
        "state_province_id int, state_province_code str, country_region_code str, "
        "is_only_state_province_flag bool, name str, territory_id int, modified_date ts"
    ),
    "product_subcategory": table_schema(
        "product_subcategory_id int, product_category_id int, name str, modified_date ts"
    ),
    "product_category": table_schema("product_category_id int, name str, modified_date ts"),
}

# Line files of this size (about 250,000 lines) make one part of the line table, and a table of few parts is left to Spark.
LINE_PART_BYTES = 4 * 1024 * 1024
FEW_LINE_PARTS = 16


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table."""
    return spark.read.parquet(table_path(folder, name))


@dataclass
class Sources:
    """Lazy DataFrames over the source tables of one folder.

    Tables are opened on first use, so an operator only touches the files it
    needs. ``headers`` and ``lines`` are the de-duplicated views that every
    report and load starts from; building them once per bundle lets Spark
    reuse the same exchanges when several results share a plan.

    ``current_headers``, when given, is a maintained table of current order
    headers (one row per order, such as the one ``streaming_header_upsert``
    keeps); it is then read instead of folding the raw header extract.
    """

    spark: SparkSession
    folder: str
    current_headers: DataFrame | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def with_tables(self, **tables: DataFrame) -> Sources:
        """The same sources with some tables replaced, say by a part of their rows."""
        return Sources(self.spark, self.folder, None, {**{n: self.table(n) for n in SOURCE_SCHEMAS if n in self._cache}, **tables})

    def known_before(self, instant: Column, *tables: str) -> Sources:
        """The sources as they were at ``instant``: only rows of ``tables`` modified before it."""
        return self.with_tables(**{t: self.table(t).filter(F.col("modified_date") < instant) for t in tables})

    def of_orders(self, orders: DataFrame) -> Sources:
        """The sources with only the header and line rows of the orders in ``orders`` (by ``sales_order_id``)."""
        ids = orders.select("sales_order_id")
        return self.with_tables(**{
            t: self.table(t).join(ids, "sales_order_id", "left_semi") for t in ("sales_order_header", "sales_order_detail")})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    @property
    def headers(self) -> DataFrame:
        """Current order headers: one row per order, its highest revision."""
        if self.current_headers is not None:
            return self.current_headers
        if "_headers" not in self._cache:
            from martlet.sources.current import current_order_headers

            self._cache["_headers"] = current_order_headers(self.table("sales_order_header"))
        return self._cache["_headers"]

    def headers_where(self, cond: Column) -> DataFrame:
        """Current headers whose current row satisfies ``cond``.

        Only an order with some raw row satisfying ``cond`` can qualify, so
        the raw rows are first narrowed to those orders: on the id side
        ``cond`` reaches the Parquet scan as a pushed filter, and the semi
        join lets Spark broadcast the ids, or inject a runtime Bloom filter
        into the header scan, instead of shuffling every header of all
        history to fold revisions. The current row is then picked among all
        rows of those orders and ``cond`` applied to it, so the result equals
        ``headers.filter(cond)``.
        """
        if self.current_headers is not None:
            return self.current_headers.filter(cond)
        from martlet.sources.current import current_order_headers

        raw = self.table("sales_order_header")
        ids = raw.filter(cond).select("sales_order_id")
        return current_order_headers(raw.join(ids, "sales_order_id", "left_semi")).filter(cond)

    def header_candidates(self, cond: Column) -> DataFrame:
        """Order and customer ids of the raw (or maintained) header rows satisfying ``cond``.

        A superset of the orders of ``headers_where(cond)`` and of their
        customers, read by one scan with ``cond`` pushed to Parquet. Narrowing
        other tables to it before joining them to the exact orders is exact
        and costs no pass over the whole header table.
        """
        heads = self.table("sales_order_header") if self.current_headers is None else self.current_headers
        return heads.filter(cond).select("sales_order_id", "customer_id")

    def lines_of(self, orders: DataFrame) -> DataFrame:
        """Distinct lines of the orders in ``orders`` (by ``sales_order_id``).

        Copies of a line share its order id, so the raw lines are narrowed to
        the orders first and folded after: a report on a few days of orders
        shuffles those orders' lines, not the whole history of the largest
        table.
        """
        from martlet.sources.current import distinct_lines

        ids = orders.select("sales_order_id")
        return distinct_lines(self.table("sales_order_detail").join(ids, "sales_order_id", "left_semi"))

    @property
    def lines(self) -> DataFrame:
        """Order lines counted once per ``sales_order_detail_id``."""
        if "_lines" not in self._cache:
            from martlet.sources.current import distinct_lines

            self._cache["_lines"] = distinct_lines(self.table("sales_order_detail"), self.line_partitions)
        return self._cache["_lines"]

    @property
    def line_partitions(self) -> int | None:
        """Into how many parts to deal the whole line table by order; None leaves a small table to Spark.

        Adaptive execution merges shuffle partitions until there are hardly
        more than cores, so a task's part, and the memory it takes, would grow
        with the table. The number of parts therefore follows the size of the
        line files, and is at least the session's number of shuffle partitions,
        with which headers folded by order need no further shuffle.
        """
        from martlet.sinks.writers import stored_bytes

        parts = -(-stored_bytes(self.spark, table_path(self.folder, "sales_order_detail")) // LINE_PART_BYTES)
        if parts <= FEW_LINE_PARTS:
            return None
        return max(parts, int(self.spark.conf.get("spark.sql.shuffle.partitions")))


def read_sources(spark: SparkSession, folder: str, current_headers: str | DataFrame | None = None) -> Sources:
    """The source bundle of ``folder``; ``current_headers`` is an optional
    maintained current-orders table (a DataFrame, or the path of a keyed or plain Parquet table)."""
    if isinstance(current_headers, str):
        from martlet.sinks.keyed import is_keyed_table, read_keyed_table

        keyed = is_keyed_table(spark, current_headers)
        current_headers = read_keyed_table(spark, current_headers) if keyed else spark.read.parquet(current_headers)
    return Sources(spark, folder, current_headers)
