"""Reduce the raw extracts to the rows every report and load counts.

The header extract carries re-delivered copies and later revisions of the
same order; the detail extract carries re-delivered copies of lines. Both are
folded here, once, with plans that shrink the data before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_order_headers(headers: DataFrame) -> DataFrame:
    """One row per ``sales_order_id``: the one with the highest revision.

    Rows equal in id and revision are identical copies, so which copy wins
    does not matter, and a file's row order plays no part. ``row_number() = 1``
    is planned as a group limit that keeps one row per order inside each map
    task before the shuffle, so copies and revisions of a hot order are folded
    locally rather than sent to one reducer. Applying it to its own output
    changes nothing.
    """
    w = Window.partitionBy("sales_order_id").orderBy(F.col("revision_number").desc())
    return (
        headers.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def distinct_lines(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Order lines once per ``sales_order_detail_id``.

    Rows sharing a detail id are copies, so keeping any one of them is exact,
    and copies share their order id too. The lines are therefore hash
    partitioned on ``sales_order_id`` and folded on (order id, detail id):
    that one exchange also serves every later per-order step (aggregates,
    line numbering, joins on the order id), which would otherwise shuffle
    the largest table a second time. Keying on the ids (not on whole rows)
    lets Catalyst prune the columns a caller does not read.

    All those steps hold their part of the lines in memory in one task.
    ``partitions`` says how many parts there are (see
    ``Sources.line_partitions``); without it Spark decides.
    """
    dealt = lines.repartition(partitions, "sales_order_id") if partitions else lines.repartition("sales_order_id")
    return dealt.dropDuplicates(["sales_order_id", "sales_order_detail_id"])
