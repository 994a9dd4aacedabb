"""Approximate nearest neighbours over a graph built by neighbour-of-neighbour joins.

Equal vectors are one node. A first rough graph links the nodes that are closest to the same few pivots;
each round then compares the neighbours of every node with one another, as these are likely neighbours
themselves, and keeps the best links. The same is done on ever sparser levels, each with a quarter of the
nodes of the one below. Near copies that link only to one another below are few on some level, and there
their links lead to other groups. A query walks all these links greedily from its nearest pivots and from
the node with its own vector, if there is one: it looks at the neighbours of the best nodes found until
none of them leads to a better one.

Vectors that are null, all zero, hold a null or a non-finite number, or differ in length from most take
no part, neither as queries nor as results. Distances in results are exact Euclidean distances in double
precision; ties go to the smaller id. Pivots are the only sample: ``pivots`` vectors at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.common import staged

LINKS = 24
ROUNDS = 3
PIVOTS = 256
BEAM = 256
GROUP = 512
SPARSER = 4  # nodes of a level for each node of the next


def usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(vec_id, vector) of the rows that can be compared, in the most common length."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.select(F.col(key).alias("vec_id"), F.col(vector).alias("vector")).where("vec_id IS NOT NULL AND vector IS NOT NULL")
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (size["n"] if size else 0))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _links(ids: np.ndarray, vectors: np.ndarray, worst: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From, to and squared distance of all pairs that beat the worst link the first node has."""
    apart = np.stack([np.square(vectors - v).sum(axis=1) for v in vectors])
    np.fill_diagonal(apart, np.inf)
    i, j = np.nonzero(apart < worst[:, None])
    return ids[i], ids[j], apart[i, j]


LINK_SCHEMA = "level int, node long, near long, apart float"


def _compare_groups(groups: DataFrame, links: int) -> DataFrame:
    """Links among the members of each row's ``members``, an array of (node, vector, worst)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            levels = batch["level"].to_pylist()
            flat = members.flatten()
            ids, worst = (flat.field(k).to_numpy(zero_copy_only=False) for k in ("node", "worst"))
            vectors, ends = _matrix(flat.field("vector")), np.cumsum(members.value_lengths().to_numpy())
            for level, end, size in zip(levels, ends.tolist(), members.value_lengths().to_pylist()):
                at = slice(end - size, end)
                node, near, apart = _links(ids[at], vectors[at], worst[at])
                if size > 4 * links:  # a large group: only each node's best can enter the graph
                    order = np.lexsort((near, apart, node))
                    node, near, apart = node[order], near[order], apart[order]
                    first = np.maximum.accumulate(np.where(np.r_[True, node[1:] != node[:-1]], np.arange(len(node)), 0)) if len(node) else order
                    best = np.arange(len(node)) - first < links
                    node, near, apart = node[best], near[best], apart[best]
                yield pa.RecordBatch.from_pydict({"level": np.full(len(node), level, np.int32), "node": node, "near": near, "apart": apart.astype(np.float32)})

    return groups.select("level", "members").mapInArrow(compare, LINK_SCHEMA)


def _best_links(links: DataFrame, most: int) -> DataFrame:
    """One row per level and node: its nearest links and the squared distance a new link must beat."""
    ranked = F.slice(F.array_sort(F.collect_set(F.struct("apart", "near"))), 1, most)
    best = links.groupBy("level", "node").agg(ranked.alias("links"))
    return best.withColumn("worst", F.when(F.size("links") < most, F.lit(float("inf"))).otherwise(F.element_at("links", -1).getField("apart")).cast("float"))


def levelled(nodes: DataFrame, top: int) -> DataFrame:
    """``nodes`` once for each level they are on: all on level 0, and a quarter of each level on the next, up to ``top``."""
    part = F.greatest(F.xxhash64("node") / F.lit(2.0**64) + 0.5, F.lit(2.0**-60))
    highest = F.least(F.floor(-F.log(part) / math.log(SPARSER)), F.lit(top)).cast("int")
    return nodes.withColumn("level", F.explode(F.sequence(F.lit(0), highest)))


def build_graph(nodes: DataFrame, pivots: np.ndarray, links: int = LINKS, rounds: int = ROUNDS) -> DataFrame:
    """Nearest-neighbour graphs over distinct (node, vector) rows: one row per level and node with ``links``."""
    count = nodes.count()
    top = max(0, int(math.log(max(count / len(pivots), 1), SPARSER)))

    @F.pandas_udf("array<int>")
    def nearest_pivots(vectors: pd.Series, levels: pd.Series) -> pd.Series:
        x = np.stack(vectors.to_list())
        apart = np.square(pivots).sum(axis=1) - 2 * x @ pivots.T
        # A sparse level uses fewer pivots, so that its groups are large enough to link.
        used = np.maximum(1, count // SPARSER ** levels.to_numpy() // (GROUP // 4))
        return pd.Series([np.argsort(row[:n])[:2].astype(np.int32) for row, n in zip(apart, used)])

    # A crowded pivot's nodes are spread over groups of about GROUP nodes, so no group grows with the data.
    nodes = staged(levelled(nodes, top), "graph-levels")
    member = F.struct("node", "vector", F.lit(float("inf")).cast("float").alias("worst"))
    near = staged(nodes.withColumn("pivot", F.explode(nearest_pivots("vector", "level"))), "graph-pivots")
    parts = near.groupBy("level", "pivot").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    near = near.join(parts, ["level", "pivot"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    groups = near.groupBy("level", "pivot", "part").agg(F.collect_list(member).alias("members"))
    graph = staged(_best_links(_compare_groups(groups, links), links), "graph")
    for _ in range(rounds):
        out = graph.select("level", "node", F.explode("links.near").alias("near"))
        turn = Window.partitionBy("level", "node").orderBy(F.xxhash64("node", "near"), "near")
        back = out.select("level", F.col("near").alias("node"), F.col("node").alias("near")).withColumn("turn", F.row_number().over(turn))
        around = out.union(back.where(F.col("turn") <= links).select("level", "node", "near")).distinct()
        known = nodes.join(graph.select("level", "node", "worst"), ["level", "node"], "left").select(
            "level", F.col("node").alias("near"), "vector", F.coalesce("worst", F.lit(float("inf")).cast("float")).alias("worst"))
        member = F.struct(F.col("near").alias("node"), "vector", "worst")
        groups = around.join(known, ["level", "near"]).groupBy("level", "node").agg(F.collect_list(member).alias("members"))
        old = graph.select("level", "node", F.explode("links").alias("link")).select("level", "node", "link.near", "link.apart")
        graph = staged(_best_links(_compare_groups(groups, links).union(old), links), "graph")
    return graph.select("level", "node", "links")


def search(
    queries: DataFrame, rows: DataFrame, most: int = 10, links: int = LINKS, rounds: int = ROUNDS, pivots: int = PIVOTS,
    beam: int = BEAM, key: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """The ``most`` nearest rows found for each query: query_id, rank from 1, vec_id, score (the distance).

    A query is never its own result: rows with its id are left out.
    """
    rows = staged(usable(rows, key, vector), "vectors")
    # Of equal vectors only the smallest ids can be among the nearest; one more, as a query leaves itself out.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    copies = staged(rows.withColumn("copy", copy).where(F.col("copy") <= most + 1), "distinct-vectors")
    node = F.min("vec_id").over(Window.partitionBy("vector"))
    copies = copies.withColumn("node", node)
    nodes = staged(copies.where("copy = 1").select("node", "vector"), "graph-nodes")
    drawn = nodes.orderBy(F.xxhash64("node"), "node").limit(pivots).toPandas()
    if drawn.empty:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points, names = np.stack(drawn["vector"].to_list()), drawn["node"].to_numpy()
    graph = build_graph(nodes, points, links, rounds)
    # Links are walked both ways; a node linked from very many keeps the closest of those.
    forth = graph.select("level", "node", F.explode("links").alias("link")).select("level", "node", "link.near", "link.apart")
    turn = F.row_number().over(Window.partitionBy("level", "near").orderBy("apart", "node"))
    back = forth.withColumn("turn", turn).where(F.col("turn") <= 2 * links).select(F.col("near").alias("node"), F.col("node").alias("near"))
    walks = staged(forth.select("node", "near").union(back).distinct(), "graph-walks")

    @F.pandas_udf("array<long>")
    def starts(vectors: pd.Series) -> pd.Series:
        apart = np.square(points).sum(axis=1) - 2 * np.stack(vectors.to_list()) @ points.T
        return pd.Series(list(names[np.argsort(apart, axis=1)[:, :4]]))

    @F.pandas_udf("double")
    def distance(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype="float64")
        return pd.Series(np.sqrt(np.square(np.stack(a.to_list()).astype(np.float64) - np.stack(b.to_list()).astype(np.float64)).sum(axis=1)))

    asked = usable(queries, key, vector)
    asked = staged(asked.join(nodes.limit(1).select(F.size("vector").alias("n"))).where("size(vector) = n").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked")), "queries")

    def measured(pairs: DataFrame) -> DataFrame:
        """The (query_id, node) pairs with their distance, still to be looked at."""
        return pairs.join(nodes, "node").join(asked, "query_id").select("query_id", "node", distance("asked", "vector").alias("score"), F.lit(False).alias("seen"))

    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "node"))
    own = asked.join(nodes, F.col("asked") == F.col("vector")).select("query_id", "node")
    found = staged(measured(asked.select("query_id", F.explode(starts("asked")).alias("node")).union(own).distinct()), "walk")
    while found.where("NOT seen").take(1):
        step = found.where("NOT seen").join(walks, "node").select("query_id", F.col("near").alias("node")).distinct()
        step = step.join(found.select("query_id", "node"), ["query_id", "node"], "left_anti")
        both = found.withColumn("seen", F.lit(True)).union(measured(step))
        found = staged(both.withColumn("place", place).where(F.col("place") <= beam).drop("place"), "walk")
    results = found.join(copies.select("node", "vec_id"), "node").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return results.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
