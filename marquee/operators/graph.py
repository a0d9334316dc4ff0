"""Iterative graph algorithms on the performer-title network, as DataFrame jobs.

Two performers are linked when they share a title. Linking performers directly
would create every pair within a title's cast, which grows with the square of
a popular title's cast. These algorithms instead work on the bipartite graph of
(person, title) edges: a performer-to-performer step is a step to a title and
back, and per-title values are aggregated map-side before they reach its cast.

Each round's result is checkpointed to the cluster's checkpoint folder. The
checkpoint cuts the lineage, so late rounds plan as fast as early ones, and a
lost executor costs at most the current round.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.components import smallest_reachable
from marquee.operators.skew import DEFAULT_HOT_ROWS, SALT, hot_keys, salt_large, salt_small, salted_join


def _cut(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and checkpoint it, cutting its plan, which would else grow with every round.

    The frame is cached while the checkpoint is written, so the checkpoint
    job reads the computed rows instead of running the plan a second time.
    """
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    cut = frame.checkpoint()
    frame.unpersist()
    return cut


def person_title_edges(credits: DataFrame) -> DataFrame:
    """Distinct (person_id, title_id) pairs: one edge per person and title."""
    return credits.select("person_id", "title_id").distinct()


def connected_components(edges: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Per person, the smallest person id reachable through shared titles.

    Linking a title's cast to one of its members connects it as linking all pairs would.
    """
    firsts = edges.groupBy("title_id").agg(F.min("person_id").alias("b"))
    links = salted_join(edges, firsts, ["title_id"], hot_rows=hot_rows).select(F.col("person_id").alias("a"), "b")
    found = smallest_reachable(links).withColumnRenamed("node", "person_id")
    persons = edges.select("person_id").distinct().join(found, "person_id", "left")
    return persons.select("person_id", F.coalesce("component", "person_id").alias("component_id"))


def bfs_degrees(edges: DataFrame, seed: str, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Fewest performer-to-performer links from ``seed`` to every reachable performer.

    Breadth-first search by levels: the last level's new titles, then their new
    performers, each level one link further. Neighbours of a level lie in it or in
    the ones beside it, so only the last levels are compared, and each is written once.
    """
    edges = edges.checkpoint()
    hot = _cut(hot_keys(edges, ["title_id"], hot_rows))
    level = _cut(edges.where(F.col("person_id") == seed).select("person_id").distinct())
    before, titles = level.limit(0), edges.select("title_id").limit(0)
    levels = []
    while not level.isEmpty():
        levels.append(level.withColumn("degree", F.lit(len(levels))))
        reached = edges.join(level, "person_id").select("title_id").distinct()
        titles = _cut(reached.join(titles, "title_id", "left_anti"))
        people = salted_join(edges, titles, ["title_id"], "left_semi", hot=hot).select("person_id").distinct()
        before, level = level, _cut(people.join(level.unionByName(before), "person_id", "left_anti"))
    if not levels:
        return level.withColumn("degree", F.lit(0))
    return reduce(DataFrame.unionByName, levels)


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-5,
    max_rounds: int = 10_000,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """PageRank of every person and title node of the undirected bipartite graph.

    rank(v) = (1 - d) / N + d * sum over neighbours u of rank(u) / degree(u).
    Every node has an edge, so there are no dangling nodes and ranks sum to 1.
    Each round computes titles from the current person ranks and then persons
    from the new title ranks. By itself that step shrinks the error by about d
    squared. Its eigenvalues are real and lie between 0 and d squared, so the
    steps are combined as Chebyshev's method does, which shrinks the error by
    0.31 a round at d = 0.85 and takes a third of the rounds. Rounds continue until the
    step changes no person's rank by more than ``tolerance``, relative; the
    remaining error is then at most about ``tolerance * d / (1 - d)`` relative.
    Title ranks are a fixed positive combination of person ranks, so they are
    only computed once more at the end. The edges are dealt out by person and by
    title once and kept so: a round moves ranks and sums, never edges. The final
    ranks are scaled to sum to exactly 1, as the fixed point does.
    """
    edges = edges.checkpoint()
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = _cut(hot_keys(edges, ["title_id"], hot_rows))
    by_person = edges.repartition(parts, "person_id").persist()
    by_title = salt_large(edges, hot, ["title_id"]).repartition(parts, "title_id", SALT).persist()
    persons = by_person.groupBy("person_id").agg(F.count(F.lit(1)).alias("deg"))
    n = persons.count() + edges.select("title_id").distinct().count()
    base = (1.0 - damping) / n
    updated = F.lit(base) + F.lit(damping) * F.sum(F.col("rank") / F.col("deg"))

    def title_ranks(ranks: DataFrame) -> DataFrame:
        joined = by_person.join(ranks.select("person_id", "deg", "rank"), "person_id")
        return joined.groupBy("title_id").agg(F.count(F.lit(1)).alias("deg"), updated.alias("rank"))

    p_rank = _cut(persons.select("*", F.lit(1.0 / n).alias("rank"), F.lit(0.0).alias("before")))
    reach = damping**2 / (2.0 - damping**2)
    weight = 1.0
    for number in range(max_rounds):
        spread = by_title.join(salt_small(title_ranks(p_rank), hot, ["title_id"]), ["title_id", SALT])
        stepped = spread.groupBy("person_id").agg(updated.alias("stepped"))
        step = F.col("stepped") - F.col("rank")
        ahead = F.lit(2.0 / (2.0 - damping**2)) * step + F.col("rank") - F.col("before")
        p_new = _cut(
            p_rank.join(stepped, "person_id").select(
                "person_id",
                "deg",
                (F.lit(weight) * ahead + F.col("before")).alias("rank"),
                F.col("rank").alias("before"),
                "stepped",
            )
        )
        change = F.abs(F.col("stepped") - F.col("before")) / F.abs("stepped")
        worst = p_new.agg(F.max(change)).first()[0] or 0.0
        if worst < tolerance:
            p_rank = p_new.select("person_id", "deg", F.col("stepped").alias("rank"))
            break
        p_rank = p_new.drop("stepped")
        weight = 1.0 / (1.0 - reach**2 * (weight / 4.0 if number else 0.5))
    else:
        raise RuntimeError(f"ranks still changing after {max_rounds} rounds")
    t_rank = _cut(title_ranks(p_rank))
    by_person.unpersist()
    by_title.unpersist()
    ranks = p_rank.select(
        F.col("person_id").alias("node_id"), F.lit("person").alias("node_kind"), "rank"
    ).unionByName(
        t_rank.select(F.col("title_id").alias("node_id"), F.lit("title").alias("node_kind"), "rank")
    )
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.withColumn("rank", F.col("rank") / F.lit(total))
