"""Recode graphs: where each recoded code started, and which codes are one provider.

Both are iterative graph computations written as joins.  Each round is
stored in the session's checkpoint folder, so the plan stays one round deep and
a lost executor recomputes one round only.  Loops end when a round changes
nothing; pointer jumping and star contraction need a number of rounds about
logarithmic in the length of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import code_key
from ..session import store


def recode_lineage(recoded: DataFrame) -> DataFrame:
    """Per unambiguous recode link, the code its chain started from and the links followed.

    From a link's previous code, the walk follows the latest earlier link of
    the same feed whose current code it is, and stops when there is none.
    """
    links = recoded.select("feed", "current_month", F.col("previous_org_code").alias("p"),
                           F.col("current_org_code").alias("c")).distinct()
    child = links.alias("ch")
    parent = links.alias("pa")
    cond = ((F.col("ch.feed") == F.col("pa.feed")) & (F.col("pa.c") == F.col("ch.p"))
            & (F.col("pa.current_month").cast("binary") < F.col("ch.current_month").cast("binary")))
    best = (child.join(parent, cond, "left")
            .groupBy(F.col("ch.feed").alias("feed"), F.col("ch.current_month").alias("current_month"),
                     F.col("ch.c").alias("c"), F.col("ch.p").alias("p"))
            .agg(F.max(F.struct(F.col("pa.current_month").cast("binary").alias("k"),
                                F.col("pa.current_month").alias("m"), F.col("pa.c").alias("c"))).alias("up")))
    # state: link id, next uncovered link (t_month, t_code), links covered so far, root so far
    state = best.select("feed", "current_month", "c", F.col("up.m").alias("t_month"),
                        F.col("up.c").alias("t_code"), F.lit(1).alias("hops"), F.col("p").alias("root"))
    state = store(state, "lineage")
    while not state.filter(F.col("t_month").isNotNull()).isEmpty():
        nxt = state.select("feed", F.col("current_month").alias("t_month"), F.col("c").alias("t_code"),
                           F.col("t_month").alias("n_month"), F.col("t_code").alias("n_code"),
                           F.col("hops").alias("n_hops"), F.col("root").alias("n_root"))
        j = state.join(nxt, ["feed", "t_month", "t_code"], "left")
        jumped = F.col("n_hops").isNotNull()
        state = store(j.select(
            "feed", "current_month", "c",
            F.when(jumped, F.col("n_month")).alias("t_month"),
            F.when(jumped, F.col("n_code")).alias("t_code"),
            (F.col("hops") + F.coalesce(F.col("n_hops"), F.lit(0))).alias("hops"),
            F.when(jumped, F.col("n_root")).otherwise(F.col("root")).alias("root")), "lineage")
    return state.select("feed", "current_month", F.col("c").alias("org_code"), F.col("root").alias("root_code"),
                        F.col("hops").cast("int").alias("hops"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected edges (a, b): the least node it can reach.

    Alternating large-star and small-star steps: each node hangs its larger
    (then its smaller) neighbours under the least node it knows, which shortens
    every path by about half per round, so long chains need few rounds.  The
    loop ends when a round leaves the edges as they were; there is no cap on
    rounds.  Least neighbours are found with map-side combines and joined back,
    so a hub with a large share of all edges is never gathered in one task.
    Rows with a null end are ignored; an edge from a node to itself keeps the
    node as a component of its own.
    """
    given = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    given = store(given.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    links, before = given.where("a != b"), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = store(small.union(low).distinct(), "edges")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = given.select(F.col("a").alias("node")).union(given.select("b")).distinct()
    return (nodes.join(links.withColumnRenamed("a", "node"), "node", "left")
            .select("node", F.coalesce("b", "node").alias("component")))


def recode_trails(recoded: DataFrame, code: str | None = None) -> DataFrame:
    """(code_key, trail_code) for codes that plain recodes of any feed connect, in either direction.

    Codes are compared without case and trailing spaces; trail_code is the least
    code of the trail.  With ``code``, only that code's trail is walked, one link
    further each round, and a code without recodes is its own trail.
    """
    links = recoded.select(code_key("previous_org_code").alias("a"), code_key("current_org_code").alias("b")).distinct()
    if code is None:
        return connected_components(links).select(F.col("node").alias("code_key"), F.col("component").alias("trail_code"))
    links = store(links.union(links.select("b", "a")), "recode-links")
    found = step = recoded.sparkSession.range(1).select(code_key(F.lit(code)).alias("code_key"))
    while not step.isEmpty():
        ahead = links.join(step, links["a"] == step["code_key"]).select(F.col("b").alias("code_key")).distinct()
        step = store(ahead.join(found, "code_key", "left_anti"), "trail-step")
        found = store(found.union(step), "trail")
    return found.select("code_key", F.lit(found.agg(F.min("code_key")).first()[0]).alias("trail_code"))


def identity_clusters(all_recodes: DataFrame) -> DataFrame:
    """Connected components of each feed's recode graph (plain and ambiguous recodes)."""
    node = lambda c: F.struct("feed", F.col(c).alias("code"))
    found = connected_components(
        all_recodes.filter((F.col("previous_org_code") != "") & (F.col("current_org_code") != ""))
        .select(node("previous_org_code").alias("a"), node("current_org_code").alias("b")))
    labels = found.select("node.feed", F.col("node.code").alias("org_code"),
                          F.col("component.code").alias("cluster_code"))
    sizes = labels.groupBy("feed", "cluster_code").agg(F.count("*").alias("cluster_size"))
    return (labels.join(sizes, ["feed", "cluster_code"])
            .select("feed", "org_code", "cluster_code", "cluster_size"))
