"""Multi-source shortest paths in a graph whose nodes are linked by shared groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from recallkit.operators.joins import skew_safe_lookup
from recallkit.operators.rows import union_by_name
from recallkit.storage.scratch import materialize

# Pruning settled vertices shuffles the shortcut edges, so wait until there is one settled vertex per this many edges.
_BRIDGES_PER_SETTLED = 20


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (node, steps, source) with the nearest source of each reachable node, breaking ties by smallest source.

    `memberships` holds distinct (node, group) rows, and `sources` distinct nodes. Nodes and groups form a bipartite
    graph, so a group's cost is linear in its size rather than quadratic. Unbranched chains are first contracted to
    shortcut edges, in a number of iterations logarithmic in their length. Each subsequent iteration advances the
    frontier by one unsettled junction (a vertex of degree > 2). Chain and leaf vertices are labelled once, at the end.
    """
    members = memberships.toDF("node", "group")
    null_node, null_group = (
        lit(None).cast(field.dataType).alias(field.name) for field in members.schema
    )
    vertex_type = members.schema.toNullable()
    node = struct("node", null_group).cast(vertex_type)
    group = struct(null_node, "group").cast(vertex_type)
    shared_memberships = skew_safe_lookup(
        members,
        members.groupBy("group").count().filter("count > 1"),
        "group",
        "left_semi",
    )
    edges = materialize(
        shared_memberships.select(node, group)
        .union(shared_memberships.select(group, node))
        .toDF("vertex", "end")
    )
    initial_label = struct(lit(0).alias("hops"), col("node").alias("source"))
    reached = materialize(
        sources.toDF("node").select(node.alias("vertex"), initial_label.alias("label"))
    )
    shortcuts = _contract_chains(edges, reached.select("vertex"))
    reached = _compute_shortest_paths(
        shortcuts.filter("degree IS NULL").drop("degree"), reached
    )
    low_degree_labels = _propagate_labels(
        shortcuts.filter("degree IS NOT NULL"), reached
    )
    reached = union_by_name(
        [
            reached,
            low_degree_labels.groupBy("vertex").agg(F.min("label").alias("label")),
        ]
    )
    steps = expr("int(label.hops DIV 2)").alias("steps")
    return reached.filter("vertex.node IS NOT NULL").select(
        "vertex.node", steps, "label.source"
    )


def _compute_shortest_paths(shortcuts: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (vertex, label) with the minimum label of each source and each vertex reachable through `shortcuts`."""
    frontier = sources
    reached = sources
    settled = []
    num_shortcuts = shortcuts.count()
    while (min_hops := frontier.agg(F.min("label.hops")).first()[0]) is not None:
        # Every later candidate path is longer than the frontier's minimum distance, so these labels are final.
        is_final = col("label.hops") <= min_hops
        if reached.filter(is_final).count() * _BRIDGES_PER_SETTLED >= num_shortcuts:
            settled.append(reached.filter(is_final))
            shortcuts = materialize(shortcuts.join(settled[-1], "vertex", "left_anti"))
            reached = reached.filter(~is_final)
            num_shortcuts = shortcuts.count()
        candidates = union_by_name(
            [
                reached.withColumn("before", col("label")),
                _propagate_labels(shortcuts, frontier),
            ]
        )
        best_labels = materialize(
            candidates.groupBy("vertex").agg(
                F.min("label").alias("label"), F.min("before").alias("before")
            )
        )
        frontier = best_labels.filter("NOT label <=> before").drop("before")
        reached = best_labels.drop("before")
    return union_by_name([*settled, reached])


def _propagate_labels(shortcuts: DataFrame, labels: DataFrame) -> DataFrame:
    messages = shortcuts.join(labels.toDF("end", "label"), "end")
    return messages.select(
        "vertex",
        col("label").withField("hops", expr("label.hops + hops")).alias("label"),
    )


def _contract_chains(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return a (vertex, degree, end, hops) shortcut for each edge, to the first source or junction in its direction, if any.

    `degree` is 1 for a leaf, 2 for a vertex inside a chain, and null for a source or junction.
    Uses pointer jumping: a path that ends inside a chain is joined to the path that continues it, doubling its length.
    """
    low_degree = materialize(
        edges.groupBy("vertex")
        .count()
        .filter("count <= 2")
        .join(sources, "vertex", "left_anti")
    )
    annotated = edges.join(low_degree.toDF("vertex", "degree"), "vertex", "left")
    # `open` is null if the edge ends at a source or junction, and false if it ends at a leaf.
    annotated = annotated.join(
        low_degree.selectExpr("vertex AS end", "count = 2 AS open"), "end", "left"
    )
    one_hop_exprs = (
        "vertex",
        "degree",
        "end AS first",
        "vertex AS last",
        "end",
        "1 AS hops",
        "open",
    )
    paths = materialize(annotated.selectExpr(*one_hop_exprs))
    finished = []
    while True:
        finished.append(paths.filter("open IS NOT TRUE"))
        # If no path finishes in an iteration, only isolated cycles remain.
        if finished[-1].isEmpty() or paths.filter("open").isEmpty():
            return materialize(
                union_by_name(finished)
                .filter("open IS NULL")
                .select("vertex", "degree", "end", "hops")
            )
        chain_paths = union_by_name([*finished[:-1], paths]).filter("degree = 2")
        next_paths = chain_paths.selectExpr(
            "vertex AS end", "struct(first, last, end, hops, open) AS next"
        )
        joined = (
            paths.filter("open").join(next_paths, "end").filter("next.first <> last")
        )
        extended_path_exprs = (
            "vertex",
            "degree",
            "first",
            "next.last",
            "next.end",
            "hops + next.hops AS hops",
            "next.open",
        )
        paths = materialize(joined.selectExpr(*extended_path_exprs))
