"""Iterative join-based graph algorithms that converge in far fewer iterations than the longest path length.

Each iteration is checkpointed to shared scratch storage, which truncates lineage and limits the cost
of a lost executor to one iteration. A checkpoint is deleted once the next is written. Neighbours are
aggregated rather than collected, so node degree is not a limit.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterimage.operators.joins import lookup
from afterimage.storage import observe_counts, materialize, materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph with `component`, the minimum node connected to it.

    `edges` has two columns of the same orderable type. The minimum node of each component is omitted
    from the output. Iterations alternate the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014).
    """
    links = edges.select(
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("parent"),
    )
    with _IterationCheckpoint() as checkpoint:
        links, counts = checkpoint.save(
            links.filter(F.col("node") != F.col("parent")).distinct(), moved=F.lit(True)
        )
        while counts["moved"]:
            links, counts = checkpoint.save(
                _small_star(_large_star(links)), moved=F.col("moved")
            )
        return materialize(links.select("node", F.col("parent").alias("component")))


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each `node` to its final `target` and number of `hops`; both are null if it reaches a cycle.

    `pointers` has two columns: a unique node and the node it points to. Each iteration doubles the
    distance covered. Every path length up to the maximum occurs, so once an iteration resolves no
    paths, all remaining paths lead into cycles.
    """
    paths = pointers.toDF("node", "target").withColumns(
        {"hops": F.lit(1).cast("long"), "done": F.lit(False)}
    )
    with _IterationCheckpoint() as checkpoint:
        while True:
            paths, counts = checkpoint.save(
                _jump_pointers(paths), ended=F.col("just_done"), open=~F.col("done")
            )
            if not (counts["ended"] and counts["open"]):
                result_cols = [
                    F.when(F.col("done"), F.col(name)).alias(name)
                    for name in ("target", "hops")
                ]
                return materialize(paths.select("node", *result_cols))


def _jump_pointers(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its target."""
    next_paths = paths.select(
        F.col("node").alias("target"),
        F.struct("target", "hops", "done").alias("onward"),
    )
    is_resolved = F.isnull("onward") | F.col("onward.done")
    extended = lookup(
        paths.filter(~F.col("done")), next_paths, ["target"], "left"
    ).select(
        "node",
        F.coalesce("onward.target", "target").alias("target"),
        (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
        is_resolved.alias("done"),
        is_resolved.alias("just_done"),
    )
    return extended.unionByName(
        paths.filter("done").withColumn("just_done", F.lit(False))
    )


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link from its parent to that parent's minimum parent."""
    grandparents = _min_parents(links).withColumnRenamed("node", "parent")
    return lookup(links, grandparents, ["parent"], "left").select(
        "node",
        F.coalesce("least", "parent").alias("parent"),
        F.isnotnull("least").alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's minimum parent and link its other parents to that minimum."""
    is_other_parent = F.col("parent") != F.col("least")
    child = F.when(is_other_parent, F.col("parent")).otherwise(F.col("node"))
    return (
        lookup(links, _min_parents(links), ["node"])
        .groupBy(child.alias("node"), F.col("least").alias("parent"))
        .agg(F.bool_or(F.col("moved") | is_other_parent).alias("moved"))
    )


class _IterationCheckpoint(ExitStack):
    """Keeps the latest iteration's checkpoint in scratch storage."""

    def save(
        self, df: DataFrame, **conditions: Column
    ) -> tuple[DataFrame, dict[str, int]]:
        """Replace the previous checkpoint with `df` and count the rows matching each condition."""
        df, observation = observe_counts(df, **conditions)
        with self.pop_all():
            return self.enter_context(materialized(df)), observation.get
