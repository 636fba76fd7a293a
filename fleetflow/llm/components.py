"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of ids; direction, repeats and self-links do not
    matter, and links with a null end are ignored. Returns (node, root), one row
    per node that occurs in a link.

    Every node points at the smallest node it knows of. A round passes each
    node's pointer to its neighbours and to the node it pointed at before, then
    follows pointers one step further, so the rounds needed grow with the
    logarithm of the longest chain. Only ids are moved, minima are taken before
    the shuffle, and each join has shuffled files on both sides, which adaptive
    execution can split where one node has very many neighbours.

    ``links`` is computed once: if its choice among equal links depends on the order in which rows arrive, a
    second run of it might choose others, and some links would then hold in one direction only.
    """
    left, right = links.columns
    pairs = links.select(F.col(left).cast("long").alias("a"), F.col(right).cast("long").alias("b")).where("a <> b")
    both_ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")
    edges = saved(pairs.select(both_ways).select("p.a", "p.b").distinct(), "component-links")
    pointers = saved(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                     .select("node", F.least("node", "b").alias("root")), "component-pointers")
    while True:
        offered = (edges.join(pointers, edges.a == pointers.node)
                   .groupBy(F.col("b").alias("node")).agg(F.min("root").alias("offer")))
        lowered = pointers.join(offered, "node").select("node", "root", F.least("root", "offer").alias("low"))
        hooked = saved(lowered.select(F.explode(F.array(
            F.struct("node", F.col("low").alias("root")),
            F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("p"))
            .groupBy("p.node").agg(F.min("p.root").alias("root")), "component-hooked")
        ahead = hooked.select(F.col("node").alias("via"), F.col("root").alias("far"))
        following = saved(hooked.join(ahead, hooked.root == ahead.via).select("node", F.col("far").alias("root")),
                          "component-pointers")
        changed = (pointers.withColumnRenamed("root", "before").join(following, "node")
                   .where("before <> root").limit(1).count())
        pointers = following
        if not changed:
            return pointers
