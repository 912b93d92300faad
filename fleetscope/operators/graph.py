"""The network of vehicle moves between stations: PageRank and connected components.

Both are iterative DataFrame jobs: each step is a join of the edge list with the current
node values and a grouped aggregate, so the work is spread by node over the cluster. Each
step's result is checkpointed to the shared checkpoint folder: plans stay the same size at
every step, and a lost executor costs a re-read rather than a re-run of earlier steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.scalars import with_one_row
from fleetscope.session import shared_dir

CHAIN = 10
# Chains after which the scores are extrapolated once.
EXTRAPOLATE_AFTER = (3, 6)


def _fixed(df: DataFrame) -> DataFrame:
    """Materialise a step's result in the shared checkpoint folder, cutting its lineage, so
    every step plans against small stored inputs and a lost executor re-reads, not re-runs."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def flow_nodes(flows: DataFrame) -> DataFrame:
    """Every station appearing at either end of a move."""
    return flows.select(F.col("from_station").alias("station_id")).union(
        flows.select(F.col("to_station").alias("station_id"))
    ).distinct()


def station_flow_rank(flows: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 2000) -> DataFrame:
    """PageRank of stations over moves weighted by count; scores sum to 1.

    Each node's score is ``(1 - d) / N`` plus ``d`` times the weighted in-flow of score, plus
    ``d`` times the score of nodes without out-moves spread evenly over all nodes.

    Because both the teleport and the spreading of dangling score are uniform, the solution
    is proportional to the fixed point of ``y = (1 - d) / N + d * P^T y``, which needs no
    global sum per step. Steps are therefore chained ``CHAIN`` at a time in one plan, each
    reading the previous step once, then checkpointed; the result is normalised once at the
    end. Stops when a chain changes the scores by less than ``tol`` in total.
    """
    flows = _fixed(flows.select("from_station", "to_station", "moves"))
    nodes = flow_nodes(flows)
    n = nodes.agg(F.count(F.lit(1)).cast("double").alias("_n"))
    nodes = _fixed(with_one_row(nodes, n))
    out_w = flows.groupBy("from_station").agg(F.sum("moves").alias("_out"))
    edges = _fixed(
        flows.join(out_w, "from_station").select(
            F.col("from_station").alias("src"), F.col("to_station").alias("dst"), (F.col("moves") / F.col("_out")).alias("share")
        )
    )
    def step(y: DataFrame) -> DataFrame:
        inflow = edges.join(y.withColumnRenamed("station_id", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("score") * F.col("share")).alias("_in")
        )
        return nodes.join(inflow.withColumnRenamed("dst", "station_id"), "station_id", "left").select(
            "station_id",
            (F.lit(1.0 - damping) / F.col("_n") + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("score"),
        )

    y = _fixed(nodes.select("station_id", (F.lit(1.0) / F.col("_n")).alias("score")))
    steps = 0
    chains = 0
    while steps < max_iter:
        start = y
        chains += 1
        if chains in EXTRAPOLATE_AFTER:
            # Keep the chain's last three iterates and extrapolate each score (Aitken's
            # delta-squared). The iteration converges from any start, so this only saves steps.
            for _ in range(CHAIN - 2):
                y = step(y)
            y0 = _fixed(y)
            y1 = _fixed(step(y0))
            y2 = _fixed(step(y1))
            y = _fixed(_aitken(y0, y1, y2))
        else:
            for _ in range(CHAIN):
                y = step(y)
            y = _fixed(y)
        steps += CHAIN
        change = y.join(start.withColumnRenamed("score", "_old"), "station_id").agg(
            F.sum(F.abs(F.col("score") - F.col("_old")))
        ).first()[0]
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"the scores have not settled after {max_iter} steps")
    total = y.agg(F.sum("score").alias("_total"))
    return with_one_row(y, total).select("station_id", (F.col("score") / F.col("_total")).alias("score"))


def _aitken(y0: DataFrame, y1: DataFrame, y2: DataFrame) -> DataFrame:
    """Per-node Aitken extrapolation of three successive iterates, kept only where it is
    well defined and positive."""
    a = y0.withColumnRenamed("score", "_a")
    b = y1.withColumnRenamed("score", "_b")
    joined = y2.join(a, "station_id").join(b, "station_id")
    denom = F.col("score") - F.lit(2.0) * F.col("_b") + F.col("_a")
    guess = F.col("score") - F.try_divide(F.pow(F.col("score") - F.col("_b"), 2), denom)
    usable = guess.isNotNull() & (guess > 0) & ~F.isnan(guess)
    return joined.select("station_id", F.when(usable, guess).otherwise(F.col("score")).alias("score"))


def station_flow_components(flows: DataFrame) -> DataFrame:
    """Connected components of the undirected move graph, labelled by their least station id.

    Labels spread by minimum along edges until no label changes; the number of steps is the
    graph's diameter, not its size.
    """
    flows = _fixed(flows.select("from_station", "to_station"))
    pairs = flows.select(F.col("from_station").alias("a"), F.col("to_station").alias("b"))
    edges = _fixed(pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = _fixed(flow_nodes(flows).select("station_id", F.col("station_id").alias("component")))
    while True:
        nbr = edges.join(labels.withColumnRenamed("station_id", "a"), "a").groupBy("b").agg(F.min("component").alias("_nbr"))
        new = _fixed(
            labels.join(nbr.withColumnRenamed("b", "station_id"), "station_id", "left").select(
                "station_id",
                "component",
                F.least(F.col("component"), F.coalesce(F.col("_nbr"), F.col("component"))).alias("_next"),
            )
        )
        changed = new.where(F.col("_next") != F.col("component")).limit(1).count()
        labels = new.select("station_id", F.col("_next").alias("component"))
        if changed == 0:
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("station_id", "component", "size")
