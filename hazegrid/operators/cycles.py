"""Find and rank the cycles of a permutation by pointer jumping (Wyllie, 1979), without collecting any cycle."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from hazegrid.storage import COMPRESSION_OPTIONS, broadcast_if_small, snapshot

_JUMPS_PER_PASS = 3  # Each pass quadruples the pointer stride
_MAX_BROADCAST_CYCLES = 500_000


def rank_cycles(edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `next`), label each node with its cycle and its position in that cycle.

    `cycle` is the smallest node in the cycle, and `steps` is the forward distance to that node.

    Every node must have exactly one predecessor, so joins are not skewed and a cycle of n nodes takes log n passes.
    Node values may be wide, so the passes shuffle order-preserving surrogate IDs instead.
    """
    sorted_edges = (
        snapshot(edges, "links", options=COMPRESSION_OPTIONS)
        .repartitionByRange("node")
        .sortWithinPartitions("node")
    )
    nodes = snapshot(
        sorted_edges.withColumn("number", monotonically_increasing_id()),
        "nodes",
        options=COMPRESSION_OPTIONS,
    )
    successors = nodes.selectExpr("next", "number AS node").join(
        nodes.selectExpr("node AS next", "number"), "next"
    )
    ranked_ids = _rank_by_pointer_jumping(
        successors.selectExpr("node", "number AS next")
    )
    ranked_nodes = nodes.select("number", "node").join(
        ranked_ids.withColumnRenamed("node", "number"), "number"
    )
    ranked_nodes = snapshot(
        ranked_nodes.drop("number"), "placed-nodes", options=COMPRESSION_OPTIONS
    )
    cycle_starts = snapshot(
        ranked_nodes.filter("steps = 0").selectExpr("cycle", "node AS smallest"),
        "cycle-starts",
    )
    labelled_nodes = ranked_nodes.join(
        broadcast_if_small(cycle_starts, _MAX_BROADCAST_CYCLES), "cycle"
    )
    return snapshot(
        labelled_nodes.selectExpr("node", "smallest AS cycle", "steps"),
        "ranked-cycles",
        options=COMPRESSION_OPTIONS,
    )


def _rank_by_pointer_jumping(edges: DataFrame) -> DataFrame:
    """Rank nodes by concatenating four paths of `stride` nodes per pass, removing closed cycles from the working set.

    In a cycle of at most 2 * `stride` nodes, the path from every node revisits the smallest node within that distance.
    In a longer cycle no node repeats that soon. All nodes of a cycle therefore finish in the same pass.
    """
    state = snapshot(
        edges.selectExpr("node", "next", "node AS cycle", "0L AS steps"),
        "cycles",
        options=COMPRESSION_OPTIONS,
    )
    stride, closed_cycles = 1, []
    while True:
        next_state = state.withColumn("is_closed", lit(False))
        for jump in range(1, _JUMPS_PER_PASS + 1):
            steps_ahead = f"{jump * stride}L + ahead.steps"
            next_state = next_state.join(
                state.selectExpr("node AS next", "struct(*) AS ahead"), "next"
            ).selectExpr(
                "node",
                "ahead.next",
                "least(cycle, ahead.cycle) AS cycle",
                f"if(ahead.cycle < cycle, {steps_ahead}, steps) AS steps",
                f"is_closed OR ahead.cycle = cycle AND {steps_ahead} - steps <= {2 * stride}L AS is_closed",
            )
        observation = Observation()
        pass_result = snapshot(
            next_state.observe(observation, expr("count_if(NOT is_closed) AS n_open")),
            "cycles",
            options=COMPRESSION_OPTIONS,
        )
        closed_cycles.append(
            pass_result.filter("is_closed").select("node", "cycle", "steps")
        )
        if not observation.get["n_open"]:
            return reduce(DataFrame.union, closed_cycles)
        state = pass_result.filter("NOT is_closed").drop("is_closed")
        stride = stride * (_JUMPS_PER_PASS + 1)
