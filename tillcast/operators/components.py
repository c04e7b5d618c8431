"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.sources.scratch import RollingCheckpoint, materialize

# Maps edges and a seed to (node, merged_into) pairs. Each pair must be connected by those edges.
MergeStep = Callable[[DataFrame, int], DataFrame]


def assign_node_ids(df: DataFrame, node_col: str) -> DataFrame:
    """Assign a unique ID to each row, materializing the result so the IDs are stable."""
    return materialize(df.withColumn(node_col, F.monotonically_increasing_id()))


def with_component(
    df: DataFrame, node_col: str, links: DataFrame, merge_step: MergeStep | None = None
) -> DataFrame:
    """Add a ``component`` column that identifies each node's connected component.

    Node IDs are numeric, and ``links`` is an edge list with columns ``a`` and ``b``. Each
    iteration merges every node into its minimum-hash neighbour, unless ``merge_step`` overrides
    this. That shrinks any graph by a constant factor, so even a long path takes O(log n)
    iterations, each smaller than the last. No iteration collects a whole component or a node's
    adjacency list in one place.
    """
    mappings = _contract_graph(links, merge_step or _find_min_hash_neighbours)
    labelled = df.withColumn("component", F.col(node_col))
    if not mappings:
        return labelled
    # Compose the mappings in reverse so each join is only as large as that iteration's mapping.
    final_mapping = mappings.pop()
    while mappings:
        final_mapping = _relabel_nodes(mappings.pop(), "merged_into", final_mapping)
    return _relabel_nodes(labelled, "component", final_mapping)


def _contract_graph(links: DataFrame, merge_step: MergeStep) -> list[DataFrame]:
    """Contract the graph until no edges remain, and return each iteration's node mapping.

    Each edge checkpoint is released as soon as the next one is written.
    """
    mappings = []
    with RollingCheckpoint() as checkpoint:
        while (links := checkpoint.store(_normalize_edges(links))).count():
            mapping = materialize(merge_step(links, len(mappings)))
            mappings.append(mapping)
            links = _relabel_nodes(_relabel_nodes(links, "a", mapping), "b", mapping)
    return mappings


def _normalize_edges(links: DataFrame) -> DataFrame:
    return (
        links.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_hash_neighbours(links: DataFrame, seed: int) -> DataFrame:
    """Map each node in ``links`` to the minimum-hash node among itself and its neighbours."""
    min_hash_endpoint = (
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS lower_end"
    )
    return (
        links.selectExpr("explode(array(a, b)) AS node", min_hash_endpoint)
        .groupBy("node")
        .agg(F.expr(f"min_by(lower_end, xxhash64({seed}, lower_end)) AS merged_into"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with the node it was merged into, if any."""
    lookup = mapping.selectExpr(f"node AS {node_col}", "merged_into AS _new_name")
    joined = df.join(lookup, node_col, "left")
    return joined.withColumn(node_col, F.coalesce("_new_name", node_col)).select(
        *df.columns
    )
