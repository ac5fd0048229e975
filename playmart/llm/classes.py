"""Group documents into equivalence classes using the edges between distinct fingerprints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from playmart.llm.rows import salted_lookup
from playmart.operators.graphs import connected_components
from playmart.operators.joins import skew_join
from playmart.scratch import written


def with_component_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `root`: the smallest node connected to each `node` by the (`source`, `target`) edges."""
    joined = skew_join(nodes, connected_components(edges), ["node"], "left")
    return joined.withColumn("root", coalesce("component", "node")).drop("component")


def with_class_ids(doc_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `class_id` to (`doc_id`, `node`) rows: the smallest `doc_id` in the connected component."""
    nodes = doc_nodes.groupBy("node").agg(F.min("doc_id").alias("first"))
    node_roots = written(with_component_roots(nodes, edges))
    classes = node_roots.groupBy("root").agg(F.min("first").alias("class_id"))
    node_classes = salted_lookup(node_roots, classes, "root", spread_by="node").select(
        "node", "class_id"
    )
    return salted_lookup(doc_nodes, node_classes, "node", spread_by="doc_id")
