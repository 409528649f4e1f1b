"""Connected components by randomized contraction (Boegeholz, Brand and Todor, ICDE 2020).

In each iteration, every vertex picks a representative among the vertices it is known to be connected to,
and the graph is contracted onto the representatives. Each iteration is expected to eliminate at least a
quarter of the vertices, so even a long path takes only a logarithmic number of iterations, each cheaper
than the last. No component ever has to be collected on a single node.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmart.operators.skew import join_lookup
from reachmart.session import materialize_as_table

# One million edges per chunk at Spark's default Arrow batch size.
BATCHES_PER_CHUNK = 100


def connected_components(
    edges: DataFrame, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Return ``vertex, component`` for each vertex of the undirected edges ``a, b``.

    The component id is an arbitrary vertex of that component. Self-loops are ignored.
    """
    remaining_edges = materialize_as_table(
        edges.filter(F.col("a") != F.col("b")).select("a", "b").distinct()
    )
    edges_per_chunk = batches_per_chunk * int(
        edges.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    mappings = []
    while (edge_count := remaining_edges.count()) or not mappings:
        # Larger partitions contract more of the graph, so use fewer partitions as the edge count drops.
        num_partitions = max(1, math.ceil(edge_count / max(edges_per_chunk, 1)))
        representatives = _pick_representatives(
            remaining_edges.coalesce(num_partitions), len(mappings), batches_per_chunk
        )
        mappings.append(materialize_as_table(representatives.coalesce(num_partitions)))
        remaining_edges = materialize_as_table(
            _contract_edges(remaining_edges, mappings[-1]).coalesce(num_partitions)
        )
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        joined = join_lookup(mapping, final_labels, ["component"], "left")
        component = F.coalesce("final", "component").alias("component")
        components = materialize_as_table(joined.select("vertex", component))
    return components


def _pick_representatives(
    edges: DataFrame, seed: int, batches_per_chunk: int
) -> DataFrame:
    """Map each vertex to the vertex with the lowest random priority that any task finds it connected to.

    Each task runs union-find on bounded chunks of its edges, acting as a map-side combiner.
    """

    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, batches_per_chunk):
            a, b, priority_a, priority_b = pa.concat_batches(chunk).columns
            encoded_endpoints = pa.concat_arrays([a, b]).dictionary_encode()
            codes = encoded_endpoints.indices.to_numpy()
            priority = np.empty(len(encoded_endpoints.dictionary), np.int64)
            priority[codes] = pa.concat_arrays([priority_a, priority_b]).to_numpy()
            priority_order = np.argsort(priority)
            left, right = np.argsort(priority_order)[codes].reshape(2, -1)

            root = np.arange(len(priority))
            while (root[left] != root[right]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[left], root[right]),
                    np.minimum(root[left], root[right]),
                )
                while (root != root[root]).any():
                    root = root[root]

            vertices = encoded_endpoints.dictionary.take(priority_order)
            columns = [
                vertices,
                pa.array(priority[priority_order][root]),
                vertices.take(root),
            ]
            yield pa.record_batch(columns, names=["vertex", "priority", "component"])

    vertex_type = edges.schema["a"].dataType.simpleString()
    prioritized_edges = edges.select(
        "a",
        "b",
        *(
            F.xxhash64(F.lit(seed), endpoint).alias(f"priority_{endpoint}")
            for endpoint in "ab"
        ),
    )
    labels = prioritized_edges.mapInArrow(
        label_chunks, f"vertex {vertex_type}, priority long, component {vertex_type}"
    )
    return labels.groupBy("vertex").agg(
        F.min(F.struct("priority", "component"))["component"].alias("component")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their representatives, then drop self-loops and duplicate edges."""
    endpoints = edges.select("a", "b", F.explode(F.array("a", "b")).alias("vertex"))
    contracted_edges = (
        join_lookup(endpoints, representatives, ["vertex"])
        .groupBy(F.struct("a", "b").alias("edge"))
        .agg(F.min("component").alias("a"), F.max("component").alias("b"))
    )
    return contracted_edges.filter(F.col("a") != F.col("b")).select("a", "b").distinct()
