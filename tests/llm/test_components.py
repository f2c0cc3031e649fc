import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.support.compare import rows
from tests.support.frames import frame
from yardbook.llm.components import EDGE_SCHEMA, UnionFind, find_connected_components


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_union_find_maps_nodes_to_component_minimum(edges):
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    union_find = UnionFind(np.array(edges, np.int64).ravel())
    left_indices = 2 * np.arange(len(edges))
    union_find.unite(left_indices, left_indices + 1)
    expected = {
        node: min(members)
        for node, members in components.items()
        if node > min(members)
    }
    assert dict(zip(*union_find.edges())) == expected


def test_finds_components_spanning_multiple_partitions(spark):
    nodes = random.Random(1).sample(range(-300, 300), 600)
    chains = nodes[:400], nodes[400:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] * 2
    result_df = find_connected_components(
        frame(spark, EDGE_SCHEMA, edges).repartition(7)
    )
    assert rows(result_df) == sorted(
        (n, min(chain)) for chain in chains for n in chain if n > min(chain)
    )
