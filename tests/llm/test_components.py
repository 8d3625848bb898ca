import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from curvefold.llm.components import connected_components, min_reachable_ids
from tests.llm.support import by_id, component_ids, table
from tests.support import session_settings

EDGES_SCHEMA = "a BIGINT, b BIGINT"


@given(
    st.permutations(range(-6, 6)),
    st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11))),
)
def test_min_reachable_ids_match_union_find(ids, edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    expected = component_ids(ids, [(ids[src], ids[dst]) for src, dst in edges])
    assert min_reachable_ids(np.array(ids), left, right).tolist() == list(
        expected.values()
    )


def test_connects_long_chain_and_star_across_partitions(spark, large_table_plans):
    chain = random.Random(1).sample(range(-300, 300), 600)
    edges = [*zip(chain, chain[1:]), *((2000, leaf) for leaf in range(1000, 1300))]
    ignored_edges = [(5000, 5000), (None, 1), (1000, 2000)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        roots = by_id(
            connected_components(table(spark, edges + ignored_edges, EDGES_SCHEMA))
        )
    expected = component_ids({node for edge in edges for node in edge}, edges)
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(table(spark, [], EDGES_SCHEMA)).count() == 0
