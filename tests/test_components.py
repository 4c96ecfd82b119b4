import random

import pytest

from panelcast.operators.components import connected_components
from panelcast.session import session_settings
from tests.rows import rows_to_dict


@pytest.mark.parametrize("links_per_batch", [1, 10_000])
def test_root_is_minimum_node_for_long_chains_and_large_stars(
    spark, frame, links_per_batch
):
    nodes = [f"{i:04}" for i in range(900)]
    random.Random(2).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:850]
    ring = nodes[850:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star * 2),
        *zip(ring, ring[1:] + ring[:1]),
        ("alone", "alone"),
    ]
    batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(links_per_batch)}
    with session_settings(spark, batch_conf):
        roots = rows_to_dict(
            connected_components(frame("a string, b string", edges)), "node", "root"
        )
    assert roots == {
        node: min(component)
        for component in (chain, star, ring)
        for node in sorted(component)[1:]
    }
