import random
from itertools import pairwise

from tests.support import assert_rows_equal, configured, create_df
from tickloom.operators.components import connected_components


def test_finds_chain_star_and_cycle_components_across_tasks(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(-(2**61), 2**61), 420)
    chain = nodes[:300]
    star = nodes[300:400]
    cycle = nodes[400:]
    edges = [
        *pairwise(chain),
        *[(max(star), node) for node in star],
        *pairwise([*cycle, cycle[0]]),
        *pairwise(cycle),
    ]
    edges_df = create_df(
        spark, "one bigint, other bigint", rng.sample(edges, len(edges))
    )
    # Use tiny batches so that the distributed iterations do nearly all the work.
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        roots_df = connected_components(edges_df, links_at_once=3)
    assert_rows_equal(
        roots_df,
        [
            (node, min(component))
            for component in (chain, star, cycle)
            for node in component
            if node != min(component)
        ],
    )


def test_empty_graph_returns_no_rows(spark):
    assert_rows_equal(
        connected_components(create_df(spark, "one bigint, other bigint", [])), []
    )
