import random

from tests.llm.corpus import brute_force_components
from tests.support import assert_same_rows
from viatica.llm.components import label_components


def test_labels_chains_stars_cycles_and_isolated_nodes_with_min_id(
    spark, many_partitions
):
    rng = random.Random(0)
    shuffled_ids = rng.sample(range(700), 700)
    chain = shuffled_ids[:300]
    star = shuffled_ids[300:500]
    rest = shuffled_ids[500:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *(rng.sample(rest, 2) for _ in range(120)),
    ]
    nodes_df = spark.range(700).selectExpr("-id AS node", "id AS first_id")
    edges_df = spark.createDataFrame(
        [(-a, -b) for a, b in edges + edges[:50]], "x long, y long"
    )
    components_df = label_components(nodes_df, edges_df).select(
        "first_id", "component_id"
    )
    assert_same_rows(components_df, enumerate(brute_force_components(700, edges)))
