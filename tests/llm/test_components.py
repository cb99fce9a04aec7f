import random

import numpy as np

from stintwise.llm.components import connected_components, local_components
from tests.llm.brute_force import connected_component_roots
from tests.llm.made_up import create_df


def make_test_edges() -> list[tuple[int, int]]:
    """Return edges for a shuffled chain, a star, a random graph, a self-loop and a duplicate edge."""
    rng = random.Random(5)
    chain = rng.sample(range(40), 40)
    random_edges = [
        (rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)
    ]
    star_edges = [(99, leaf) for leaf in range(50, 99)]
    return [
        *zip(chain, chain[1:], strict=False),
        *star_edges,
        *random_edges,
        (45, 45),
        (50, 99),
    ]


def test_distributed_components_match_brute_force(spark):
    expected = connected_component_roots(200, make_test_edges())
    actual = connected_components(
        create_df(spark, make_test_edges(), "node long, other long")
    ).collect()
    assert sorted(actual) == [
        (node, root) for node, root in enumerate(expected) if node != root
    ]


def test_local_components_match_brute_force():
    actual = local_components(200, *np.array(make_test_edges()).T)
    assert list(actual) == connected_component_roots(200, make_test_edges())
