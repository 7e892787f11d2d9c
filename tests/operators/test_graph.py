from itertools import pairwise
from random import Random

import pytest

from lousa.operators.graph import connected_components, find_roots
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_find_roots_resolves_chains_and_detects_cycles(spark):
    long_chain = dict(pairwise(range(100)))
    chain_into_cycle = {**dict(pairwise(range(200, 350))), 349: 340}
    star = dict.fromkeys(range(1000, 1200), 50)
    parents = {**long_chain, **chain_into_cycle, **star, 500: 500, 501: 500}

    def walk_to_root(node):
        path = [node]
        while path[-1] in parents:
            if parents[path[-1]] in path:
                return node, None, None
            path.append(parents[path[-1]])
        return node, path[-1], len(path) - 1

    edges = make_df(spark, "node bigint, parent bigint", parents.items())
    assert_same_rows(find_roots(edges), map(walk_to_root, parents))


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = Random(0)
    edges = [
        *pairwise(rng.sample(range(-100, 100), 200)),
        *((5000, leaf) for leaf in range(1000, 1200)),
        *((rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(150)),
        *[(600, 600), (601, 602), (602, 601), (601, 602)],
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    assert_same_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)),
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )
