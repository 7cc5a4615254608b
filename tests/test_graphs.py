import random
from collections import defaultdict

import pytest

from rollcall.operators.descendants import summarise_descendants
from rollcall.operators.graphs import connected_components, find_roots
from tests.builders import make_dataframe
from tests.compare import assert_rows, collect_sorted_rows


def get_ancestors(node, parents):
    """Return the node followed by its distinct ancestors, nearest first."""
    chain = []
    while node in parents and node not in chain:
        chain.append(node)
        node = parents[node]
    return chain


def test_find_roots_handles_long_chains_missing_parents_and_cycles(spark):
    parents = {0: None, **{n: n - 1 for n in range(1, 300)}}
    parents |= {400: 999, 401: 400, 500: 500, 501: 502, 502: 501, 503: 501}
    rows = [(node, parent, 2, f"at {node}") for node, parent in parents.items()]
    edges = make_dataframe(
        spark, rows, "node int, parent int, length int, label string"
    )
    expected = [(n, "at 0", 2 * n) for n in range(300)] + [
        (400, "at 400", 0),
        (401, "at 400", 2),
    ]
    assert_rows(
        find_roots(edges), expected + [(n, None, None) for n in range(500, 504)]
    )


@pytest.mark.parametrize("with_loops", [False, True])
def test_summarises_descendants_of_nested_selected_nodes(spark, with_loops):
    rng = random.Random(3)
    parents = {n: n - rng.randint(1, 4) for n in range(80)}
    if with_loops:
        parents |= {n: n - 1 for n in range(21, 34)} | {20: 33, 60: 60, 5: 6, 6: 5}
    selected = set(rng.sample(sorted(parents), 30)) | {60}
    labels = {node: rng.choice("abc") for node in parents}
    subtrees = defaultdict(list)
    for node in parents:
        for depth, ancestor in enumerate(get_ancestors(node, parents)):
            subtrees[ancestor].append((-depth, labels[node], node))
    expected = [
        (
            node,
            len(subtree) - 1,
            sum(n for *_, n in subtree) - node,
            -min(subtree)[0],
            min(subtree)[1],
        )
        for node, subtree in subtrees.items()
        if node in selected
    ]
    rows = [
        (node, parent, node in selected, node, labels[node])
        for node, parent in parents.items()
    ]
    nodes = make_dataframe(
        spark, rows, "node int, parent int, is_chosen boolean, weight int, label string"
    )
    assert_rows(summarise_descendants(nodes), expected)


def test_connected_components_of_path_star_and_pair(spark, many_tasks):
    path = [f"p{n}" for n in random.Random(0).sample(range(200), 200)]
    star = ["hub", *(f"s{n}" for n in range(200))]
    edges = [
        *zip(path, path[1:]),
        *(("hub", node) for node in star),
        ("", "x"),
        ("x", ""),
    ]
    components = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(make_dataframe(spark, edges, "a string, b string"))
    ):
        components[component].append(node)
    assert sorted(components.values()) == sorted(map(sorted, [path, star, ["", "x"]]))
