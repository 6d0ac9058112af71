"""Connected components against a plain search."""

import random

from tickpanel.llm.components import connected_components


def plain_components(links):
    """Every linked node with the smallest node that it reaches, that node itself left out."""
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for first in sorted(near):
        todo = [] if first in found else [first]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = first
                todo += near[node]
    return sorted((node, first) for node, first in found.items() if node != first)


def test_components_of_chains_stars_and_random_links(spark):
    draw = random.Random(5)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)]
    links += [(k, k + 1) for k in range(1000, 1040)]  # a chain
    links += [(5000, k) for k in range(4000, 4050)]  # a star around its largest node
    links += links[:30] + [(None, 3), (7, None), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == plain_components(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")).isEmpty()
