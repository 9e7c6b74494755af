"""Connected components against a plain search, on random links, a long path and a star."""

import random

from shopstream.llm.components import connected_components


def test_components(spark):
    rng = random.Random(5)
    path = [f"p{i:02}" for i in rng.sample(range(40), 40)]
    links = [(f"r{rng.randrange(60)}", f"r{rng.randrange(60)}") for _ in range(40)]
    links += list(zip(path, path[1:])) + [(f"s{i}", "s5") for i in range(30)] + links[:5]
    root = {x: x for link in links for x in link if link[0] != link[1]}
    for _ in root:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    got = connected_components(spark.createDataFrame(links, "a string, b string")).collect()
    assert len(got) == len(root) and {r.node: r.root for r in got} == root
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
