"""Connected components on paths, stars and random graphs."""

import random

from stockline.llm.components import connected_components


def test_graphs(spark):
    rng = random.Random(6)
    links = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(501, 560)] + [(100, 99 - i) for i in range(20)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)] + [(7, 7), (None, 3), (900, 901), (901, 900)]
    group = {}
    for a, b in links:
        if a is not None and a != b:
            joined = group.get(a, {a}) | group.get(b, {b})
            group.update(dict.fromkeys(joined, joined))
    frame = spark.createDataFrame(links, "a int, b int").repartition(5)
    assert {r.node: r.component for r in connected_components(frame).collect()} == {n: min(g) for n, g in group.items()}
    assert connected_components(frame.limit(0)).collect() == []
