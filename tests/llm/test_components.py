import random

import pandas as pd

from opsframe.llm.components import connected_components


def test_links_that_change_when_computed_again(spark):
    """Each made-up group of ten is linked as a new random tree whenever its links are computed."""
    def trees(frames):
        chance = random.SystemRandom()
        for frame in frames:
            for group in frame["id"]:
                nodes = chance.sample(range(10 * group, 10 * group + 10), 10)
                yield pd.DataFrame({"a": nodes[1:], "b": [nodes[chance.randrange(n)] for n in range(1, 10)]})

    found = {r.node: r.root for r in connected_components(spark.range(50).mapInPandas(trees, "a long, b long")).collect()}
    assert found == {node: node // 10 * 10 for node in range(500)}
