import random

import pytest

from plantwatch.llm import graph


def plain_components(links):
    """The smallest node that each node can reach, by passing on smaller ones until nothing changes."""
    least = {node: node for link in links for node in link if link[0] != link[1]}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


@pytest.mark.parametrize("at_once", [3, graph.LINKS_AT_ONCE])
def test_components_match_a_plain_search(spark, at_once):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", min(at_once, 10_000))
    rng = random.Random(9)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    hub = [(2000, i) for i in range(2001, 2080)]
    links = chain + hub + [(rng.randrange(300), rng.randrange(300)) for _ in range(160)] + [(-5, 7), (-5, 7), (7, -5), (9999, 9999)]
    rng.shuffle(links)
    found = graph.components(spark.createDataFrame(links, "a long, b long").repartition(5), at_once).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len({r.node for r in found}) and {r.node: r.component for r in found} == plain_components(links)


def test_no_links_make_no_components(spark):
    assert graph.components(spark.createDataFrame([(4, 4)], "a long, b long")).count() == 0
    assert graph.components(spark.createDataFrame([], "a long, b long")).count() == 0
