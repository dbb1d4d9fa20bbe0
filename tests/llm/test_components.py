"""Connected components against a plain search."""

import random

import pytest

from devicewire.llm.components import components
from devicewire.llm.staging import Staging


def _smallest(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        open_ = [start]
        while open_:
            node = open_.pop()
            if node not in found:
                found[node] = start
                open_ += near[node]
    return {a: b for a, b in found.items() if a != b or b in {y for x, y in found.items() if x != y}}


@pytest.mark.parametrize("spread", [False, True])
def test_components_of_chains_stars_and_random_links(spark, spread):
    """``spread`` keeps Spark from gathering the few links in one task."""
    pick = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1200)]
    star = [(5000, 5000 + i) for i in range(300)]
    some = [(pick.randrange(2000, 2400), pick.randrange(2000, 2400)) for _ in range(180)]
    links = chain + star + some + [(-7, 9), (9, 9), (3, 3)]
    pick.shuffle(links)
    rows = spark.createDataFrame([*links, (None, 4)], "a long, b long").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(not spread).lower())
    try:
        found = components(rows, Staging(spark, "test-components"), "groups").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == len({r.id for r in found})
    assert {r.id: r.component_id for r in found} == _smallest(links)


def test_no_links_have_no_components(spark):
    nothing = spark.createDataFrame([], "a long, b long")
    assert components(nothing, Staging(spark, "test-components"), "none").count() == 0
