"""Connected components against a plain search, and the passes that they take."""

import random

from taxilens.llm import components


def found(spark, links):
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_equals_a_search(spark):
    """Invented links: chains, repeated and reversed links, one node with many."""
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(500, n) for n in range(501, 700)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    links += [(b, a) for a, b in links[::3]] + links[::5]
    smallest = {n: n for link in links if link[0] != link[1] for n in link}
    for _ in smallest:
        for a, b in links:
            if a != b:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    assert found(spark, links) == smallest


def test_stars_take_one_pass(spark, monkeypatch):
    written, stored = [], components.stored
    monkeypatch.setattr(components, "stored", lambda table, name: written.append(name) or stored(table, name))
    assert found(spark, [(n, 1) for n in range(2, 50)]) == {n: 1 for n in range(1, 50)}
    assert len(written) == 2


def test_no_links(spark):
    assert found(spark, []) == {}
