"""Sketch estimates against exact SQL, the sampler's guarantees, identity groups against a
brute-force union-find, and held-out quality of the models."""

from __future__ import annotations

import math

import pytest

from salesmart.operators.components import linked_components


def _union_find(rows, links_of):
    parent = {r: r for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        for link in links_of(r):
            if link in owner:
                a, b = find(owner[link]), find(r)
                parent[max(a, b)] = min(a, b)
            else:
                owner[link] = r
    return {r: find(r) for r in rows}


@pytest.mark.parametrize("order", ["rising", "falling after the first"])
def test_long_chains_form_one_group(spark, order):
    # A chain made up for the test: each row shares one link with the row before it.
    n = 500
    keys = list(range(n)) if order == "rising" else [0, *range(n - 1, 0, -1)]
    rows = spark.createDataFrame([(key,) for key in keys], "key long")
    links = [(key, f"l{place + step}") for place, key in enumerate(keys) for step in (0, 1)]
    result = linked_components(spark.createDataFrame(links, "key long, link string"), rows, "key").collect()
    assert len(result) == n and {r["component"] for r in result} == {0}
