"""The hierarchy walk agrees with a brute-force walk on random parent graphs with cycles and dangling ids."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kitbase.operators import hierarchy
from kitbase.schemas import SCHEMAS


def brute_force(parents: dict[int, int | None], licensed: set[int]):
    lineage, lic, faults = {}, {}, {}
    for start in parents:
        chain, cur = [start], parents[start]
        while cur is not None and cur in parents and cur not in chain:
            chain.append(cur)
            cur = parents[cur]
        lic[start] = any(c in licensed for c in chain)
        if cur is None:
            lineage[start] = (chain[-1], len(chain) - 1, list(reversed(chain)))
        elif parents[start] == start:
            faults[start] = "self_parent"
        elif cur == start:
            faults[start] = "cycle"
        elif parents[start] not in parents:
            faults[start] = "dangling_parent"
        else:
            faults[start] = "below_fault"
    return lineage, lic, faults


graphs = st.integers(min_value=1, max_value=14).flatmap(
    lambda n: st.tuples(
        st.lists(st.one_of(st.none(), st.integers(min_value=1, max_value=n + 2)), min_size=n, max_size=n),
        st.sets(st.integers(min_value=1, max_value=n), max_size=3),
    )
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graphs)
def test_walk_matches_brute_force(spark, graph):
    parent_list, licensed = graph
    parents = {i + 1: p for i, p in enumerate(parent_list)}
    themes = spark.createDataFrame([(i, f"t{i}", p) for i, p in parents.items()], SCHEMAS["themes"])
    walk = hierarchy.theme_walk(themes)
    want_lineage, want_lic, want_faults = brute_force(parents, licensed)
    got_lineage = {r.id: (r.root_id, r.depth, list(r.path)) for r in hierarchy.theme_lineage(walk).collect()}
    got_lic = {r.id: r.is_licensed for r in hierarchy.licensed_themes(walk, licensed or {0}).collect()}
    got_faults = {r.id: r.fault for r in hierarchy.hierarchy_faults(walk).collect()}
    assert got_lineage == want_lineage
    assert got_lic == want_lic
    assert got_faults == want_faults
