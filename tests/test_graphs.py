from metalstream.operators.graphs import _both_stars, connected_components, thread_roots


def _walk(parent, node):
    seen, depth, cur = set(), 0, node
    while True:
        p = parent.get(cur)
        if p is None or p not in parent:
            return cur, depth
        if cur in seen:
            return None, None
        seen.add(cur)
        cur, depth = p, depth + 1


def test_thread_roots_match_walking(spark):
    parent = {1: None, 2: 1, 3: 2, 4: 99, 5: 4, 6: 7, 7: 6, 8: 6, 9: 9, 10: None}
    for i in range(11, 300):  # one long chain
        parent[i] = i - 1 if i > 11 else 10
    rows = [(k, v) for k, v in parent.items()]
    got = {r.message_id: (r.root_id, r.depth) for r in thread_roots(spark.createDataFrame(rows, "message_id long, parent_id long")).collect()}
    for k in parent:
        assert got[k] == _walk(parent, k), k


def test_components_match_union_find(spark):
    # an ordered path of 600 ids (the worst case for plain label propagation), a reversed
    # path, a cycle, a star and random links
    import random

    rnd = random.Random(4)
    edges = [(1, 2), (2, 3), (5, 4), (7, 8), (8, 9), (9, 7), (20, 21)] + [(i, i + 1) for i in range(1000, 1600)]
    edges += [(i + 1, i) for i in range(2000, 2300)] + [(3000, 3000 + i) for i in range(1, 200)]
    edges += [(rnd.randint(5000, 5400), rnd.randint(5000, 5400)) for _ in range(300)]
    verts = {v for e in edges for v in e} | {100, 101}
    parent = {v: v for v in verts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: min(u for u in verts if find(u) == find(v)) for v in verts}
    size = {v: sum(1 for u in verts if comp[u] == comp[v]) for v in verts}
    got = connected_components(spark.createDataFrame([(v,) for v in verts], "id long"), spark.createDataFrame(edges, "src long, dst long"))
    assert {r.id: (r.component_id, r.size) for r in got.collect()} == {v: (comp[v], size[v]) for v in verts}


def test_a_round_of_components_has_a_small_plan(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 2)], "src long, dst long")
    rewritten = _both_stars(edges)
    assert {tuple(r) for r in rewritten.collect()} == {(1, 2), (2, 1), (1, 3), (3, 1)}
    assert rewritten._jdf.queryExecution().optimizedPlan().collectLeaves().size() <= 4
