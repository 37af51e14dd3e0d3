import os
from collections import defaultdict

from metalstream.operators.prices import daily_series, read_material_prices
from metalstream.plans import messages, prices


def test_approx_median_rank_within_bound(spark, sf001):
    series = daily_series(read_material_prices(spark, sf001)).collect()
    by_year = defaultdict(list)
    for r in series:
        by_year[(r.material, r.date.year)].append(r.price)
    for r in prices.approx_yearly_median_price(spark, sf001).collect():
        vals = sorted(by_year[(r.material, r.year)])
        n = len(vals)
        assert r.days == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.median_price]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1


def test_reply_components_match_union_find(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    from metalstream.operators import messages as M

    msgs = M.user_messages(spark.read.parquet(f"{root}/chat_messages.parquet")).collect()
    author = {m.message_id: m.author_id for m in msgs}
    parent = {a: a for a in author.values()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m in msgs:
        p = author.get(m.reply_to_id)
        if p is not None and p != m.author_id:
            ra, rb = find(m.author_id), find(p)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for a in parent:
        members[find(a)].append(a)
    want = {a: (min(members[find(a)]), len(members[find(a)])) for a in parent}
    got = {r.author_id: (r.component_id, r.size) for r in messages.author_reply_components(spark, root).collect()}
    assert got == want


def test_trend_fit_matches_numpy(spark, sf001):
    import datetime as dt
    import math

    import numpy as np

    rows = [r for r in daily_series(read_material_prices(spark, sf001)).collect() if r.price > 0]
    got = {r.material: r for r in prices.price_trend_fit(spark, sf001).collect()}
    for m in ("GOLD", "SILVER"):
        pts = [((r.date - dt.date(1990, 1, 1)).days / 365.25, math.log(r.price)) for r in rows if r.material == m]
        x, y = np.array([p[0] for p in pts]), np.array([p[1] for p in pts])
        slope, intercept = np.polyfit(x, y, 1)
        assert math.isclose(got[m].slope, slope, rel_tol=1e-6) and math.isclose(got[m].intercept, intercept, rel_tol=1e-6)
        assert got[m].points == len(pts)
