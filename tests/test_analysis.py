"""Queries without an SQL statement, checked against brute-force Python versions."""

import math
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from helpers import aliases
from pennant import jobs
from pennant.operators import teams
from pennant.operators.cleaning import clean_events
from pennant.plans import analysis, reports
from pennant.sources import tables


def test_alias_closure_follows_chains_and_cycles(spark):
    # made-up renames: a chain of three, a two-name cycle, a self loop and a tail into a cycle
    pairs = [("A", "B"), ("B", "C"), ("C", "Final"), ("X", "Y"), ("Y", "X"), ("S", "S"), ("T", "X")]
    got = {r.alias: (r.final, r.steps) for r in teams.alias_closure(aliases(spark, pairs)).collect()}
    assert got == {"A": ("Final", 3), "B": ("Final", 2), "C": ("Final", 1), "X": ("X", None),
                   "Y": ("X", None), "S": ("S", None), "T": ("X", None)}


def test_alias_closure_on_stored_map(spark, odd):
    al = tables.team_aliases(spark, odd)
    edges = dict((r.alias, r.franchise) for r in al.collect())
    got = {r.alias: (r.final, r.steps) for r in teams.alias_closure(al).collect()}
    for a in edges:
        seen, cur, steps = [a], edges[a], 1
        while cur in edges and cur not in seen:
            seen.append(cur)
            cur, steps = edges[cur], steps + 1
        if cur in edges:
            cycle = seen[seen.index(cur):]
            assert got[a] == (min(cycle), None)
        else:
            assert got[a] == (cur, steps)


def _exact_entries(spark, folder):
    return clean_events(tables.stat_events(spark, folder), tables.team_aliases(spark, folder)).toPandas()


def test_approx_distinct_within_bounds(spark, odd):
    ev = tables.stat_events(spark, odd)
    exact = {(r.year, r.league): r.n for r in ev.groupBy("year", "league").agg(
        F.countDistinct("player").alias("n")).collect()}
    for r in analysis.approx_distinct_players(ev).collect():
        n = exact[(r.year, r.league)]
        assert abs(r.players_est - n) <= (1 if n < 20 else 0.05 * n)


def test_approx_quantiles_within_rank_error(spark, odd):
    pdf = _exact_entries(spark, odd)
    for r in analysis.approx_stat_quantiles(clean_events(tables.stat_events(spark, odd),
                                                           tables.team_aliases(spark, odd))).collect():
        vals = sorted(pdf[pdf.statistic == r.statistic].value)
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks)


def test_frequent_leaders_support(spark, odd):
    pdf = _exact_entries(spark, odd)
    total = len(pdf)
    counts = Counter(pdf.player)
    got = {r.player: r.entries_est for r in jobs.approx_frequent_leaders(spark, odd).collect()}
    for p, c in counts.items():
        if c >= 0.001 * total:
            assert p in got and abs(got[p] - c) <= 0.0005 * total
        if c < 0.0005 * total:
            assert p not in got


def test_name_variant_groups_brute_force(spark, odd):
    ev, pl = tables.stat_events(spark, odd), tables.season_players(spark, odd)
    names = Counter([x for x in ev.toPandas().player if x]) + Counter([x for x in pl.toPandas().player_name if x])

    def fold(s):
        d = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
        return " ".join(d.replace("*", "").split()).lower()

    groups = defaultdict(list)
    for n in names:
        groups[fold(n)].append(n)
    want = {f: (" | ".join(sorted(v)), len(v), sum(names[x] for x in v)) for f, v in groups.items() if len(v) >= 2}
    got = {r.folded: (r.variants, r.variant_count, r.rows) for r in analysis.name_variant_groups(ev, pl).collect()}
    assert got == want


def test_heatmap_shape_and_scaling(spark, odd):
    hm = reports.dominance_heatmap(tables.stat_events(spark, odd)).toPandas()
    assert hm.player.nunique() <= 30
    assert (hm.categories >= 2).all()
    for stat, g in hm.groupby("stat"):
        vals = g.value.dropna()
        if len(vals) and vals.max() > vals.min():
            assert g.scaled[g.value.notna()].between(0, 1).all() and g.scaled[g.value.isna()].isna().all()
        else:
            assert (g.scaled == 0.5).all()
    assert set(hm[hm.stat == "era"].label) <= {"Earned Run Average"}
    assert (hm[hm.value.isna()].text == "").all()


def test_histogram_counts_sum_to_values(spark, odd):
    ps = jobs._player_seasons(spark, odd)
    hist = reports.stat_histogram(ps).toPandas()
    assert hist.n.sum() == ps.where(F.col("batting_avg").isNotNull()).count()
    assert list(hist.bin) == list(range(1, 21))


def test_histogram_edge_cases(spark):
    # made-up averages: all equal, plus a null
    one = spark.createDataFrame([(0.3,), (0.3,), (None,)], "batting_avg double")
    rows = reports.stat_histogram(one).collect()
    assert [(r.bin, r.lo, r.hi, r.n) for r in rows] == [(1, 0.3, 0.3, 2)]
    assert reports.stat_histogram(one.where("batting_avg > 1")).count() == 0


def test_kpi_of_empty_inputs_is_zeros(spark):
    # made-up empty inputs
    ps = spark.createDataFrame([], "player_name string, year int, home_runs double, batting_avg double")
    ev = spark.createDataFrame([], "year int, statistic string")
    (r,) = reports.kpi_summary(ps, ev).collect()
    assert tuple(r) == (0, 0, 0, 0.0, 0, 0)


def test_percentile_rank_is_partition_independent(spark, small):
    base = jobs.stat_percentile_ranks(spark, small)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = jobs.stat_percentile_ranks(spark, small)
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_heatmap_brute_force(spark, small):
    from pennant import vocab
    ev = tables.stat_events(spark, small).toPandas()
    cols = dict(vocab.REPORT_MAP)
    ev = ev[ev.statistic.isin(list(cols)) & ev.player.notna() & ev.value.notna()].copy()
    ev["stat"] = ev.statistic.map(cols)
    best = ev.groupby(["player", "stat"]).value.max()
    cats = best.groupby(level=0).size()
    chosen = sorted([(-n, p) for p, n in cats.items() if n >= 2])[:30]
    stats = sorted(set(best.index.get_level_values(1)))
    want = {}
    for s in stats:
        vals = {p: best.get((p, s)) for _, p in chosen}
        present = [v for v in vals.values() if v is not None]
        lo, hi = (min(present), max(present)) if present else (None, None)
        for n, p in chosen:
            v = vals[p]
            scaled = 0.5 if not present or hi <= lo else (None if v is None else (v - lo) / (hi - lo))
            want[(p, s)] = (-n, v, None if scaled is None else round(scaled, 9))
    got = {(r.player, r.stat): (r.categories, r.value, None if r.scaled is None else round(r.scaled, 9))
           for r in reports.dominance_heatmap(tables.stat_events(spark, small)).collect()}
    assert got == want


def test_exact_median_matches_pandas(spark, odd):
    from pennant.operators.relations import exact_median
    pdf = _exact_entries(spark, odd)
    want = pdf.groupby("statistic").value.median().to_dict()
    entries = clean_events(tables.stat_events(spark, odd), tables.team_aliases(spark, odd))
    got = {r.statistic: r.median for r in exact_median(entries, ["statistic"], "value").collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
