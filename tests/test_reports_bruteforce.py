"""Reports without a simple SQL statement, checked against brute force."""

import math
import os
from collections import Counter, defaultdict

import duckdb
import pandas as pd
import pytest

from stratalink.plans import complaints, profiles

from oracle import assert_same_rows, duckdb_rows


def test_segment_rollup_matches_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same_rows(complaints.segment_quarter_rollup_job(spark, d), d, complaints.SEGMENT_QUARTER_ROLLUP_SQL)


def _exact_entities(tables_dir):
    from stratalink.functions import sqltext as q

    sql = f"""SELECT {q.lenient_int('ano')} AS y, {q.quarter('trimestre')} AS qt,
              {q.entity('cnpj_if', 'institui__o_financeira')} AS e FROM complaint_reports"""
    return duckdb_rows(tables_dir, sql)[1]


def test_approx_distinct_within_ten_percent(spark, sf01):
    exact = defaultdict(set)
    for y, qt, e in _exact_entities(sf01):
        if y is not None and qt is not None:
            exact[(y, qt)].add(e)
    got = {(r.year, r.quarter): r.distinct_institutions for r in complaints.approx_distinct_institutions_job(spark, sf01).collect()}
    assert set(got) == set(exact)
    for k, v in got.items():
        assert abs(v - len(exact[k])) <= 0.1 * len(exact[k])


def test_heavy_hitters_bounds(spark, sf01):
    rows = _exact_entities(sf01)
    n = len(rows)
    counts = Counter(e for _, _, e in rows)
    got = {r.entity: r.est_rows for r in complaints.approx_heavy_hitters_job(spark, sf01).collect()}
    for e, c in counts.items():
        if c >= 0.01 * n:
            assert e in got
        if c < 0.009 * n:
            assert e not in got
    for e, v in got.items():
        assert abs(v - counts[e]) <= 0.001 * n


def test_index_quantiles_rank_bounds(spark, sf01):
    from stratalink.functions import sqltext as q

    _, rows = duckdb_rows(
        sf01, f"SELECT {q.lenient_int('ano')} AS y, {q.decimal_ptbr('_ndice')} AS v FROM complaint_reports"
    )
    by_year = defaultdict(list)
    for y, v in rows:
        if y is not None and v is not None:
            by_year[y].append(v)
    got = complaints.approx_index_quantiles_job(spark, sf01).collect()
    assert {r.year for r in got} == set(by_year)
    for r in got:
        vals = sorted(by_year[r.year])
        n = len(vals)
        assert r.rows == n and r.p50 <= r.p90
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def _union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for x in list(parent):
        comp[find(x)].append(x)
    return {x: min(members) for members in comp.values() for x in members}


def test_null_profile_against_pandas(spark, odd):
    got = {(r.table, r.column): r for r in profiles.column_null_profile_job(spark, odd).collect()}
    for t in profiles.RAW_TABLES:
        pdf = pd.read_parquet(os.path.join(odd, f"{t}.parquet"))
        for c in pdf.columns:
            s = pdf[c]
            r = got[(t, c)]
            nn = s.dropna().astype(str)
            assert r.rows == len(s)
            assert r.nulls == int(s.isna().sum())
            assert r.blanks == int(nn.str.fullmatch(r"\s*").sum())
            assert r["distinct"] == nn.nunique()


def test_parse_failures_against_sql(spark, odd):
    from stratalink.functions import sqltext as q

    got = {(r.table, r.column): (r.non_blank, r.failed) for r in profiles.number_parse_failures_job(spark, odd).collect()}
    checks = [(t, c, q.decimal_ptbr) for t, cs in profiles.CHECKED_DECIMALS.items() for c in cs]
    checks += [(t, c, q.lenient_int) for t, cs in profiles.CHECKED_INTEGERS.items() for c in cs]
    assert set(got) == {(t, c) for t, c, _ in checks}
    for t, c, conv in checks:
        nb = f"{c} IS NOT NULL AND NOT regexp_full_match({c}, '\\s*')"
        _, rows = duckdb_rows(odd, f"SELECT count(*) FILTER (WHERE {nb}), count(*) FILTER (WHERE {nb} AND {conv(c)} IS NULL) FROM {t}")
        assert got[(t, c)] == rows[0], (t, c)
