import json
from collections import Counter

import pandas as pd
import pytest

from stratalink.plans import landing
from stratalink.sinks.lake import Lake

import filesref as ref
from oracle import assert_same_rows

LANDING_ORDER = [("reclamacoes", ";", "latin-1", "Reclamacoes"), ("bancos", "\t", "utf-8", "Bancos"), ("empregados", "|", "utf-8", "Empregados")]


def _expected_landing(tables_dir):
    out = Counter()
    for path, content, length in ref.load_files(tables_dir):
        if not path.endswith((".csv", ".tsv")) or length == 0:
            continue
        hit = next((x for x in LANDING_ORDER if x[3] in path), None)
        if hit is None:
            continue
        fam, d, enc, _ = hit
        ls = ref.lines_of(content, enc)
        header = [ref.unquote(x) or "" for x in ref.split_fields(ls[0], d)]
        keys = []
        for i, h in enumerate(header):
            k = h if h.strip() else f"Unnamed: {i}"
            n = sum(1 for x in header[:i] if x == h) if h.strip() else 0
            keys.append(f"{k}.{n}" if n else k)
        data = [x for x in ls[1:] if x != ""]
        if any(len(ref.split_fields(x, d)) != len(header) for x in data):
            continue
        for x in data:
            vals = [ref.unquote(v) for v in ref.split_fields(x, d)]
            out[(f"raw_{fam}", path, json.dumps(dict(zip(keys, vals)), sort_keys=True))] += 1
    return out


def test_json_landing(spark, sf01):
    got = Counter(
        (r.target, r.data_file, json.dumps(json.loads(r.raw_data), sort_keys=True))
        for r in landing.json_landing_load_job(spark, sf01).collect()
    )
    assert got == _expected_landing(sf01) and sum(got.values()) > 0


def test_landing_rerun_appends_with_new_ids(spark, sf001):
    from stratalink.sources.tables import read_table

    lake = Lake.scratch(spark, "landtwice")
    files = read_table(spark, sf001, "source_files")
    landing.land_files(spark, files, lake)
    once = Counter((r.data_file, r.raw_data) for r in spark.table(f"{lake.raw_db}.raw_reclamacoes").collect())
    landing.land_files(spark, files, lake)
    t = spark.table(f"{lake.raw_db}.raw_reclamacoes")
    ids = [r.id for r in t.select("id").collect()]
    assert len(ids) == len(set(ids)) and sorted(ids) == list(range(1, len(ids) + 1))
    twice = Counter((r.data_file, r.raw_data) for r in t.collect())
    assert twice == Counter({k: 2 * v for k, v in once.items()})


def test_payload_keys_match_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same_rows(landing.json_payload_keys_job(spark, d), d, landing.JSON_PAYLOAD_KEYS_SQL)


def _family(path):
    for fam, _, _, token in LANDING_ORDER:
        if token in path:
            return fam
    return None


def test_expand_against_python(spark, odd):
    pdf = pd.read_parquet(odd + "/landing_rows.parquet")
    fams = {}
    for p, raw in zip(pdf.data_file, pdf.raw_data):
        fam = _family(p)
        if fam:
            fams.setdefault(fam, []).append(json.loads(raw))
    got = {r.family: (r.keys, r.rows_in, r.rows_kept) for r in landing.json_trusted_expand_job(spark, odd).collect()}
    exp = {}
    for fam, objs in fams.items():
        keys = set().union(*[o.keys() for o in objs])
        kept = sum(1 for o in objs if all(o.get(k) is not None for k in keys))
        exp[fam] = (len(keys), len(objs), kept)
    assert got == exp


def test_join_or_stack_branches(spark):
    c = spark.createDataFrame([("A", "1"), (None, "2")], "banco string, ano string")
    b = spark.createDataFrame([("A", "S1"), ("B", "S2")], "nome string, segmento string")
    r = spark.createDataFrame([("x",)], "company string")
    out, branch = landing.join_or_stack(c, b, r)
    assert branch == "joined" and out.count() == 2 and set(out.columns) == {"banco", "ano", "nome", "segmento"}
    out, branch = landing.join_or_stack(c.withColumnRenamed("banco", "outro"), b, r)
    assert branch == "complaints_only" and out.count() == 2
    empty = spark.createDataFrame([], "nome string, segmento string")
    out, branch = landing.join_or_stack(c, empty, r)
    assert branch == "stacked" and out.count() == 3 and len(out.columns) == 5
    e = spark.createDataFrame([], "a string")
    out, branch = landing.join_or_stack(e, e, e)
    assert branch == "none"


def test_join_or_stack_job_runs(spark, sf01):
    r = landing.join_or_stack_delivery_job(spark, sf01).collect()
    assert len(r) == 1 and r[0].branch in ("joined", "complaints_only", "stacked", "none")


def test_review_sample_bounds(spark, sf01):
    import math

    out = landing.review_sample_by_family_job(spark, sf01)
    again = landing.review_sample_by_family_job(spark, sf01)
    assert sorted(r.id for r in out.collect()) == sorted(r.id for r in again.collect())
    src = spark.read.parquet(sf01 + "/landing_rows.parquet")
    assert out.drop("family").exceptAll(src).isEmpty()
    pdf = pd.read_parquet(sf01 + "/landing_rows.parquet")
    fam = pdf.data_file.map(lambda p: "reclamacoes" if "Reclamacoes" in p else "bancos" if "Bancos" in p else "empregados" if "Empregados" in p else "other")
    n = Counter(fam)
    kept = Counter(r.family for r in out.collect())
    for f, cnt in n.items():
        assert abs(kept.get(f, 0) - 0.01 * cnt) <= 4 * math.sqrt(0.01 * cnt) + 2
