from collections import Counter

from pyspark.sql import functions as F

from stratalink.plans import intake
from stratalink.plans.presets import RATINGS_MAIN_HEADER
from stratalink.sinks.lake import Lake

import filesref as ref


def test_manifest(spark, sf01):
    got = {(r.path, r.length) for r in intake.file_manifest_job(spark, sf01).collect()}
    exp = {(p, n) for p, _, n in ref.load_files(sf01) if p.endswith((".csv", ".tsv"))}
    assert got == exp


def test_header_inventory_and_quarantine(spark, sf01):
    inv = {r.path: r for r in intake.header_inventory_job(spark, sf01).collect()}
    q = {r.path: r for r in intake.quarantine_report(intake.source_files(spark, sf01)).collect()}
    files = list(ref.family_files(sf01))
    assert set(inv) == {f[0] for f in files} == set(q)
    for path, fam, d, header, data in files:
        r = inv[path]
        nh = len(ref.split_fields(header, d)) if header is not None else 0
        assert (r.family, r.header, r.fields, r.data_lines) == (fam, header, nh, len(data))
        bad = sum(1 for x in data if len(ref.split_fields(x, d)) != nh) if header is not None else 0
        assert q[path].bad_lines == bad
        assert q[path].status == ("quarantined" if bad else "loaded")
        assert q[path].rows == (0 if bad else len(data))


def test_sanitize_headers(spark, sf01):
    got = {(r.path, r.position): (r.original, r.safe, r.dropped) for r in intake.sanitize_headers_job(spark, sf01).collect()}
    exp = {}
    for path, fam, d, header, data in ref.family_files(sf01):
        if header is None:
            continue
        names = [ref.unquote(x) or "" for x in ref.split_fields(header, d)]
        for i, (o, s) in enumerate(zip(names, ref.safe_names(names))):
            exp[(path, i)] = (o, s, s.lower().startswith("unnamed"))
    assert got == exp


def test_safe_name_rules(spark):
    df = spark.createDataFrame([(["a b", "a-b", "A.b", "a_b_1", "", "Preço (R$)", "x" * 70, "Unnamed: 3"],)], "h array<string>")
    from stratalink.functions.headers import safe_header

    got = df.select(safe_header("h").alias("s")).first().s
    assert got == ref.safe_names(["a b", "a-b", "A.b", "a_b_1", "", "Preço (R$)", "x" * 70, "Unnamed: 3"])
    assert got[:4] == ["a_b", "a_b_1", "A_b_2", "a_b_1_1"]
    assert got[4] == "_c4" and got[5] == "Pre_o__R__" and got[6] == "x" * 60


def test_extension_scan(spark, sf01):
    got = {r.path: r for r in intake.extension_dialect_scan_job(spark, sf01).collect()}
    for path, content, length in ref.load_files(sf01):
        if not path.endswith((".csv", ".tsv")):
            assert path not in got
            continue
        d = "\t" if path.endswith(".tsv") else ","
        r = got[path]
        if length == 0:
            assert (r.fields, r.rows, r.mismatched) == (0, 0, 0)
            continue
        ls = ref.lines_of(content, "utf-8")
        n = len(ref.split_fields(ls[0], d))
        rest = [x for x in ls[1:] if x != ""]
        assert (r.delimiter, r.fields, r.rows) == (d, n, len(rest))
        assert r.mismatched == sum(1 for x in rest if len(ref.split_fields(x, d)) != n)


def _stacked_expected(tables_dir, family):
    rows, order = [], {}
    for path, fam, d, header, data in sorted(ref.family_files(tables_dir)):
        if fam != family or header is None:
            continue
        names = ref.safe_names([ref.unquote(x) or "" for x in ref.split_fields(header, d)])
        for n in names:
            order.setdefault(n.lower(), n)
        for line in data:
            vals = [ref.unquote(x) for x in ref.split_fields(line, d)]
            rows.append({n.lower(): (vals[i] if i < len(vals) else None) for i, n in enumerate(names)})
    cols = [n for n in order.values() if not n.lower().startswith("unnamed")]
    return cols, Counter(tuple(r.get(c.lower()) for c in cols) for r in rows)


def test_raw_layer_load(spark, sf01):
    lake = Lake.scratch(spark, "rawtest")
    report = {r.family: (r.files, r.rows) for r in intake.load_raw_layer(spark, intake.source_files(spark, sf01), lake).collect()}
    files = list(ref.family_files(sf01))
    exp = {}
    for path, fam, d, header, data in files:
        f, n = exp.get(fam, (0, 0))
        exp[fam] = (f + 1, n + len(data))
    assert report == exp
    for fam, table in (("bancos", "raw_bancos"), ("empregados", "raw_empregados"), ("reclamacoes", "raw_reclamacoes")):
        cols, rows = _stacked_expected(sf01, fam)
        if not cols:
            continue
        df = spark.table(f"{lake.raw_db}.{table}")
        assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
        assert all(t == "string" for _, t in df.dtypes)
        assert Counter(tuple(r) for r in df.collect()) == rows


def test_typed_scan(spark, sf01):
    got = {r.column: r.type for r in intake.typed_raw_scan_job(spark, sf01).collect()}
    cols, rows = _stacked_expected(sf01, "reclamacoes")
    import re

    for i, c in enumerate(cols):
        vals = [r[i] for r in rows.elements() if r[i] not in (None, "")]
        ints = [v for v in vals if re.fullmatch(r"[+-]?[0-9]+", v)]
        if not vals:
            t = "string"
        elif len(ints) == len(vals):
            t = "int" if all(-(2**31) <= int(v) < 2**31 for v in ints) else "bigint"
        elif all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", v) for v in vals):
            t = "double"
        else:
            t = "string"
        assert got[c] == t, c


def test_positional_stack(spark, sf01):
    df = intake.positional_union_scan_job(spark, sf01)
    main = list(RATINGS_MAIN_HEADER)
    names = ref.safe_names(main)
    assert df.columns == names and names[20] == "Segmento" and names[0] == "employer_name"
    exp = Counter()
    for path, fam, d, header, data in ref.family_files(sf01):
        if fam != "empregados":
            continue
        for line in data:
            vals = [ref.unquote(x) for x in ref.split_fields(line, d)]
            exp[tuple(vals[i] if i < len(vals) else None for i in range(len(names)))] += 1
    assert Counter(tuple(r) for r in df.collect()) == exp and sum(exp.values()) > 0
