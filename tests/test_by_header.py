"""Jobs that follow each file's own header, against a plain-Python reading of the files."""

import json
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from filesref import family_files, safe_names, split_fields, unquote
from pyspark.sql import functions as F

from stratalink.plans import by_header, intake
from stratalink.plans.presets import BANKS
from stratalink.sinks.lake import Lake

# Header names, made safe, that feed each trusted complaint column.
COMPLAINT_NAMES = {
    "ano": ["ano"],
    "trimestre": ["trimestre"],
    "categoria": ["categoria"],
    "tipo": ["tipo"],
    "cnpj_if": ["cnpj_if", "cnpj"],
    "instituicao_financeira": ["institui__o_financeira", "instituicao_financeira"],
    "indice": ["_ndice", "indice"],
    "total_reclamacoes": ["quantidade_total_de_reclama__es", "total_reclamacoes"],
    "total_clientes": ["quantidade_total_de_clientes___ccs_e_scr", "total_clientes"],
}
NUMBERS = ("ano", "total_reclamacoes", "total_clientes")


def whole(text):
    t = (text or "").strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    n = int(float(t.split(".")[0] or 0)) if t.split(".")[0] in ("", "+", "-") else int(t.split(".")[0])
    return n if -(2**31) <= n < 2**31 else None


def feeding(names, wanted):
    lower = [n.lower() for n in names]
    return next((lower.index(w) for w in wanted if w in lower), None)


def complaint_rows(path, delimiter, header, lines):
    names = safe_names([unquote(f) or "" for f in split_fields(header, delimiter)])
    at = {c: feeding(names, wanted) for c, wanted in COMPLAINT_NAMES.items()}
    for line in lines:
        values = [unquote(f) or None for f in split_fields(line, delimiter)]
        text = {c: values[i] if i is not None and i < len(values) else None for c, i in at.items()}
        yield (path, *(whole(v) if c in NUMBERS else v for c, v in text.items()))


def expected_quarters(folder):
    times = dict(pd.read_parquet(os.path.join(folder, "source_files.parquet"), columns=["path", "modified_at"]).itertuples(index=False, name=None))
    best = {}
    for path, family, delimiter, header, lines in family_files(folder):
        quarter = re.search(r"[0-9]{4}_tri_[0-9]{2}", path.rsplit("/", 1)[-1])
        if family == "reclamacoes" and quarter and lines:
            best[quarter[0]] = max(best.get(quarter[0], ((pd.Timestamp.min, ""),)), ((times[path], path), delimiter, header, lines), key=lambda b: b[0])
    return Counter(row for (_, path), delimiter, header, lines in best.values() for row in complaint_rows(path, delimiter, header, lines))


@pytest.fixture
def quarters(spark):
    return Lake.scratch(spark, "q").table_path("t", "quarters")


def stored(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_quarters_hold_their_latest_file(spark, sf01, odd, quarters):
    for folder in (sf01, odd):
        got = by_header.quarter_files_current_job(spark, folder).collect()
        assert Counter(tuple(r) for r in got) == expected_quarters(folder) and got
    files = intake.source_files(spark, sf01)
    first = by_header.refresh_quarters(spark, files.filter(F.crc32(F.col("path").cast("binary")) % 2 == 0), quarters).count()
    assert Counter(tuple(r) for r in by_header.refresh_quarters(spark, files, quarters).collect()) == expected_quarters(sf01)
    before = stored(quarters)
    by_header.refresh_quarters(spark, files, quarters)
    assert first and before and stored(quarters) == before


def test_only_quarters_with_later_files_are_replaced(spark, quarters):
    def files(*rows):
        made = [(f"raw/Reclamacoes/{p}.csv", bytearray(c.encode("latin-1")), t) for p, c, t in rows]
        out = spark.createDataFrame(made, "path string, content binary, modified_at string")
        return out.withColumn("modified_at", F.col("modified_at").cast("timestamp_ntz")).withColumn("length", F.length("content").cast("bigint"))

    head = "Ano;CNPJ;Quantidade total de reclamações\r\n"
    a, b = ("1/2021_tri_01", head + "2021;1;5\r\n2021;1;5\r\n", "2021-05-01"), ("1/2021_tri_02", head + "2021;2;6\n", "2021-08-01")
    assert by_header.refresh_quarters(spark, files(a, b), quarters).count() == 3
    before = stored(quarters)
    newer = ("2/2021_tri_02", "ano;total_reclamacoes\n2021;1.234\n", "2021-09-01")
    ignored = [("3/2021_tri_01", head, "2022-01-01"), ("0/2021_tri_01", head + "2021;9;9\n", "2021-04-01")]
    out = by_header.refresh_quarters(spark, files(newer, *ignored), quarters)
    rows = Counter((r.ano, r.cnpj_if, r.total_reclamacoes) for r in out.collect())
    assert rows == {(2021, "1", 5): 2, (2021, None, 1): 1}
    same = {p: t for p, t in before.items() if "2021_tri_01" in p}
    assert same and same.items() <= stored(quarters).items()


def test_column_coverage(spark, sf01, odd):
    for folder in (sf01, odd):
        got = {(r.path, r.column): (r.header, r.filled, r.converted) for r in by_header.trusted_column_coverage_job(spark, folder).collect()}
        files = [f for f in family_files(folder) if f[3] is not None]
        assert len(got) == sum({"bancos": 3, "empregados": 10, "reclamacoes": 9}[f[1]] for f in files)
        for path, family, delimiter, header, lines in files:
            if family != "reclamacoes":
                continue
            originals = [unquote(f) or "" for f in split_fields(header, delimiter)]
            rows = list(complaint_rows(path, delimiter, header, lines))
            for i, (column, wanted) in enumerate(COMPLAINT_NAMES.items()):
                at = feeding(safe_names(originals), wanted)
                fields = [split_fields(line, delimiter) for line in lines] if at is not None else []
                filled = sum(1 for f in fields if at < len(f) and unquote(f[at]))
                assert got[path, column] == (None if at is None else originals[at], filled, sum(r[i + 1] is not None for r in rows))


def test_landed_rows_keep_json_types(spark, odd):
    out = {r.id: r for r in by_header.landing_trusted_conform_job(spark, odd).collect()}
    first = defaultdict(lambda: 1 << 60)
    landed = pd.read_parquet(os.path.join(odd, "landing_rows.parquet"))
    for i, path, raw in zip(landed.id, landed.data_file, landed.raw_data):
        if re.search("Reclamacoes|Bancos|Empregados", path):
            first[path, raw] = min(first[path, raw], i)
    assert set(first.values()) == set(out)
    for (path, raw), i in first.items():
        if "Reclamacoes" in path:
            payload = json.loads(raw)
            at = {c: feeding(safe_names(list(payload)), wanted) for c, wanted in COMPLAINT_NAMES.items()}
            for column, place in at.items():
                value = None if place is None else list(payload.values())[place]
                if value is not None and column in NUMBERS:
                    value = whole(value) if isinstance(value, str) else int(value)
                assert out[i][column] == (value if value is None or column in NUMBERS else str(value))


def test_numbers_and_text_in_payloads(spark):
    # made-up payloads for the test
    rows = [(1, '{"Geral": 3.8, "nome": 12}'), (2, '{"Geral": "3.8"}'), (3, '{"geral": "3,8", "Nome": null}'), (4, '{"Geral": 3.8, "nome": 12}')]
    landing = spark.createDataFrame([(i, "raw-data/Empregados/a.csv", raw) for i, raw in rows], "id long, data_file string, raw_data string")
    out = by_header.conform_landed(spark, landing, Lake.scratch(spark, "p")).select("id", "table", "geral", "nome").collect()
    assert {tuple(r) for r in out} == {(1, "trusted_empregados", 3.8, "12"), (2, "trusted_empregados", 38.0, None), (3, "trusted_empregados", 3.8, None)}


def test_typed_layer_loses_no_value(spark, sf01, odd):
    for folder in (sf01, odd):
        described = {(r.family, r.column): r for r in intake.typed_raw_load_job(spark, folder).collect()}
        filled, rows = Counter(), Counter()
        for _, family, delimiter, header, lines in family_files(folder):
            names = safe_names([unquote(f) or "" for f in split_fields(header, delimiter)]) if header is not None else []
            rows[family] += len(lines)
            for line in lines:
                filled.update((family, n.lower()) for n, f in zip(names, split_fields(line, delimiter)) if unquote(f))
        assert described and all((r.rows, r.filled) == (rows[k[0]], filled[k]) for k, r in described.items())


def test_types_of_long_integers(spark):
    df = spark.createDataFrame([("00416968", "99999999999999999999", "3.5", "x"), ("7", "1", None, "")], "a string, b string, c string, d string")
    assert dict(intake.with_inferred_types(df).dtypes) == {"a": "int", "b": "double", "c": "double", "d": "string"}
    assert [r.b for r in intake.with_inferred_types(df).collect()] == [1e20, 1.0]
    assert {r.column: r.type for r in intake.infer_types(df).collect()}["b"] == "bigint"


def test_rows_of_one_header_layout_do_not_meet_in_one_task(spark, capsys):
    rows = spark.createDataFrame([(1, '{"CNPJ": "1", "Nome": "A", "Segmento": "S1"}')], "id bigint, raw_data string")
    payloads = rows.select("id", F.from_json("raw_data", "map<string, variant>").alias("payload"))
    by_header.conform_payloads(payloads.repartition(2), BANKS).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
