"""The incremental refresh, against a plain-Python linking of all delivered lines."""

import os
import re
from collections import Counter, defaultdict

import pytest
from filesref import family_files, safe_names, split_fields, unquote

from stratalink.plans.by_header import CONTRACTS, header_spellings
from stratalink.plans.presets import SCORES
from stratalink.streaming import refresh

PLAIN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
FIGURES = ("ano", "trimestre", "categoria", "tipo", "indice", "total_reclamacoes", "total_clientes")


def typed(value, kind):
    if value is None or kind == "string":
        return value
    text = (value.replace(".", "").replace(",", ".") if kind == "double" else value).strip(" ")
    if not re.fullmatch(PLAIN, text):
        return None
    if kind == "double":
        return float(text)
    whole = text.split(".")[0]
    number = int(whole) if whole.strip("+-") else 0
    return number if -(2**31) <= number < 2**31 else None


def name_key(name):
    return None if name is None else re.sub("[^A-Z0-9 ]", "", name.upper().replace(" PRUDENCIAL", "")).strip(" ")


def id_key(tax_id):
    digits = None if tax_id is None else re.sub("[^0-9]", "", tax_id)
    return digits and (digits.lstrip("0") or "0")


def expected(folder, wanted=lambda path: True):
    rows = defaultdict(list)
    for path, family, delimiter, header, lines in family_files(folder):
        if header is None or not wanted(path):
            continue
        names = [n.lower() for n in safe_names([unquote(f) or "" for f in split_fields(header, delimiter)])]
        for line in lines:
            values = [unquote(f) or None for f in split_fields(line, delimiter)]
            row = {}
            for f in CONTRACTS[family].fields:
                at = next((names.index(s.lower()) for s in header_spellings(f) if s.lower() in names), len(values))
                row[f.name] = typed(values[at] if at < len(values) else None, f.type)
            rows[family].append(row)
    ratings, figures = defaultdict(list), defaultdict(list)
    for r in rows["empregados"]:
        ratings[name_key(r["nome"])].append((r["match_percent"], *[r[s] for s in SCORES]))
    for r in rows["reclamacoes"]:
        figures[id_key(r["cnpj_if"])].append(tuple(r[c] for c in FIGURES))
    ratings.pop(None, None), figures.pop(None, None)
    out = Counter()
    for b in rows["bancos"]:
        for rating in ratings.get(name_key(b["nome"]), [(None,) * 8]):
            for figure in figures.get(id_key(b["cnpj"]), [(None,) * 7]):
                out[b["cnpj"], b["nome"], b["segmento"], *rating, *figure] += 1
    return out


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def parts(lake):
    return {os.path.join(d, f) for d, _, files in os.walk(f"{lake.root}/refresh") for f in files if f.endswith(".parquet")}


def test_one_run_links_everything(spark, sf001, odd):
    for folder in (sf001, odd):
        want = expected(folder)
        assert rows_of(refresh.incremental_refresh_job(spark, folder)) == want and want
