"""A plain-Python reading of delivered files, used to check the Spark jobs."""

from __future__ import annotations

import os
import re

import pandas as pd

FAMILY_RULES = [  # raw layer order
    ("bancos", "\t", "utf-8", lambda p, n: "Bancos" in p),
    ("empregados", "|", "utf-8", lambda p, n: "Empregados" in p),
    ("reclamacoes", ";", "latin-1", lambda p, n: "Reclamacoes" in p or "tri" in n),
]


def load_files(tables_dir: str) -> list[tuple[str, bytes, int]]:
    df = pd.read_parquet(os.path.join(tables_dir, "source_files.parquet"))
    return [(r.path, bytes(r.content), int(r.length)) for r in df.itertuples()]


def split_fields(line: str, d: str) -> list[str]:
    out, cur, inq = [], [], False
    for ch in line:
        if ch == '"':
            inq = not inq
            cur.append(ch)
        elif ch == d and not inq:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def unquote(f: str):
    if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
        return f[1:-1].replace('""', '"')
    return None if f == "" else f


def family_of(path: str):
    name = path.rsplit("/", 1)[-1]
    for fam, d, enc, test in FAMILY_RULES:
        if test(path, name):
            return fam, d, enc
    return None


def lines_of(content: bytes, enc: str) -> list[str]:
    text = content.decode(enc, errors="replace")
    return [re.sub("\r$", "", x) for x in text.split("\n")]


def family_files(tables_dir: str):
    for path, content, length in load_files(tables_dir):
        if not (path.endswith(".csv") or path.endswith(".tsv")):
            continue
        f = family_of(path)
        if f is None:
            continue
        fam, d, enc = f
        if length == 0:
            yield path, fam, d, None, []
            continue
        ls = lines_of(content, enc)
        yield path, fam, d, ls[0], [x for x in ls[1:] if x != ""]


def safe_names(names: list[str]) -> list[str]:
    out, taken = [], set()
    for i, n in enumerate(names):
        if n.strip() == "":
            n = f"_c{i}"
        n = re.sub(r"[^A-Za-z0-9_]", "_", n)[:60]
        if n.lower() in taken:
            k = 1
            while f"{n[:57]}_{k}".lower() in taken:
                k += 1
            n = f"{n[:57]}_{k}"
        taken.add(n.lower())
        out.append(n)
    return out
