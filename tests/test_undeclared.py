"""Files without a declared dialect, against a plain-Python reading."""

import json
from collections import Counter

import pytest
from filesref import lines_of, load_files, safe_names, split_fields, unquote

from stratalink.plans.undeclared import land_undeclared, undeclared_dialect_landing_job


def landed(df):
    return Counter((r.path, r.charset, r.delimiter, tuple(json.loads(r.raw_data).items())) for r in df.collect())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_delivered_files(spark, request, which):
    folder, want = request.getfixturevalue(which), Counter()
    for path, content, _ in load_files(folder):
        if not path.endswith((".csv", ".tsv")):
            continue
        try:
            charset = content.decode("utf-8") is not None and "UTF-8"
        except UnicodeDecodeError:
            charset = "ISO-8859-1"
        header, *lines = lines_of(content.removeprefix(b"\xef\xbb\xbf"), charset)
        delimiter = max("\t|;,", key=lambda d: len(split_fields(header, d)))
        names = safe_names([unquote(f) or "" for f in split_fields(header, delimiter)])
        for line in filter(None, lines):
            values = [unquote(f) or None for f in split_fields(line, delimiter)] + [None] * len(names)
            want[path, charset, delimiter, tuple(zip(names, values))] += 1
    assert landed(undeclared_dialect_landing_job(spark, folder)) == want and want


def test_content_decides(spark):
    # made-up files
    files = {
        "x/marked.csv": "﻿nome;a,b\r\nItaú;1\r\n\r\nItaú;1\r\n".encode(),
        "x/latin.tsv": 'nome|"a|b"|a\nItaú|""|2|over\nshort\n'.encode("latin-1"),
        "one.csv": b"only\nvalue\n",
        "tie.csv": b"a;b,c\n1;2,3",
        "none.csv": b"",
        "head.csv": b"a,b",
        "other.txt": b"a,b\n1,2\n",
    }
    table = spark.createDataFrame([(p, bytearray(c), len(c)) for p, c in files.items()], "path string, content binary, length bigint")
    assert landed(land_undeclared(table)) == Counter(
        {
            ("x/marked.csv", "UTF-8", ";", (("nome", "Itaú"), ("a_b", "1"))): 2,
            ("x/latin.tsv", "ISO-8859-1", "|", (("nome", "Itaú"), ("a_b", None), ("a", "2"))): 1,
            ("x/latin.tsv", "ISO-8859-1", "|", (("nome", "short"), ("a_b", None), ("a", None))): 1,
            ("one.csv", "UTF-8", "\t", (("only", "value"),)): 1,
            ("tie.csv", "UTF-8", ";", (("a", "1"), ("b_c", "2,3"))): 1,
        }
    )
