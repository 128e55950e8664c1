"""Splittable CSV reads agree with the files-table parser."""

import os
import tempfile
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from stratalink.plans import intake
from stratalink.sinks.lake import Lake
from stratalink.sources import delimited


def _materialise(spark, tables_dir):
    """Write the delivered files of a test table to a fresh folder."""
    root = tempfile.mkdtemp(prefix="delivered-", dir=spark.conf.get("spark.checkpoint.dir"))
    pdf = pd.read_parquet(os.path.join(tables_dir, "source_files.parquet"))
    for path, content in zip(pdf.path, pdf.content):
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as f:
            f.write(bytes(content))
    return root


def test_listing_and_family_read(spark, sf01):
    root = _materialise(spark, sf01)
    listed = delimited.list_files(spark, root, ["*Reclamacoes/*.csv"])
    rel = sorted(r.relative_path for r in listed.collect())
    pdf = pd.read_parquet(os.path.join(sf01, "source_files.parquet"))
    assert rel == sorted(p for p in pdf.path if "Reclamacoes/" in p and p.endswith(".csv"))
    paths = [r.path for r in listed.filter(F.col("length") > 0).collect()]
    stacked = delimited.read_family(spark, paths, ";", "ISO-8859-1")
    lake = Lake.scratch(spark, "csvcmp")
    intake.load_raw_layer(spark, intake.source_files(spark, sf01), lake).collect()
    raw = spark.table(f"{lake.raw_db}.raw_reclamacoes")
    assert [c.lower() for c in stacked.columns if c != "_source_file"] == [c.lower() for c in raw.columns]
    got = Counter(tuple(r) for r in stacked.drop("_source_file").collect())
    exp = Counter(tuple(r) for r in raw.collect())
    assert got == exp


def test_file_tree_equals_files_table(spark, sf01):
    from stratalink.sources.files import read_file_tree

    root = _materialise(spark, sf01)
    tree = {r.path: (bytes(r.content), r.length) for r in read_file_tree(spark, root).collect()}
    pdf = pd.read_parquet(os.path.join(sf01, "source_files.parquet"))
    assert tree == {p: (bytes(c), int(n)) for p, c, n in zip(pdf.path, pdf.content, pdf.length)}
