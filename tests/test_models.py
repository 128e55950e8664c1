"""Learned models: exact recovery on rows built here with a known relation,
held-out accuracy on the test tables, and whole-row coverage."""

from __future__ import annotations

import math
import os

from stratalink.functions.numbers import count_ptbr


def test_count_ptbr(spark):
    df = spark.createDataFrame(
        [("1.234",), ("1.234.567",), ("12.0",), ("12",), (" 7 ",), ("1,5",), ("12.5",), ("",), (None,), ("n/d",)], "t string"
    )
    got = [r[0] for r in df.select(count_ptbr("t")).collect()]
    assert got == [1234, 1234567, 12, 12, 7, None, None, None, None, None]


def _complaint_rows(spark):
    rates = {("Grupo A", "Banco"): 4e-5, ("Grupo A", "Cooperativa"): 9e-5, ("Grupo B", "Banco"): 2e-5}
    rows = []
    for i in range(600):
        (cat, tipo), rate = list(rates.items())[i % 3]
        clients = 50_000 + 7_919 * i
        total = round(clients * rate)
        written = f"{total // 1000}.{total % 1000:03d}" if total >= 1000 else str(total)
        clients_written = f"{clients:,}".replace(",", ".") if i % 7 == 0 else str(clients)
        rows.append(("2022", "1º", cat, tipo, f"{i:08d}", f"BANCO {i}", "1,0", written, clients_written, f"f{i % 4}.csv"))
    # odd rows: unknown client count, unknown type, an unseen group, unreadable counts
    rows.append(("2022", "2º", "Grupo A", "Banco", "00000001", "BANCO X", None, "15", None, "f0.csv"))
    rows.append(("2022", "2º", "Grupo A", None, "00000002", "BANCO Y", None, "15", "100000", "f0.csv"))
    rows.append(("2022", "2º", "Grupo Z", "Financeira", "00000003", "BANCO Z", None, "n/d", "200000", "f0.csv"))
    cols = (
        "ano string, trimestre string, categoria string, tipo string, cnpj_if string, institui__o_financeira string,"
        " _ndice string, quantidade_total_de_reclama__es string, quantidade_total_de_clientes___ccs_e_scr string,"
        " data_file string"
    )
    return spark.createDataFrame(rows, cols), rates
