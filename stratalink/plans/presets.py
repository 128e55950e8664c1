"""The bank pipeline as a preset of generic specs.

Three source families (registry, employer ratings, quarterly complaints), the
trusted contract each is conformed to, and the delivery layout.  No operator
knows about banks; everything bank-specific lives here.
"""

from __future__ import annotations

from pyspark.sql import types as T

from stratalink.functions.numbers import decimal_ptbr, lenient_int
from stratalink.operators.conform import Contract, Field
from stratalink.sources.files import Family

# Trusted table names, per contract.
TRUSTED_BANKS = "trusted_bancos"
TRUSTED_REVIEWS = "trusted_empregados"
TRUSTED_COMPLAINTS = "trusted_reclamacoes"
DELIVERY_TABLE = "delivery_bancos"

# Raw table names, per family.
RAW_TABLES = {"bancos": "raw_bancos", "empregados": "raw_empregados", "reclamacoes": "raw_reclamacoes"}

BANKS = Contract(
    TRUSTED_BANKS,
    (
        Field("cnpj", "string", ("cnpj",)),
        Field("nome", "string", ("nome",)),
        Field("segmento", "string", ("segmento",)),
    ),
)


def _score(name: str, *aliases: str) -> Field:
    return Field(name, "double", aliases, decimal_ptbr)


# Score aliases list the clean spelling, a short spelling, and the spelling an
# accented header takes after header sanitising (``Alta liderança`` becomes
# ``Alta_lideran_a``).
REVIEWS = Contract(
    TRUSTED_REVIEWS,
    (
        Field("nome", "string", ("nome", "funcionario", "colaborador")),
        Field("segmento", "string", ("segmento", "area", "departamento")),
        Field("match_percent", "string", ("match_percent", "match", "aderencia")),
        _score("geral", "geral", "score_geral"),
        _score("cultura_e_valores", "cultura_e_valores", "cultura_valores"),
        _score("diversidade_e_inclusao", "diversidade_e_inclusao", "diversidade_inclusao", "diversidade_e_inclus_o"),
        _score("qualidade_de_vida", "qualidade_de_vida", "qualidade_vida"),
        _score("alta_lideranca", "alta_lideranca", "lideranca", "alta_lideran_a"),
        _score(
            "remuneracao_e_beneficios",
            "remuneracao_e_beneficios",
            "remuneracao_beneficios",
            "remunera__o_e_benef_cios",
        ),
        _score("oportunidades_de_carreira", "oportunidades_de_carreira", "oportunidades_carreira"),
    ),
)

COMPLAINTS = Contract(
    TRUSTED_COMPLAINTS,
    (
        Field("ano", "int", ("ano",), lenient_int),
        Field("trimestre", "string", ("trimestre",)),
        Field("categoria", "string", ("categoria",)),
        Field("tipo", "string", ("tipo",)),
        Field("cnpj_if", "string", ("cnpj_if", "cnpj")),
        Field("instituicao_financeira", "string", ("institui__o_financeira", "instituicao_financeira")),
        Field("indice", "string", ("_ndice", "indice")),
        Field("total_reclamacoes", "int", ("quantidade_total_de_reclama__es", "total_reclamacoes"), lenient_int),
        Field("total_clientes", "int", ("quantidade_total_de_clientes___ccs_e_scr", "total_clientes"), lenient_int),
    ),
)

SCORES = [
    "geral",
    "cultura_e_valores",
    "diversidade_e_inclusao",
    "qualidade_de_vida",
    "alta_lideranca",
    "remuneracao_e_beneficios",
    "oportunidades_de_carreira",
]

# Raw score column each trusted score is read from, in the sanitised spelling.
RAW_SCORE_COLUMNS = {
    "geral": "geral",
    "cultura_e_valores": "cultura_e_valores",
    "diversidade_e_inclusao": "diversidade_e_inclus_o",
    "qualidade_de_vida": "qualidade_de_vida",
    "alta_lideranca": "alta_lideran_a",
    "remuneracao_e_beneficios": "remunera__o_e_benef_cios",
    "oportunidades_de_carreira": "oportunidades_de_carreira",
}

COMPLAINT_COLUMNS = ["ano", "trimestre", "categoria", "tipo", "indice", "total_reclamacoes", "total_clientes"]

DELIVERY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("cnpj", "nome", "segmento", "match_percent")]
    + [T.StructField(s, T.DoubleType()) for s in SCORES]
    + [
        T.StructField("ano", T.IntegerType()),
        T.StructField("trimestre", T.StringType()),
        T.StructField("categoria", T.StringType()),
        T.StructField("tipo", T.StringType()),
        T.StructField("indice", T.StringType()),
        T.StructField("total_reclamacoes", T.IntegerType()),
        T.StructField("total_clientes", T.IntegerType()),
    ]
)
DELIVERY_COLUMNS = [f.name for f in DELIVERY_SCHEMA.fields]

# --- delivered file families ------------------------------------------------

# Families for the raw layer, tested in this order: registry listings (tab,
# UTF-8), employer ratings (vertical bar, UTF-8), quarterly complaints
# (semicolon, ISO-8859-1; also any file whose name holds "tri").
RAW_FAMILIES = (
    Family("bancos", "\t", "UTF-8", lambda p, n: p.contains("Bancos")),
    Family("empregados", "|", "UTF-8", lambda p, n: p.contains("Empregados")),
    Family("reclamacoes", ";", "ISO-8859-1", lambda p, n: p.contains("Reclamacoes") | n.contains("tri")),
)

# Landing routes, tested in this order on the case-sensitive path: complaints
# first, then registry, then ratings.  Each lands in its family's raw table
# with that family's dialect.
LANDING_FAMILIES = (
    Family("reclamacoes", ";", "ISO-8859-1", lambda p, n: p.contains("Reclamacoes")),
    Family("bancos", "\t", "UTF-8", lambda p, n: p.contains("Bancos")),
    Family("empregados", "|", "UTF-8", lambda p, n: p.contains("Empregados")),
)

# Header of the main employer-ratings layout, as delivered.  The variant
# ("_less") layout carries the tax id where this one has Segmento.
RATINGS_MAIN_HEADER = (
    "employer_name",
    "reviews_count",
    "culture_count",
    "salaries_count",
    "benefits_count",
    "employer-website",
    "employer-headquarters",
    "employer-founded",
    "employer-industry",
    "employer-revenue",
    "url",
    "Geral",
    "Cultura e valores",
    "Diversidade e inclusão",
    "Qualidade de vida",
    "Alta liderança",
    "Remuneração e benefícios",
    "Oportunidades de carreira",
    "Recomendam para outras pessoas(%)",
    "Perspectiva positiva da empresa(%)",
    "Segmento",
    "Nome",
    "match_percent",
)
