"""Column names and types of the candidate tables.

The names follow the exam's public microdata dictionary, so they stay in the
source language; meanings are given in the README.
"""

from __future__ import annotations

# The four objective areas, in the order used by reports:
# natural sciences, human sciences, languages, mathematics.
AREAS = ("CN", "CH", "LC", "MT")

# Areas a score revision may name: the four objective areas and the essay.
REVISION_AREAS = ("CN", "CH", "LC", "MT", "REDACAO")

# Column that holds the score of each revisable area.
SCORE_COLUMN = {
    "CN": "NU_NOTA_CN",
    "CH": "NU_NOTA_CH",
    "LC": "NU_NOTA_LC",
    "MT": "NU_NOTA_MT",
    "REDACAO": "NU_NOTA_REDACAO",
}

# The 17 columns of a delivered landing file, in the standard order, with the
# Spark type each is read as.
LANDING_COLUMNS = (
    ("NU_INSCRICAO", "bigint"),
    ("NU_ANO", "int"),
    ("TP_FAIXA_ETARIA", "int"),
    ("TP_SEXO", "string"),
    ("CO_MUNICIPIO_PROVA", "int"),
    ("NO_MUNICIPIO_PROVA", "string"),
    ("SG_UF_PROVA", "string"),
    ("TP_PRESENCA_CN", "int"),
    ("TP_PRESENCA_CH", "int"),
    ("TP_PRESENCA_LC", "int"),
    ("TP_PRESENCA_MT", "int"),
    ("NU_NOTA_CN", "double"),
    ("NU_NOTA_CH", "double"),
    ("NU_NOTA_LC", "double"),
    ("NU_NOTA_MT", "double"),
    ("NU_NOTA_REDACAO", "double"),
    ("Q006", "string"),
)

LANDING_NAMES = tuple(name for name, _ in LANDING_COLUMNS)

# Columns of the state profile, in published order.
PROFILE_COLUMNS = (
    "SG_UF_PROVA",
    "med_nu_idade",
    "count_m",
    "count_f",
    "med_mt",
    "med_cn",
    "med_ch",
    "med_lc",
)


def presence(area: str) -> str:
    return f"TP_PRESENCA_{area}"


def score(area: str) -> str:
    return f"NU_NOTA_{area}"


def booklet(area: str) -> str:
    return f"CO_PROVA_{area}"


def answers(area: str) -> str:
    return f"TX_RESPOSTAS_{area}"
