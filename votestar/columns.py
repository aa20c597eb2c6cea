"""Column lists of the election extracts and the regional levels.

These lists are data-model facts: the names and order of the columns the
election data service delivers, and which geography columns make up each
regional aggregation level.
"""

from __future__ import annotations

# The 43 columns of the candidate extract, in extract order.
CANDIDATE_COLUMNS = [
    "ANO_ELEICAO", "NUM_TURNO", "DESCRICAO_ELEICAO", "SIGLA_UF", "SIGLA_UE", "DESCRICAO_UE",
    "CODIGO_CARGO", "DESCRICAO_CARGO", "NUMERO_PARTIDO", "SIGLA_PARTIDO", "NOME_CANDIDATO",
    "NUMERO_CANDIDATO", "CPF_CANDIDATO", "NOME_URNA_CANDIDATO", "COD_SITUACAO_CANDIDATURA",
    "DES_SITUACAO_CANDIDATURA", "NOME_PARTIDO", "CODIGO_LEGENDA", "SIGLA_LEGENDA",
    "COMPOSICAO_LEGENDA", "NOME_COLIGACAO", "CODIGO_OCUPACAO", "DESCRICAO_OCUPACAO",
    "DATA_NASCIMENTO", "NUM_TITULO_ELEITORAL_CANDIDATO", "IDADE_DATA_ELEICAO", "CODIGO_SEXO",
    "DESCRICAO_SEXO", "COD_GRAU_INSTRUCAO", "DESCRICAO_GRAU_INSTRUCAO", "CODIGO_ESTADO_CIVIL",
    "DESCRICAO_ESTADO_CIVIL", "CODIGO_COR_RACA", "DESCRICAO_COR_RACA", "CODIGO_NACIONALIDADE",
    "DESCRICAO_NACIONALIDADE", "SIGLA_UF_NASCIMENTO", "CODIGO_MUNICIPIO_NASCIMENTO",
    "NOME_MUNICIPIO_NASCIMENTO", "DESPESA_MAX_CAMPANHA", "COD_SIT_TOT_TURNO", "DESC_SIT_TOT_TURNO",
    "EMAIL_CANDIDATO",
]

# The 15 columns of the party and coalition extract, in extract order.
COALITION_COLUMNS = [
    "ANO_ELEICAO", "NUM_TURNO", "DESCRICAO_ELEICAO", "SIGLA_UF", "SIGLA_UE", "CODIGO_CARGO",
    "DESCRICAO_CARGO", "TIPO_LEGENDA", "NUMERO_PARTIDO", "SIGLA_PARTIDO", "NOME_PARTIDO",
    "SIGLA_COLIGACAO", "NOME_COLIGACAO", "COMPOSICAO_COLIGACAO", "SEQUENCIAL_COLIGACAO",
]

# The 23 columns of the section-level vote extract, in extract order: the 21
# columns of the finest regional level plus the extract's generation stamp.
VOTE_COLUMNS = [
    "ANO_ELEICAO", "NUM_SECAO", "NUM_ZONA", "CODIGO_MICRO", "NOME_MICRO", "CODIGO_MESO",
    "NOME_MESO", "UF", "NOME_UF", "CODIGO_MACRO", "NOME_MACRO", "COD_MUN_TSE", "COD_MUN_IBGE",
    "NOME_MUNICIPIO", "NUM_TURNO", "DESCRICAO_ELEICAO", "SIGLA_UE", "CODIGO_CARGO",
    "DESCRICAO_CARGO", "NUMERO_CANDIDATO", "QTDE_VOTOS", "DATA_GERACAO", "HORA_GERACAO",
]

# Registered voters per election year and polling section.
ELECTORATE_COLUMNS = ["ANO_ELEICAO", "UF", "COD_MUN_TSE", "NOME_MUNICIPIO", "NUM_ZONA", "NUM_SECAO", "QTDE_ELEITORES"]

# Columns of the stored candidate dimension (besides its bigint ID).
CANDIDATE_DIM_COLUMNS = ["NOME_CANDIDATO", "NOME_URNA_CANDIDATO", "NUM_TITULO_ELEITORAL_CANDIDATO"]

# Base grouping columns shared by every regional level.
BASE_VOTE_KEY = [
    "ANO_ELEICAO", "SIGLA_UE", "NUM_TURNO", "DESCRICAO_ELEICAO", "CODIGO_CARGO",
    "DESCRICAO_CARGO", "NUMERO_CANDIDATO",
]

# Regional aggregation levels: level number -> grouping columns.  Level 3
# does not exist; level 8 (zone) branches off level 5, without municipality.
_L1 = BASE_VOTE_KEY + ["CODIGO_MACRO", "NOME_MACRO"]
_L2 = _L1 + ["UF", "NOME_UF"]
_L4 = _L2 + ["CODIGO_MESO", "NOME_MESO"]
_L5 = _L4 + ["CODIGO_MICRO", "NOME_MICRO"]
_L6 = _L5 + ["COD_MUN_TSE", "COD_MUN_IBGE", "NOME_MUNICIPIO"]
_L7 = _L6 + ["NUM_ZONA"]
_L8 = _L5 + ["NUM_ZONA"]
_L9 = _L7 + ["NUM_SECAO"]
LEVEL_COLUMNS = {0: BASE_VOTE_KEY, 1: _L1, 2: _L2, 4: _L4, 5: _L5, 6: _L6, 7: _L7, 8: _L8, 9: _L9}

# Named levels, as the data service calls them.
BRASIL, MACRO, UF, MESO, MICRO, MUNICIPIO, MUNZONA, ZONA, SECAO = 0, 1, 2, 4, 5, 6, 7, 8, 9

# All grouping columns of any level, in the order of the finest level.
ALL_LEVEL_COLUMNS = _L9

# Keys of a contest, of a vote row within a section, and of a polling section.
CONTEST = ["ANO_ELEICAO", "CODIGO_CARGO", "NUM_TURNO", "SIGLA_UE"]
VOTE_KEY = ["ANO_ELEICAO", "CODIGO_CARGO", "NUM_TURNO", "SIGLA_UE", "UF", "NUM_ZONA", "NUM_SECAO",
            "NUMERO_CANDIDATO"]
SECTION = ["UF", "NUM_ZONA", "NUM_SECAO"]

# Join keys between the extracts.  The office is part of every join because
# one read may hold several offices whose ballot numbers repeat.
VOTE_CANDIDATE_KEYS = ["NUMERO_CANDIDATO", "SIGLA_UE", "NUM_TURNO", "ANO_ELEICAO", "CODIGO_CARGO"]
CANDIDATE_COALITION_KEYS = ["NUMERO_PARTIDO", "SIGLA_UE", "ANO_ELEICAO", "CODIGO_CARGO"]

# Ballot numbers that are not candidates: blank and null votes.
BLANK_VOTE, NULL_VOTE = "95", "96"

# Official outcome codes of an elected candidacy: elected, by quotient, by average.
ELECTED_CODES = ["1", "3", "5"]
