"""DuckDB SQL equivalents of the ``code_profiles`` plans."""

from cartorio.plans.terms_sql import (
    COMPANIES,
    ESTABLISHMENTS,
    WHITESPACE_PATTERN,
    holds,
    parse_integer,
    raw,
    normalize_text,
)

_ROLES = f"(SELECT snapshot, {parse_integer('qualificacao_socio', 'BIGINT')} AS role FROM {raw('socio')})"

_CODE_LISTS_WITH_USAGE = f"""(
    SELECT tabela, codigo, descricao, count(used) AS used_rows
    FROM dominio LEFT JOIN (
        SELECT 'motivo' AS list, codigo_motivo AS used FROM {ESTABLISHMENTS}
        UNION ALL SELECT 'natureza_juridica', natureza_juridica FROM {COMPANIES}
        UNION ALL SELECT 'qualificacao_socio', role FROM {_ROLES}) ON list = tabela AND used = codigo
    WHERE tabela IN ('motivo', 'natureza_juridica', 'qualificacao_socio') GROUP BY ALL)"""

ACTIVITY_CATEGORY = """CASE upper(id_secao)
    WHEN 'A' THEN 'Agricultura, Pecuária e Pesca' WHEN 'B' THEN 'Indústrias Extrativas'
    WHEN 'C' THEN 'Indústrias de Transformação' WHEN 'D' THEN 'Eletricidade e Gás'
    WHEN 'E' THEN 'Água, Esgoto e Resíduos' WHEN 'F' THEN 'Construção' WHEN 'G' THEN 'Comércio e Reparação'
    WHEN 'H' THEN 'Transporte e Armazenagem' WHEN 'I' THEN 'Alojamento e Alimentação'
    WHEN 'J' THEN 'Informação e Comunicação' WHEN 'K' THEN 'Atividades Financeiras'
    WHEN 'L' THEN 'Atividades Imobiliárias' WHEN 'M' THEN 'Atividades Profissionais'
    WHEN 'N' THEN 'Atividades Administrativas' WHEN 'O' THEN 'Administração Pública' WHEN 'P' THEN 'Educação'
    WHEN 'Q' THEN 'Saúde Humana e Social' WHEN 'R' THEN 'Artes, Cultura e Esporte'
    WHEN 'S' THEN 'Outras Atividades de Serviços' WHEN 'T' THEN 'Serviços Domésticos'
    WHEN 'U' THEN 'Organismos Internacionais' ELSE 'Categoria Desconhecida' END"""

MUNICIPALITY_PROFILE = f"""
SELECT snapshot, codigo, nome || '/' || sigla_uf AS nome_completo,
    CASE WHEN m.uf BETWEEN 11 AND 17 THEN 'Norte' WHEN m.uf BETWEEN 21 AND 29 THEN 'Nordeste'
        WHEN m.uf IN (31, 32, 33, 35) THEN 'Sudeste' WHEN m.uf BETWEEN 41 AND 43 THEN 'Sul'
        WHEN m.uf BETWEEN 50 AND 53 THEN 'Centro-Oeste' ELSE 'Desconhecida' END AS regiao,
    coalesce(nome IN ('Rio Branco', 'Maceió', 'Macapá', 'Manaus', 'Salvador', 'Fortaleza', 'Brasília', 'Vitória',
        'Goiânia', 'São Luís', 'Cuiabá', 'Campo Grande', 'Belo Horizonte', 'Belém', 'João Pessoa', 'Curitiba',
        'Recife', 'Teresina', 'Rio de Janeiro', 'Natal', 'Porto Alegre', 'Porto Velho', 'Boa Vista', 'Florianópolis',
        'São Paulo', 'Aracaju', 'Palmas'), false) AS is_capital,
    coalesce(latitude || longitude, latitudegm || longitudeg) IS NOT NULL AS has_coordinates,
    count(*) AS row_count, count(*) FILTER (codigo_situacao = 2) AS active_rows
FROM {ESTABLISHMENTS} JOIN municipio m ON cod_mn_dados_abertos = codigo_municipio GROUP BY ALL
"""

CLOSURE_REASONS = rf"""
SELECT snapshot, codigo,
    CASE WHEN codigo = 0 THEN 'Sem Motivo'
        WHEN regexp_matches(upper(words), 'ENCERRAMENTO|EXTINÇÃO|LIQUIDAÇÃO|FALÊNCIA|DISSOLUÇÃO|BAIXA|CANCELAMENTO')
            THEN 'Encerramento'
        WHEN regexp_matches(upper(words), 'INCORPORAÇÃO|FUSÃO|CISÃO|TRANSFORMAÇÃO|SUCESSÃO|CONVERSÃO')
            THEN 'Transformação'
        WHEN regexp_matches(upper(words), 'SUSPENSÃO|SUSPENSA|PARALISAÇÃO|PARALIZADA|INATIVA|INATIVIDADE')
            THEN 'Suspensão'
        ELSE 'Outros' END AS categoria,
    coalesce(array_to_string([
        if(i > 1 AND regexp_matches(words[i - 1], '\p{{L}}'), lower(words[i]), upper(words[i]))
        FOR i IN generate_series(1, length(words))], ''), '') AS descricao_formatada,
    if(length(words) <= 50, words, left(words, 47) || '...') AS descricao_resumida, row_count, closed_rows
FROM (
    SELECT snapshot, codigo, coalesce(descricao, '') AS words, count(*) AS row_count,
        count(*) FILTER (codigo_situacao = 8) AS closed_rows
    FROM {ESTABLISHMENTS} JOIN dominio ON tabela = 'motivo' AND codigo = codigo_motivo GROUP BY ALL)
"""

LEGAL_FORM_PROFILE = f"""
WITH counts AS (
    SELECT snapshot, if(natureza_juridica BETWEEN 0 AND 9999, natureza_juridica, 0) AS form, count(*) AS row_count
    FROM {COMPANIES} GROUP BY ALL),
described AS (
    SELECT *, coalesce(nullif({normalize_text("descricao")}, ''), if(form = 0, 'NÃO INFORMADA', '')) AS words
    FROM counts LEFT JOIN dominio ON tabela = 'natureza_juridica' AND codigo = form)
SELECT snapshot, form AS codigo,
    CASE WHEN form = 0 THEN 'Não Informada' WHEN form < 1000 THEN 'Indefinida' WHEN form < 2000 THEN 'Entidade Pública'
        WHEN form < 3000 THEN 'Empresa Privada' WHEN form < 4000 THEN 'Associação/Fundação' ELSE 'Outros'
    END AS categoria,
    CASE form WHEN 2305 THEN 'EIRELI' WHEN 2062 THEN 'LTDA' WHEN 2046 THEN 'S/A' WHEN 2054 THEN 'S/A'
        WHEN 2135 THEN 'EI/MEI' WHEN 1244 THEN 'Município' ELSE 'Outros' END AS tipo_societario,
    regexp_matches(words, 'MICROEMPRESA|PEQUENO PORTE|EIRELI|MEI|INDIVIDUAL') AS is_porte_empresarial,
    array_to_string([
        if(i > 1 AND regexp_full_match(word, 'e|de|em|[dn]?[ao]s?'), word, upper(word[1]) || word[2:])
        FOR word, i IN string_split_regex(lower(words), '{WHITESPACE_PATTERN}+')], ' ') AS descricao_formatada,
    row_count
FROM described
"""

ROLE_PROFILE = f"""
SELECT snapshot, codigo,
    CASE WHEN codigo = 0 THEN 'Não Informada' WHEN regexp_matches(words, 's[óo]cio') THEN 'Sócio'
        WHEN regexp_matches(words, 'presidente|diretor|superintendente|gerente|administrador') THEN 'Administração'
        WHEN contains(words, 'conselheiro') THEN 'Conselho'
        WHEN regexp_matches(words, 'representante|procurador|curador|tutor|inventariante') THEN 'Representação Legal'
        WHEN regexp_matches(words, 'mãe|pai|filho|filha|cônjuge|companheiro') THEN 'Familiar'
        WHEN contains(words, 'exterior') THEN 'Exterior' ELSE 'Outros' END AS categoria,
    CASE WHEN regexp_matches(words, 'presidente|diretor|superintendente') THEN 'Alto'
        WHEN regexp_matches(words, 'administrador|gerente|conselheiro') THEN 'Médio'
        WHEN regexp_matches(words, 's[óo]cio') THEN 'Proprietário' ELSE 'Operacional' END AS nivel,
    CASE WHEN contains(words, 'presidente') THEN 'PRES' WHEN contains(words, 'diretor') THEN 'DIR'
        WHEN contains(words, 'administrador') THEN 'ADM' WHEN contains(words, 'conselheiro') THEN 'CONS'
        WHEN regexp_matches(words, 's[óo]cio') THEN 'SOC' WHEN contains(words, 'procurador') THEN 'PROC'
        ELSE 'OUT' END AS abreviacao,
    CASE WHEN contains(words, 'pessoa física') THEN 'Pessoa Física'
        WHEN contains(words, 'pessoa jurídica') THEN 'Pessoa Jurídica' ELSE 'Indefinido' END AS tipo_pessoa,
    regexp_matches(words, 'presidente|diretor|superintendente|gerente|administrador|conselheiro') AS poder_decisao,
    regexp_matches(words, 'presidente|diretor|superintendente|gerente') AS is_executivo, row_count
FROM (
    SELECT snapshot, codigo, lower(coalesce(descricao, '')) AS words, count(*) AS row_count
    FROM {_ROLES} JOIN dominio ON tabela = 'qualificacao_socio' AND codigo = role GROUP BY ALL)
"""

_FAMILIES = {
    "band_1000": "tabela = 'natureza_juridica' AND codigo BETWEEN 1000 AND 1999",
    "band_2000": "tabela = 'natureza_juridica' AND codigo BETWEEN 2000 AND 2999",
    "band_3000": "tabela = 'natureza_juridica' AND codigo BETWEEN 3000 AND 3999",
    "band_4000": "tabela = 'natureza_juridica' AND codigo >= 4000",
    "main": "tabela = 'natureza_juridica' AND codigo IN (0, 1244, 2054, 2062, 2135, 2305, 3999)",
    "partner": "tabela = 'qualificacao_socio' AND regexp_matches(lower(descricao), 's[óo]cio')",
    "management": """tabela = 'qualificacao_socio'
        AND regexp_matches(lower(descricao), 'administrador|diretor|presidente')""",
    "abroad": "tabela = 'qualificacao_socio' AND contains(lower(descricao), 'exterior')",
}

CODE_FAMILIES = f"WITH entries AS {_CODE_LISTS_WITH_USAGE} " + " UNION ALL ".join(
    f"""SELECT '{family}' AS family, coalesce(list(codigo ORDER BY codigo), []) AS codes, count(*) AS code_count,
        coalesce(sum(used_rows), 0)::BIGINT AS used_rows FROM entries WHERE {condition}"""
    for family, condition in _FAMILIES.items()
)

CODE_LIST_USAGE = f"""
SELECT tabela, codigo,
    CASE WHEN codigo < 0 OR (tabela = 'natureza_juridica' AND codigo > 9999)
        OR (tabela = 'qualificacao_socio' AND codigo > 99) THEN 0 ELSE codigo END AS codigo_normalizado,
    coalesce(nullif({normalize_text("descricao")}, ''), if(codigo_normalizado = 0, 'NÃO INFORMADA', '')) AS descricao, used_rows
FROM {_CODE_LISTS_WITH_USAGE}
"""

CATEGORIES_BY_STATE = f"""
SELECT snapshot, coalesce(uf, 'unknown') AS uf, {ACTIVITY_CATEGORY} AS categoria, count(*) AS row_count
FROM {ESTABLISHMENTS} LEFT JOIN cnae ON id_subclasse = codigo_cnae GROUP BY 1, 2, 3
"""

ACTIVITY_PROFILE = rf"""
SELECT snapshot, id_subclasse,
    regexp_replace(regexp_replace(id_subclasse::TEXT, '^(....)(.)(..)$', '\1-\2/\3'), '^(....)(..)$', '\1-\2')
        AS codigo_formatado,
    concat_ws(' - ', codigo_formatado, desc_subclasse) AS descricao_completa,
    concat_ws(' > ', coalesce(id_secao, '?'), coalesce(id_divisao::TEXT, '?'), coalesce(id_grupo::TEXT, '?'),
        coalesce(id_classe::TEXT, '?'), id_subclasse) AS caminho,
    to_json({{
        'secao': {{'id': id_secao, 'descricao': desc_secao}},
        'divisao': {{'id': id_divisao, 'descricao': desc_divisao}},
        'grupo': {{'id': id_grupo, 'descricao': desc_grupo}},
        'classe': {{'id': id_classe, 'descricao': desc_classe}},
        'subclasse': {{'id': id_subclasse, 'descricao': desc_subclasse}}}})::TEXT AS hierarquia,
    {ACTIVITY_CATEGORY} AS categoria,
    {holds("regexp_full_match(upper(id_secao), '[B-D]')")} AS is_industrial,
    {holds("upper(id_secao) = 'G'")} AS is_comercio,
    {holds("regexp_full_match(upper(id_secao), '[H-NP-T]')")} AS is_servicos,
    {holds("upper(id_secao) = 'A'")} AS is_agropecuaria, row_count, active_rows
FROM (
    SELECT snapshot, codigo_cnae, count(*) AS row_count, count(*) FILTER (codigo_situacao = 2) AS active_rows
    FROM {ESTABLISHMENTS} GROUP BY ALL)
JOIN cnae ON id_subclasse = codigo_cnae
"""
