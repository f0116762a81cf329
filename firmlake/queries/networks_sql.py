"""DuckDB SQL equivalents of `firmlake.queries.networks`, using brute-force transitive closure."""

from firmlake.queries.staging_sql import STG_PARTNERS

_OWNERSHIP_EDGES = rf"""
SELECT DISTINCT documento_socio[:8] AS owner, cnpj_basico AS owned FROM ({STG_PARTNERS})
WHERE cod_tipo_socio = '1' AND regexp_full_match(documento_socio, '\d{{14}}')
"""

OWNERSHIP_GROUPS = f"""
WITH RECURSIVE links AS (FROM ({_OWNERSHIP_EDGES}) WHERE owner <> owned),
ties(a, b) AS MATERIALIZED (SELECT owner, owned FROM links UNION SELECT owned, owner FROM links),
reach(start, node) AS (
    SELECT a, a FROM ties UNION SELECT start, b FROM reach JOIN ties ON node = a
)
SELECT node AS cnpj_basico, min(start) AS group_id, count(*) AS group_size FROM reach GROUP BY node
"""

ULTIMATE_PARENTS = f"""
WITH RECURSIVE links AS MATERIALIZED (FROM ({_OWNERSHIP_EDGES}) WHERE owner <> owned),
paths(parent, node, visited) AS (
    SELECT owner, owned, [owned] FROM links WHERE owner NOT IN (SELECT owned FROM links)
    UNION ALL
    SELECT parent, owned, list_append(visited, owned) FROM paths JOIN links ON node = owner
    WHERE NOT list_contains(visited, owned)
)
SELECT node AS cnpj_basico, parent, min(len(visited))::INT AS depth FROM paths GROUP BY 1, 2
"""

OWNERSHIP_CYCLES = f"""
WITH RECURSIVE links AS MATERIALIZED ({_OWNERSHIP_EDGES}),
reach(start, node) AS (FROM links UNION SELECT start, owned FROM reach JOIN links ON node = owner)
SELECT a.start AS cnpj_basico, min(a.node) AS ring_id, count(*) AS ring_size,
       a.start IN (SELECT owner FROM links WHERE owner = owned) AS owns_itself
FROM reach a JOIN reach b ON a.node = b.start AND b.node = a.start GROUP BY a.start
"""

PARTNER_NETWORKS = f"""
WITH RECURSIVE seats AS MATERIALIZED (
    SELECT DISTINCT cnpj_basico, [documento_socio, nome_socio] AS person FROM ({STG_PARTNERS})
    WHERE cod_tipo_socio = '2' AND documento_socio <> '' AND nome_socio <> ''
),
ties(a, b) AS MATERIALIZED (
    SELECT DISTINCT x.cnpj_basico, y.cnpj_basico FROM seats x JOIN seats y USING (person)
),
reach(start, node) AS (
    SELECT a, a FROM ties GROUP BY a HAVING a = min(b)
    UNION SELECT start, b FROM reach JOIN ties ON node = a WHERE start < b
),
members AS (SELECT node AS cnpj_basico, min(start) AS network_id FROM reach GROUP BY node)
SELECT * FROM members JOIN (
    SELECT network_id, count(DISTINCT cnpj_basico) AS network_companies,
           count(DISTINCT person) AS network_persons
    FROM members JOIN seats USING (cnpj_basico) GROUP BY 1
) USING (network_id)
"""
