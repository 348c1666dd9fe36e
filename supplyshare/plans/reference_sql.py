"""Reference SQL for the analysis queries, run by an embedded engine over the input tables.

Each constant is a complete query over views named after the input tables
(``companies``, ``establishments``, ``tax_regime``, ``activities``,
``contracts``), written directly from the definitions rather than from the
Spark plans, so the test suite can compare both answers.  The SQL is in the
DuckDB dialect; it is a test oracle, not part of any Spark job.
"""

from __future__ import annotations

_REGISTRY = """
registry AS (
    SELECT lpad(CAST(c.base_id AS VARCHAR), 8, '0')
           || lpad(CAST(e.branch_no AS VARCHAR), 4, '0')
           || lpad(CAST(e.check_digits AS VARCHAR), 2, '0') AS tax_id,
           c.legal_name, e.state, e.municipality, e.activity_code, e.status,
           'S' AS segment_flag
    FROM tax_regime t
    JOIN companies c ON lpad(t.base_id, 8, '0') = lpad(c.base_id, 8, '0')
    JOIN establishments e ON lpad(e.base_id, 8, '0') = lpad(c.base_id, 8, '0')
    WHERE upper(trim(t.mei_flag)) = 'S' AND trim(e.status) = '1'
)"""

_ELIGIBLE = """
with_ids AS (
    SELECT *,
           CASE WHEN upper(tipoPessoa) = 'PJ'
                 AND length(regexp_replace(coalesce(niFornecedor, ''), '[^0-9]', '', 'g')) = 14
                THEN regexp_replace(coalesce(niFornecedor, ''), '[^0-9]', '', 'g') END AS supplier_tax_id
    FROM contracts
),
eligible AS (
    SELECT numeroControlePNCP, sequencialContrato, tipoPessoa, niFornecedor, valorGlobal,
           dataPublicacaoPncp, dataAtualizacao,
           orgaoEntidade.cnpj AS buyer_id, orgaoEntidade.razaoSocial AS buyer_name,
           supplier_tax_id,
           unidadeOrgao.ufSigla AS buyer_state, orgaoEntidade.esferaId AS sphere
    FROM with_ids WHERE supplier_tax_id IS NOT NULL
)"""

_MATCHED = """
matched AS (
    SELECT p.*, m.legal_name AS supplier_name, m.state, m.municipality, m.activity_code,
           coalesce(a.description, m.activity_code) AS activity_description
    FROM eligible p
    JOIN registry m ON p.supplier_tax_id = m.tax_id
    LEFT JOIN activities a ON a.code = m.activity_code
)"""

_MEASURES = "count(*) AS n_contracts, CAST(sum(coalesce(valorGlobal, 0)) AS DECIMAL(28,4)) AS total_value"


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_ALL = _with(_REGISTRY, _ELIGIBLE, _MATCHED)


def _participation(key: str | None, key_expr: str | None) -> str:
    """Grouped (or, with no key, overall) participation of matched against eligible rows."""
    if key is None:
        totals = f"""
    totals AS (SELECT count(*) AS total_contracts,
                      CAST(sum(coalesce(valorGlobal, 0)) AS DECIMAL(28,4)) AS total_value FROM eligible),
    segment AS (SELECT count(*) AS segment_contracts,
                       CAST(sum(coalesce(valorGlobal, 0)) AS DECIMAL(28,4)) AS segment_value FROM matched)
    SELECT segment_contracts, total_contracts,"""
        source = "FROM totals, segment"
    else:
        totals = f"""
    totals AS (SELECT {key_expr} AS {key}, count(*) AS total_contracts,
                      CAST(sum(coalesce(valorGlobal, 0)) AS DECIMAL(28,4)) AS total_value
               FROM eligible GROUP BY 1),
    segment AS (SELECT {key_expr} AS {key}, count(*) AS segment_contracts,
                       CAST(sum(coalesce(valorGlobal, 0)) AS DECIMAL(28,4)) AS segment_value
                FROM matched GROUP BY 1)
    SELECT t.{key}, coalesce(s.segment_contracts, 0) AS segment_contracts, t.total_contracts,"""
        source = f"FROM totals t LEFT JOIN segment s ON t.{key} IS NOT DISTINCT FROM s.{key}"
    seg_n = "segment_contracts" if key is None else "coalesce(s.segment_contracts, 0)"
    return f""",{totals}
           CASE WHEN total_contracts = 0 THEN 0.0 ELSE CAST({seg_n} AS DOUBLE) / total_contracts END
               AS share_contracts,
           segment_value, total_value,
           CASE WHEN total_value = 0 THEN 0.0
                ELSE CAST(segment_value AS DOUBLE) / CAST(total_value AS DOUBLE) END AS share_value
    {source}"""


BUILD_ACTIVE_REGISTRY = _with(_REGISTRY) + "SELECT * FROM registry"

COMPOSE_REGISTRY_TAX_IDS = """
SELECT base_id, branch_no, check_digits,
       lpad(base_id, 8, '0') || lpad(branch_no, 4, '0') || lpad(check_digits, 2, '0') AS tax_id
FROM establishments"""

CONTRACT_SUPPLIER_IDS = _with(_ELIGIBLE) + """
SELECT numeroControlePNCP, sequencialContrato, dataAtualizacao, supplier_tax_id FROM with_ids"""

STAGE_ELIGIBLE_CONTRACTS = _with(_ELIGIBLE) + """
SELECT numeroControlePNCP, sequencialContrato, tipoPessoa, niFornecedor, valorGlobal,
       dataPublicacaoPncp, dataAtualizacao, buyer_id, buyer_name, supplier_tax_id
FROM eligible"""

MATCH_CONTRACTS_REGISTRY = _ALL + """
SELECT numeroControlePNCP, sequencialContrato, valorGlobal, dataPublicacaoPncp, dataAtualizacao,
       buyer_id, buyer_name, supplier_tax_id, supplier_name, state, municipality, activity_code,
       activity_description
FROM matched"""

KPI_PARTICIPATION = _ALL.rstrip("\n") + _participation(None, None)

KPI_PARTICIPATION_BY_MONTH = _ALL.rstrip("\n") + _participation("month", "substr(dataPublicacaoPncp, 1, 7)")

PARTICIPATION_BY_BUYER_STATE = _ALL.rstrip("\n") + _participation("buyer_state", "buyer_state")

PARTICIPATION_BY_SPHERE = _ALL.rstrip("\n") + _participation("sphere", "sphere")

PARTICIPATION_BY_BUYER = _ALL.rstrip("\n") + _participation("buyer_id", "buyer_id")

KPI_PARTICIPATION_WINDOWED = (
    _with(
        _REGISTRY,
        _ELIGIBLE.replace(
            "FROM with_ids WHERE supplier_tax_id IS NOT NULL",
            "FROM with_ids WHERE supplier_tax_id IS NOT NULL\n"
            "      AND CAST(substr(dataPublicacaoPncp, 1, 10) AS DATE)"
            " BETWEEN DATE '2026-06-30' - INTERVAL 184 DAY AND DATE '2026-06-30'",
        ),
        _MATCHED,
    ).rstrip("\n")
    + _participation(None, None).replace(
        "SELECT segment_contracts, total_contracts,",
        "SELECT CAST(DATE '2026-06-30' - INTERVAL 184 DAY AS DATE) AS window_start,"
        " DATE '2026-06-30' AS window_end, segment_contracts, total_contracts,",
    )
)

KPI_BY_STATE = _ALL + f"SELECT state, {_MEASURES} FROM matched GROUP BY state"

KPI_TOP_ACTIVITIES = _ALL + f"""
SELECT activity_code, activity_description, {_MEASURES}
FROM matched GROUP BY activity_code, activity_description
ORDER BY total_value DESC, activity_code ASC NULLS LAST, activity_description ASC NULLS LAST
LIMIT 50"""

KPI_TOP_BUYERS = _ALL + f"""
SELECT buyer_id, buyer_name, {_MEASURES}
FROM matched GROUP BY buyer_id, buyer_name
ORDER BY total_value DESC, buyer_id ASC NULLS LAST, buyer_name ASC NULLS LAST
LIMIT 50"""

KPI_DAILY_SERIES = _ALL + f"""
SELECT CAST(substr(dataPublicacaoPncp, 1, 10) AS DATE) AS day, {_MEASURES}
FROM matched GROUP BY 1"""

KPI_BY_SUPPLIER = _ALL + f"""
SELECT supplier_tax_id, supplier_name, {_MEASURES},
       CAST(sum(coalesce(valorGlobal, 0)) AS DOUBLE) / count(*) AS value_per_contract
FROM matched GROUP BY supplier_tax_id, supplier_name"""

KPI_BY_MUNICIPALITY = _ALL + f"SELECT state, municipality, {_MEASURES} FROM matched GROUP BY state, municipality"

REGISTRY_TOP_STATES = _with(_REGISTRY) + """
SELECT state, count(*) AS n_rows FROM registry GROUP BY state
ORDER BY n_rows DESC, state ASC NULLS LAST LIMIT 10"""

REGISTRY_PREVIEW = _with(_REGISTRY) + """
SELECT * FROM registry
ORDER BY tax_id NULLS LAST, legal_name NULLS LAST, state NULLS LAST, municipality NULLS LAST,
         activity_code NULLS LAST, status NULLS LAST
LIMIT 5"""

REGISTRY_DUPLICATE_TAX_IDS = _with(_REGISTRY) + """
SELECT tax_id, count(*) AS copies FROM registry WHERE tax_id IS NOT NULL
GROUP BY tax_id HAVING count(*) > 1"""

REGISTRY_STATUS_VALUES = """
SELECT e.status, count(*) AS rows, coalesce(trim(e.status) = '1', false) AS kept
FROM tax_regime t
JOIN companies c ON lpad(t.base_id, 8, '0') = lpad(c.base_id, 8, '0')
JOIN establishments e ON lpad(e.base_id, 8, '0') = lpad(c.base_id, 8, '0')
WHERE upper(trim(t.mei_flag)) = 'S'
GROUP BY e.status"""

ORPHAN_ESTABLISHMENTS = """
SELECT lpad(base_id, 8, '0') AS base_id8, count(*) AS rows
FROM establishments
WHERE lpad(base_id, 8, '0') NOT IN (SELECT lpad(base_id, 8, '0') FROM companies)
GROUP BY 1"""

TAX_REGIME_FLAG_CONFLICTS = """
SELECT lpad(base_id, 8, '0') AS base_id8,
       list_sort(list_distinct(list(coalesce(upper(trim(mei_flag)), 'NULL')))) AS flags,
       count(*) AS rows
FROM tax_regime GROUP BY 1
HAVING count(DISTINCT coalesce(upper(trim(mei_flag)), 'NULL')) > 1"""

REGISTRY_BY_ACTIVITY = _with(_REGISTRY) + """
SELECT m.activity_code, coalesce(a.description, m.activity_code) AS activity_description, count(*) AS n_rows
FROM registry m LEFT JOIN activities a ON a.code = m.activity_code
GROUP BY 1, 2"""

REGISTRY_PENETRATION_BY_STATE = _ALL + """
SELECT r.state, count(*) AS registry_rows, count(DISTINCT r.tax_id) AS tax_ids,
       count(DISTINCT CASE WHEN r.tax_id IN (SELECT supplier_tax_id FROM matched) THEN r.tax_id END) AS winners,
       CASE WHEN count(DISTINCT r.tax_id) = 0 THEN NULL
            ELSE CAST(count(DISTINCT CASE WHEN r.tax_id IN (SELECT supplier_tax_id FROM matched)
                                          THEN r.tax_id END) AS DOUBLE) / count(DISTINCT r.tax_id) END
           AS winner_share
FROM registry r GROUP BY r.state"""

CONTRACTS_TRAILING_WINDOW = """
SELECT numeroControlePNCP, sequencialContrato, dataAtualizacao,
       CAST(substr(dataPublicacaoPncp, 1, 10) AS DATE) AS publication_day
FROM contracts
WHERE CAST(substr(dataPublicacaoPncp, 1, 10) AS DATE)
      BETWEEN DATE '2026-06-30' - INTERVAL 184 DAY AND DATE '2026-06-30'"""

SUPPLIER_ID_REJECTIONS = """
SELECT CASE WHEN tipoPessoa IS NULL THEN 'null_kind'
            WHEN upper(tipoPessoa) <> 'PJ' THEN 'not_company'
            WHEN niFornecedor IS NULL THEN 'no_id'
            WHEN length(regexp_replace(niFornecedor, '[^0-9]', '', 'g')) <> 14 THEN 'wrong_length'
            ELSE 'ok' END AS reason,
       count(*) AS rows
FROM contracts GROUP BY 1"""

SUPPLIER_ID_CHECK_DIGITS = _with(_ELIGIBLE) + """,
ids AS (
    SELECT supplier_tax_id, count(*) AS n_contracts,
           list_transform(range(1, 15), lambda i: CAST(substr(supplier_tax_id, i, 1) AS INTEGER)) AS d
    FROM eligible GROUP BY supplier_tax_id
),
first AS (
    SELECT *, (5*d[1] + 4*d[2] + 3*d[3] + 2*d[4] + 9*d[5] + 8*d[6] + 7*d[7] + 6*d[8]
               + 5*d[9] + 4*d[10] + 3*d[11] + 2*d[12]) % 11 AS r
    FROM ids
),
first_digit AS (SELECT *, CASE WHEN r < 2 THEN 0 ELSE 11 - r END AS c1 FROM first),
second AS (
    SELECT *, (6*d[1] + 5*d[2] + 4*d[3] + 3*d[4] + 2*d[5] + 9*d[6] + 8*d[7] + 7*d[8]
               + 6*d[9] + 5*d[10] + 4*d[11] + 3*d[12] + 2*c1) % 11 AS s
    FROM first_digit
)
SELECT supplier_tax_id, n_contracts,
       d[13] = c1 AND d[14] = CASE WHEN s < 2 THEN 0 ELSE 11 - s END AS valid
FROM second"""

UPSERT_CONTRACT_VERSIONS = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY numeroControlePNCP ORDER BY dataAtualizacao DESC) AS rn,
           count(*) OVER (PARTITION BY numeroControlePNCP) AS copies
    FROM contracts
),
versions AS (
    SELECT numeroControlePNCP, count(DISTINCT dataAtualizacao) AS versions FROM contracts GROUP BY 1
)
SELECT r.numeroControlePNCP, r.sequencialContrato, r.dataAtualizacao, r.valorGlobal, r.dataPublicacaoPncp,
       v.versions, r.copies
FROM ranked r JOIN versions v USING (numeroControlePNCP)
WHERE rn = 1"""

CONTRACTS_EXACT_DUPLICATES = """
SELECT numeroControlePNCP, dataAtualizacao, count(*) AS copies
FROM contracts GROUP BY 1, 2 HAVING count(*) > 1"""

BUYER_NAME_VARIANTS = """
SELECT orgaoEntidade.cnpj AS buyer_id, count(DISTINCT orgaoEntidade.razaoSocial) AS n_names,
       list_sort(list_distinct(list(orgaoEntidade.razaoSocial))) AS names
FROM contracts
WHERE orgaoEntidade.cnpj IS NOT NULL AND orgaoEntidade.razaoSocial IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT orgaoEntidade.razaoSocial) >= 2"""

PUBLICATION_FORMAT_AUDIT = """
WITH shaped AS (
    SELECT CASE
        WHEN dataPublicacaoPncp IS NULL THEN 'null'
        WHEN regexp_full_match(dataPublicacaoPncp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN 'seconds'
        WHEN regexp_full_match(dataPublicacaoPncp,
                               '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{1,6}') THEN 'millis'
        WHEN regexp_full_match(dataPublicacaoPncp,
                               '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?[+-][0-9]{2}:[0-9]{2}')
            THEN 'offset'
        WHEN regexp_full_match(dataPublicacaoPncp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN 'space'
        ELSE 'other' END AS shape,
        TRY_CAST(substr(dataPublicacaoPncp, 1, 10) AS DATE) AS day
    FROM contracts
)
SELECT shape, count(*) AS rows, min(day) AS first_day, max(day) AS last_day FROM shaped GROUP BY shape"""

MATCH_MULTIPLICITY = _ALL + """,
e AS (SELECT supplier_tax_id, count(*) AS eligible_rows FROM eligible GROUP BY 1),
r AS (SELECT tax_id, count(*) AS registry_rows FROM registry GROUP BY 1),
m AS (SELECT supplier_tax_id, count(*) AS matched_rows FROM matched GROUP BY 1)
SELECT m.supplier_tax_id, e.eligible_rows, r.registry_rows, m.matched_rows
FROM m JOIN e USING (supplier_tax_id) JOIN r ON r.tax_id = m.supplier_tax_id
WHERE m.matched_rows > e.eligible_rows"""

LOOKUP_FALLBACK_CODES = _ALL + """,
codes AS (
    SELECT activity_code, count(*) AS registry_rows FROM registry
    WHERE activity_code IS NOT NULL AND activity_code NOT IN (SELECT code FROM activities)
    GROUP BY 1
),
m AS (SELECT activity_code, count(*) AS matched_rows FROM matched GROUP BY 1)
SELECT c.activity_code, c.registry_rows, coalesce(m.matched_rows, 0) AS matched_rows
FROM codes c LEFT JOIN m USING (activity_code)"""

ELIGIBLE_BY_SUPPLIER = _with(_REGISTRY, _ELIGIBLE) + f"""
SELECT supplier_tax_id, {_MEASURES},
       supplier_tax_id IN (SELECT tax_id FROM registry WHERE tax_id IS NOT NULL) AS in_registry
FROM eligible GROUP BY supplier_tax_id"""

TOP_SUPPLIERS_PER_STATE = _ALL + f""",
per AS (SELECT state, supplier_tax_id, {_MEASURES} FROM matched GROUP BY 1, 2),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY total_value DESC, supplier_tax_id) AS INTEGER)
           AS rank
    FROM per
)
SELECT state, rank, supplier_tax_id, n_contracts, total_value FROM ranked WHERE rank <= 10"""

LOCAL_SUPPLY_SHARE = _ALL + """,
flagged AS (
    SELECT *, (state = buyer_state AND state IS NOT NULL AND buyer_state IS NOT NULL) AS local FROM matched
)
SELECT buyer_state, count(*) AS segment_contracts,
       count(*) FILTER (WHERE local) AS local_contracts,
       CAST(sum(coalesce(valorGlobal, 0)) AS DECIMAL(28,4)) AS segment_value,
       CAST(coalesce(sum(coalesce(valorGlobal, 0)) FILTER (WHERE local), 0) AS DECIMAL(28,4)) AS local_value,
       CASE WHEN sum(coalesce(valorGlobal, 0)) = 0 THEN NULL
            ELSE CAST(coalesce(sum(coalesce(valorGlobal, 0)) FILTER (WHERE local), 0) AS DOUBLE)
                 / CAST(sum(coalesce(valorGlobal, 0)) AS DOUBLE) END AS local_share
FROM flagged GROUP BY buyer_state"""

BUYER_TOP_SUPPLIER_SHARE = _ALL + """,
pairs AS (
    SELECT buyer_id, supplier_tax_id, sum(coalesce(valorGlobal, 0)) AS value FROM matched GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY buyer_id ORDER BY value DESC, supplier_tax_id) AS rn,
           sum(value) OVER (PARTITION BY buyer_id) AS segment_value,
           count(*) OVER (PARTITION BY buyer_id) AS suppliers
    FROM pairs
)
SELECT buyer_id, CAST(segment_value AS DECIMAL(28,4)) AS segment_value, suppliers,
       supplier_tax_id AS top_supplier_tax_id, CAST(value AS DECIMAL(28,4)) AS top_supplier_value,
       CASE WHEN segment_value = 0 THEN NULL ELSE CAST(value AS DOUBLE) / CAST(segment_value AS DOUBLE) END
           AS top_share
FROM ranked WHERE rn = 1"""

CUMULATIVE_DAILY_SHARE = _ALL + """,
t AS (
    SELECT CAST(substr(dataPublicacaoPncp, 1, 10) AS DATE) AS day, count(*) AS n,
           sum(coalesce(valorGlobal, 0)) AS v
    FROM eligible WHERE dataPublicacaoPncp IS NOT NULL GROUP BY 1
),
s AS (
    SELECT CAST(substr(dataPublicacaoPncp, 1, 10) AS DATE) AS day, count(*) AS n,
           sum(coalesce(valorGlobal, 0)) AS v
    FROM matched WHERE dataPublicacaoPncp IS NOT NULL GROUP BY 1
),
c AS (
    SELECT t.day,
           CAST(sum(coalesce(s.n, 0)) OVER w AS BIGINT) AS cum_segment_contracts,
           CAST(sum(t.n) OVER w AS BIGINT) AS cum_total_contracts,
           CAST(sum(coalesce(s.v, 0)) OVER w AS DECIMAL(28,4)) AS cum_segment_value,
           CAST(sum(t.v) OVER w AS DECIMAL(28,4)) AS cum_total_value
    FROM t LEFT JOIN s USING (day)
    WINDOW w AS (ORDER BY t.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT day, cum_segment_contracts, cum_total_contracts,
       CASE WHEN cum_total_contracts = 0 THEN 0.0
            ELSE CAST(cum_segment_contracts AS DOUBLE) / cum_total_contracts END AS cum_share_contracts,
       cum_segment_value, cum_total_value,
       CASE WHEN cum_total_value = 0 THEN 0.0
            ELSE CAST(cum_segment_value AS DOUBLE) / CAST(cum_total_value AS DOUBLE) END AS cum_share_value
FROM c"""

NEW_SUPPLIERS_BY_MONTH = _ALL + """,
pairs AS (
    SELECT DISTINCT supplier_tax_id, substr(dataPublicacaoPncp, 1, 7) AS month
    FROM matched WHERE dataPublicacaoPncp IS NOT NULL
),
firsts AS (SELECT supplier_tax_id, min(month) AS month FROM pairs GROUP BY 1)
SELECT f.month, f.new_suppliers, a.matched_suppliers
FROM (SELECT month, count(*) AS new_suppliers FROM firsts GROUP BY 1) f
JOIN (SELECT month, count(*) AS matched_suppliers FROM pairs GROUP BY 1) a USING (month)"""

SUPPLIER_BUYER_REACH = _ALL + """
SELECT supplier_tax_id, count(*) AS n_contracts,
       CAST(sum(coalesce(valorGlobal, 0)) AS DECIMAL(28,4)) AS total_value,
       count(DISTINCT buyer_id) AS buyers,
       min(CAST(substr(dataPublicacaoPncp, 1, 10) AS DATE)) AS first_day,
       max(CAST(substr(dataPublicacaoPncp, 1, 10) AS DATE)) AS last_day
FROM matched GROUP BY supplier_tax_id"""

BUYER_SUPPLIER_CONCENTRATION = _ALL + """,
pairs AS (
    SELECT buyer_id, supplier_tax_id, sum(coalesce(valorGlobal, 0)) AS value FROM matched GROUP BY 1, 2
)
SELECT buyer_id, CAST(sum(value) AS DECIMAL(28,4)) AS segment_value, count(*) AS suppliers,
       round(CASE WHEN sum(value) = 0 THEN NULL
                  ELSE sum(CAST(value AS DOUBLE) * CAST(value AS DOUBLE))
                       / (CAST(sum(value) AS DOUBLE) * CAST(sum(value) AS DOUBLE)) END, 10) AS hhi
FROM pairs GROUP BY buyer_id"""

STAGE_COUNTS = _ALL + """
SELECT 'companies' AS stage, count(*) AS rows FROM companies
UNION ALL SELECT 'establishments', count(*) FROM establishments
UNION ALL SELECT 'tax_regime', count(*) FROM tax_regime
UNION ALL SELECT 'activities', count(*) FROM activities
UNION ALL SELECT 'contracts', count(*) FROM contracts
UNION ALL SELECT 'registry', count(*) FROM registry
UNION ALL SELECT 'eligible', count(*) FROM eligible
UNION ALL SELECT 'matched', count(*) FROM matched"""

_BRL = """'R$ ' || CASE WHEN {x} >= 1e9 THEN printf('%.2f', {x} / 1e9) || ' bi'
                      WHEN {x} >= 1e6 THEN printf('%.2f', {x} / 1e6) || ' mi'
                      WHEN {x} >= 1e3 THEN printf('%.1f', {x} / 1e3) || ' mil'
                      ELSE printf('%.2f', {x}) END"""


def _brl(x: str) -> str:
    return _BRL.format(x=x)


def _top_chart(kpi_sql: str, k: int, ties: str, select: str) -> str:
    return f""",
kpi AS ({kpi_sql}),
top AS (SELECT * FROM kpi ORDER BY total_value DESC, {ties} LIMIT {k})
SELECT CAST(row_number() OVER (ORDER BY total_value ASC, {ties}) AS INTEGER) AS position, {select},
       total_value, coalesce(CAST(total_value AS DOUBLE), 0) / 1e6 AS value_millions,
       {_brl("coalesce(CAST(total_value AS DOUBLE), 0)")} AS value_label
FROM top"""


REPORT_TOP_STATES = _ALL.rstrip("\n") + _top_chart(
    f"SELECT state, {_MEASURES} FROM matched GROUP BY state", 10, "state ASC NULLS LAST", "state"
)

REPORT_TOP_ACTIVITIES = _ALL.rstrip("\n") + _top_chart(
    f"SELECT activity_code, activity_description, {_MEASURES} FROM matched GROUP BY 1, 2",
    15,
    "activity_code ASC NULLS LAST, activity_description ASC NULLS LAST",
    "activity_code, CASE WHEN regexp_matches(activity_description, '\\S') "
    "THEN substr(activity_description, 1, 50) ELSE activity_code END AS label",
)

REPORT_TOP_BUYERS = _ALL.rstrip("\n") + _top_chart(
    f"SELECT buyer_id, buyer_name, {_MEASURES} FROM matched GROUP BY 1, 2",
    15,
    "buyer_id ASC NULLS LAST, buyer_name ASC NULLS LAST",
    "buyer_id, substr(regexp_replace(buyer_name, '^\\s+|\\s+$', '', 'g'), 1, 60) AS buyer_label",
)

REPORT_TOP_SUPPLIERS = _ALL.rstrip("\n") + _top_chart(
    f"SELECT supplier_tax_id, supplier_name, {_MEASURES} FROM matched GROUP BY 1, 2",
    15,
    "supplier_tax_id ASC NULLS LAST, supplier_name ASC NULLS LAST",
    "supplier_tax_id, substr(regexp_replace(supplier_name, '^\\s+|\\s+$', '', 'g'), 1, 60) AS supplier_label",
)

REPORT_DAILY_SERIES = _ALL + """
SELECT CAST(substr(dataPublicacaoPncp, 1, 10) AS DATE) AS day,
       coalesce(CAST(sum(coalesce(valorGlobal, 0)) AS DOUBLE), 0) / 1e6 AS value_millions
FROM matched GROUP BY 1"""

REFRESH_SNAPSHOT = _ALL + """
SELECT 'registry' AS table_name, count(*) AS row_count FROM registry
UNION ALL SELECT 'eligible', count(*) FROM eligible
UNION ALL SELECT 'matched', count(*) FROM matched
UNION ALL SELECT 'kpi_participation', 1
UNION ALL SELECT 'kpi_by_state', count(*) FROM (SELECT DISTINCT state FROM matched)
UNION ALL SELECT 'kpi_top_activities',
          least(50, (SELECT count(*) FROM (SELECT DISTINCT activity_code, activity_description FROM matched)))
UNION ALL SELECT 'kpi_top_buyers',
          least(50, (SELECT count(*) FROM (SELECT DISTINCT buyer_id, buyer_name FROM matched)))
UNION ALL SELECT 'kpi_daily_series', count(*) FROM (SELECT DISTINCT substr(dataPublicacaoPncp, 1, 10) FROM matched)"""


def _pct(x: str) -> str:
    return f"""(CASE WHEN {x} * 100 < 0.01 THEN printf('%.4f', {x} * 100)
                 WHEN {x} * 100 < 0.1 THEN printf('%.3f', {x} * 100)
                 ELSE printf('%.2f', {x} * 100) END || '%')"""


REPORT_SHARE_SLICES = f"""
WITH k AS ({KPI_PARTICIPATION}),
c AS (
    SELECT greatest(0.0001, least(0.9999, coalesce(share_contracts, 0.0))) AS sc,
           greatest(0.0001, least(0.9999, coalesce(share_value, 0.0))) AS sv,
           coalesce(segment_contracts, 0) AS sn, coalesce(total_contracts, 0) AS tn,
           coalesce(CAST(segment_value AS DOUBLE), 0.0) AS seg_v,
           coalesce(CAST(total_value AS DOUBLE), 0.0) AS tot_v
    FROM k
    WHERE coalesce(share_contracts, 0.0) <> 0 OR coalesce(share_value, 0.0) <> 0
)
SELECT 'contracts' AS measure, 'segment' AS slice, sc AS share, {_pct("sc")} AS pct_label,
       format('{{:,}}', sn) || ' com MEI' AS amount_label FROM c
UNION ALL SELECT 'contracts', 'other', 1 - sc, NULL, format('{{:,}}', tn) || ' contratos' FROM c
UNION ALL SELECT 'value', 'segment', sv, {_pct("sv")}, {_brl("seg_v")} FROM c
UNION ALL SELECT 'value', 'other', 1 - sv, NULL, {_brl("tot_v")} FROM c"""

REPORT_HEADLINE_CARDS = f"""
WITH k AS ({KPI_PARTICIPATION}),
c AS (
    SELECT coalesce(share_contracts, 0.0) AS sc, coalesce(share_value, 0.0) AS sv,
           coalesce(CAST(segment_value AS DOUBLE), 0.0) AS seg_v, coalesce(segment_contracts, 0) AS sn
    FROM k
)
SELECT 'share_contracts' AS card, {_pct("sc")} AS value_text, '30/06/2026' AS report_date FROM c
UNION ALL SELECT 'share_value', {_pct("sv")}, '30/06/2026' FROM c
UNION ALL SELECT 'segment_value', {_brl("seg_v")}, '30/06/2026' FROM c
UNION ALL SELECT 'segment_contracts', format('{{:,}}', sn), '30/06/2026' FROM c"""

PARTICIPATION_BY_SIZE = _with(_ELIGIBLE) + """,
sizes AS (
    SELECT lpad(base_id, 8, '0') AS base_id8, min(size_code) AS size_code
    FROM companies WHERE size_code IS NOT NULL GROUP BY 1
),
per_size AS (
    SELECT coalesce(s.size_code, 'unknown') AS size_code, count(*) AS n_contracts,
           CAST(sum(coalesce(e.valorGlobal, 0)) AS DECIMAL(28,4)) AS total_value
    FROM eligible e LEFT JOIN sizes s ON substr(e.supplier_tax_id, 1, 8) = s.base_id8
    GROUP BY 1
)
SELECT size_code, n_contracts, total_value,
       CASE WHEN sum(n_contracts) OVER () = 0 THEN 0.0
            ELSE CAST(n_contracts AS DOUBLE) / CAST(sum(n_contracts) OVER () AS DOUBLE) END AS share_contracts,
       CASE WHEN sum(total_value) OVER () = 0 THEN 0.0
            ELSE CAST(total_value AS DOUBLE) / CAST(sum(total_value) OVER () AS DOUBLE) END AS share_value
FROM per_size"""


_REGISTRY_LATER = (
    _REGISTRY.replace("registry AS", "registry_later AS")
    .replace("tax_regime t", "tax_regime_later t")
    .replace("companies c", "companies_later c")
    .replace("establishments e", "establishments_later e")
)

REGISTRY_SNAPSHOT_DIFF = _with(_REGISTRY, _REGISTRY_LATER) + """
SELECT * EXCLUDE (copies), 'added' AS change, copies FROM (
    SELECT *, count(*) AS copies FROM (SELECT * FROM registry_later EXCEPT ALL SELECT * FROM registry) GROUP BY ALL)
UNION ALL
SELECT * EXCLUDE (copies), 'removed' AS change, copies FROM (
    SELECT *, count(*) AS copies FROM (SELECT * FROM registry EXCEPT ALL SELECT * FROM registry_later) GROUP BY ALL)"""

_MATCHED_LATER = _MATCHED.replace("matched AS", "matched_later AS").replace("JOIN registry m", "JOIN registry_later m")

REGISTRY_RELEASE_IMPACT = _with(_REGISTRY, _REGISTRY_LATER, _ELIGIBLE, _MATCHED, _MATCHED_LATER) + """,
e AS (SELECT supplier_tax_id, count(*) AS n, sum(coalesce(valorGlobal, 0)) AS v FROM matched GROUP BY 1),
l AS (SELECT supplier_tax_id, count(*) AS n, sum(coalesce(valorGlobal, 0)) AS v FROM matched_later GROUP BY 1)
SELECT supplier_tax_id,
       CASE WHEN e.n IS NULL THEN 'entered' WHEN l.n IS NULL THEN 'left' ELSE 'recounted' END AS change,
       coalesce(e.n, 0) AS earlier_contracts, coalesce(l.n, 0) AS later_contracts,
       CAST(coalesce(e.v, 0) AS DECIMAL(28,4)) AS earlier_value, CAST(coalesce(l.v, 0) AS DECIMAL(28,4)) AS later_value
FROM e FULL JOIN l USING (supplier_tax_id)
WHERE e.n IS DISTINCT FROM l.n"""

_STATES = """
states AS (
    SELECT lpad(base_id, 8, '0') || lpad(branch_no, 4, '0') || lpad(check_digits, 2, '0') AS tax_id, min(state) AS state
    FROM establishments GROUP BY 1
)"""

PARTICIPATION_BY_SUPPLIER_STATE_MONTH = _with(_REGISTRY, _ELIGIBLE, _MATCHED, _STATES) + """,
t AS (
    SELECT s.state, substr(dataPublicacaoPncp, 1, 7) AS month, count(*) AS n, sum(coalesce(valorGlobal, 0)) AS v
    FROM eligible e LEFT JOIN states s ON e.supplier_tax_id = s.tax_id GROUP BY 1, 2
),
m AS (
    SELECT s.state, substr(dataPublicacaoPncp, 1, 7) AS month, count(*) AS n, sum(coalesce(valorGlobal, 0)) AS v
    FROM matched e LEFT JOIN states s ON e.supplier_tax_id = s.tax_id GROUP BY 1, 2
)
SELECT t.state, t.month, coalesce(m.n, 0) AS segment_contracts, t.n AS total_contracts,
       coalesce(m.n, 0) / t.n AS share_contracts,
       CAST(m.v AS DECIMAL(28,4)) AS segment_value, CAST(t.v AS DECIMAL(28,4)) AS total_value,
       CASE WHEN t.v = 0 THEN 0.0 ELSE CAST(m.v AS DOUBLE) / CAST(t.v AS DOUBLE) END AS share_value
FROM t LEFT JOIN m ON t.state IS NOT DISTINCT FROM m.state AND t.month IS NOT DISTINCT FROM m.month"""

PARTICIPATION_AT_PUBLICATION = _with(_REGISTRY, _ELIGIBLE) + """,
periods AS (
    SELECT DISTINCT lpad(e.base_id, 8, '0') || lpad(e.branch_no, 4, '0') || lpad(e.check_digits, 2, '0') AS tax_id,
           CAST(try_strptime(t.mei_start, '%Y%m%d') AS DATE) AS since,
           CAST(try_strptime(t.mei_end, '%Y%m%d') AS DATE) AS until
    FROM tax_regime t
    JOIN companies c ON lpad(t.base_id, 8, '0') = lpad(c.base_id, 8, '0')
    JOIN establishments e ON lpad(e.base_id, 8, '0') = lpad(c.base_id, 8, '0')
    WHERE trim(e.status) = '1'
),
judged AS (
    SELECT coalesce(valorGlobal, 0) AS v,
           supplier_tax_id IN (SELECT tax_id FROM registry WHERE tax_id IS NOT NULL) AS segment_now,
           EXISTS (
               SELECT 1 FROM periods p
               WHERE p.tax_id = supplier_tax_id AND p.since <= CAST(substr(dataPublicacaoPncp, 1, 10) AS DATE)
                 AND (p.until IS NULL OR p.until > CAST(substr(dataPublicacaoPncp, 1, 10) AS DATE))
           ) AS segment_then
    FROM eligible
)
SELECT segment_now, segment_then, count(*) AS n_contracts, CAST(sum(v) AS DECIMAL(28,4)) AS total_value,
       count(*) / (SELECT count(*) FROM judged) AS share_contracts,
       CASE WHEN (SELECT sum(v) FROM judged) = 0 THEN 0.0
            ELSE CAST(sum(v) AS DOUBLE) / (SELECT CAST(sum(v) AS DOUBLE) FROM judged) END AS share_value
FROM judged GROUP BY 1, 2"""

_CURRENT = _ELIGIBLE + """,
latest AS (
    SELECT * FROM with_ids
    QUALIFY row_number() OVER (PARTITION BY numeroControlePNCP ORDER BY dataAtualizacao DESC) = 1
),
current_eligible AS (
    SELECT *, supplier_tax_id IN (SELECT tax_id FROM registry WHERE tax_id IS NOT NULL) AS in_segment
    FROM latest WHERE supplier_tax_id IS NOT NULL
)"""

SEGMENT_LIMIT_BREACHES = _with(_REGISTRY, _CURRENT) + """,
days AS (
    SELECT left(supplier_tax_id, 8) AS firm_id, TRY_CAST(substr(dataPublicacaoPncp, 1, 10) AS DATE) AS day,
           count(*) AS n, sum(coalesce(valorGlobal, 0)) AS v
    FROM current_eligible
    WHERE left(supplier_tax_id, 8) IN (SELECT left(tax_id, 8) FROM registry WHERE tax_id IS NOT NULL)
    GROUP BY 1, 2
),
running AS (
    SELECT *, year(day) AS y, sum(v) OVER (PARTITION BY firm_id, year(day) ORDER BY day) AS so_far
    FROM days WHERE day IS NOT NULL
)
SELECT firm_id, CAST(y AS INTEGER) AS year, min(day) FILTER (WHERE so_far > 81000) AS passed_on,
       CAST(sum(n) AS BIGINT) AS n_contracts, CAST(sum(v) AS DECIMAL(28,4)) AS total_value
FROM running GROUP BY ALL HAVING count(*) FILTER (WHERE so_far > 81000) > 0"""

RECOVER_SUPPLIER_IDS = _with(_REGISTRY, _ELIGIBLE) + """,
lost AS (
    SELECT numeroControlePNCP, dataAtualizacao, any_value(valorGlobal) AS valorGlobal, count(*) AS copies,
           any_value(regexp_replace(translate(niFornecedor, '０１２３４５６７８９', '0123456789'), '[^0-9]', '', 'g')) AS d
    FROM with_ids WHERE supplier_tax_id IS NULL
      AND length(regexp_replace(translate(niFornecedor, '０１２３４５６７８９', '0123456789'), '[^0-9]', '', 'g')) BETWEEN 13 AND 15
    GROUP BY 1, 2
),
known AS (
    SELECT DISTINCT lpad(base_id, 8, '0') || lpad(branch_no, 4, '0') || lpad(check_digits, 2, '0') AS tax_id
    FROM establishments
),
shorter AS (
    SELECT DISTINCT tax_id, left(tax_id, k - 1) || substr(tax_id, k + 1) AS d
    FROM known, range(1, 15) AS places(k) WHERE tax_id SIMILAR TO '[0-9]{14}'
),
longer AS (SELECT DISTINCT d, left(d, k - 1) || substr(d, k + 1) AS tax_id FROM lost, range(1, 16) AS places(k) WHERE length(d) = 15),
fits AS (
    SELECT d, tax_id FROM shorter
    UNION SELECT tax_id, tax_id FROM known
    UNION SELECT d, tax_id FROM longer JOIN known USING (tax_id)
),
found AS (SELECT d, count(*) AS n, min(tax_id) AS tax_id FROM fits GROUP BY d)
SELECT numeroControlePNCP, dataAtualizacao, valorGlobal, copies, coalesce(n, 0) AS fitting_ids,
       CASE WHEN n = 1 THEN tax_id END AS recovered_tax_id,
       coalesce(n = 1 AND tax_id IN (SELECT tax_id FROM registry WHERE tax_id IS NOT NULL), false) AS in_segment
FROM lost LEFT JOIN found USING (d)"""

SEGMENT_CONTRACT_TERMS = _with(_REGISTRY, _CURRENT) + r""",
terms AS (
    SELECT in_segment, unnest(list_distinct(regexp_extract_all(lower(objetoContrato), '[\p{L}\p{M}]+'))) AS term
    FROM current_eligible
),
kinds AS (SELECT count(*) FILTER (WHERE in_segment) AS s, count(*) FILTER (WHERE NOT in_segment) AS o FROM current_eligible),
counts AS (
    SELECT term, count(*) FILTER (WHERE in_segment) AS segment_contracts, count(*) FILTER (WHERE NOT in_segment) AS other_contracts
    FROM terms GROUP BY term
),
shares AS (
    SELECT term, segment_contracts, other_contracts,
           CASE WHEN s = 0 THEN 0 ELSE segment_contracts / s END AS segment_share,
           CASE WHEN o = 0 THEN 0 ELSE other_contracts / o END AS other_share
    FROM counts, kinds
)
SELECT *, CASE WHEN other_share > 0 THEN segment_share / other_share END AS times_as_common FROM shares"""

CONTRACTS_MOVING_VALUE_SHARE = _ALL + """,
e AS (SELECT numeroControlePNCP, sum(coalesce(valorGlobal, 0)) AS v FROM eligible GROUP BY 1),
m AS (SELECT numeroControlePNCP, sum(coalesce(valorGlobal, 0)) AS v FROM matched GROUP BY 1),
each AS (SELECT numeroControlePNCP, e.v AS ev, coalesce(m.v, 0) AS mv FROM e LEFT JOIN m USING (numeroControlePNCP)),
totals AS (SELECT sum(ev) AS t, sum(mv) AS s FROM each),
shares AS (
    SELECT numeroControlePNCP, CAST(ev AS DECIMAL(28,4)) AS eligible_value, CAST(mv AS DECIMAL(28,4)) AS matched_value,
           CASE WHEN t = ev THEN 0 ELSE CAST(s - mv AS DOUBLE) / CAST(t - ev AS DOUBLE) END AS share_without,
           CASE WHEN t = 0 THEN 0 ELSE CAST(s AS DOUBLE) / CAST(t AS DOUBLE) END AS share
    FROM each, totals
)
SELECT numeroControlePNCP, eligible_value, matched_value, share_without, share - share_without AS influence
FROM shares ORDER BY abs(influence) DESC, numeroControlePNCP LIMIT 100"""

RESTATE_PUBLISHED_MONTHS = _with(_REGISTRY, _ELIGIBLE) + """,
runs AS (SELECT CAST(unnest(range(DATE '2026-01-01', DATE '2026-07-02', INTERVAL 1 MONTH)) AS DATE) AS run_day),
versions AS (
    SELECT run_day, with_ids.*, substr(dataAtualizacao, 1, 10) <= CAST(run_day AS VARCHAR) AS known FROM with_ids, runs
),
chosen AS (
    SELECT *, 'then' AS kind FROM versions
    QUALIFY row_number() OVER (PARTITION BY run_day, numeroControlePNCP ORDER BY known DESC,
        CASE WHEN known THEN dataAtualizacao END DESC, dataAtualizacao) = 1
    UNION ALL
    SELECT *, 'now' FROM versions
    QUALIFY row_number() OVER (PARTITION BY run_day, numeroControlePNCP ORDER BY dataAtualizacao DESC) = 1
),
counted AS (
    SELECT run_day, kind, coalesce(valorGlobal, 0) AS v,
           supplier_tax_id IN (SELECT tax_id FROM registry WHERE tax_id IS NOT NULL) AS s
    FROM chosen WHERE supplier_tax_id IS NOT NULL
      AND CAST(substr(dataPublicacaoPncp, 1, 10) AS DATE) BETWEEN run_day - 184 AND run_day
),
sums AS (
    SELECT run_day, count(*) FILTER (WHERE kind = 'then') AS contracts_then, count(*) FILTER (WHERE kind = 'now') AS contracts_now,
           coalesce(sum(v) FILTER (WHERE kind = 'then'), 0) AS value_then, coalesce(sum(v) FILTER (WHERE kind = 'now'), 0) AS value_now,
           count(*) FILTER (WHERE s AND kind = 'then') AS st, count(*) FILTER (WHERE s AND kind = 'now') AS sn,
           coalesce(sum(v) FILTER (WHERE s AND kind = 'then'), 0) AS svt, coalesce(sum(v) FILTER (WHERE s AND kind = 'now'), 0) AS svn
    FROM counted GROUP BY 1
)
SELECT run_day, coalesce(contracts_then, 0) AS contracts_then, coalesce(contracts_now, 0) AS contracts_now,
       CAST(coalesce(value_then, 0) AS DECIMAL(28,4)) AS value_then, CAST(coalesce(value_now, 0) AS DECIMAL(28,4)) AS value_now,
       CASE WHEN contracts_then > 0 THEN st / contracts_then ELSE 0 END AS share_contracts_then,
       CASE WHEN contracts_now > 0 THEN sn / contracts_now ELSE 0 END AS share_contracts_now,
       CASE WHEN value_then <> 0 THEN CAST(svt AS DOUBLE) / CAST(value_then AS DOUBLE) ELSE 0 END AS share_value_then,
       CASE WHEN value_now <> 0 THEN CAST(svn AS DOUBLE) / CAST(value_now AS DOUBLE) ELSE 0 END AS share_value_now
FROM runs LEFT JOIN sums USING (run_day)"""

RELATED_SUPPLIERS = "WITH RECURSIVE " + _ELIGIBLE + """,
contacts AS (
    SELECT DISTINCT lpad(base_id, 8, '0') AS firm, 'phone' AS kind, regexp_replace(phone, '[^0-9]', '', 'g') AS contact FROM establishments
    UNION SELECT DISTINCT lpad(base_id, 8, '0'), 'email', lower(trim(email)) FROM establishments
),
links AS (
    SELECT DISTINCT x.firm AS a, y.firm AS b
    FROM contacts x JOIN contacts y ON x.kind = y.kind AND x.contact = y.contact AND x.firm <> y.firm WHERE x.contact <> ''
),
reach AS (SELECT a AS firm, a AS other FROM links UNION SELECT firm, b FROM reach JOIN links ON other = a),
members AS (SELECT firm, min(other) AS group_id, count(*) AS group_firms FROM reach GROUP BY firm),
sold AS (
    SELECT firm, group_id, group_firms, buyer_id, valorGlobal
    FROM eligible JOIN members ON left(supplier_tax_id, 8) = firm
),
common AS (SELECT group_id, buyer_id FROM sold WHERE buyer_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT firm) > 1)
SELECT firm AS firm_id, s.group_id, group_firms, count(*) AS n_contracts,
       CAST(sum(coalesce(valorGlobal, 0)) AS DECIMAL(28,4)) AS total_value, count(DISTINCT c.buyer_id) AS common_buyers
FROM sold s LEFT JOIN common c ON s.group_id = c.group_id AND s.buyer_id = c.buyer_id
GROUP BY ALL"""

DIRECT_COMPETITORS = _with(_REGISTRY, _ELIGIBLE) + """,
offers AS (SELECT DISTINCT tax_id, activity_code FROM registry WHERE activity_code IS NOT NULL),
totals AS (SELECT supplier_tax_id AS id, count(*) AS n, CAST(sum(coalesce(valorGlobal, 0)) AS DECIMAL(28,4)) AS v FROM eligible GROUP BY 1),
sold AS (
    SELECT DISTINCT supplier_tax_id AS id, buyer_id FROM eligible
    WHERE buyer_id IS NOT NULL AND supplier_tax_id IN (SELECT tax_id FROM offers WHERE tax_id IS NOT NULL)
),
shared AS (
    SELECT x.id, y.id AS other, count(*) AS shared_buyers
    FROM sold x JOIN sold y USING (buyer_id) WHERE left(x.id, 8) <> left(y.id, 8) GROUP BY ALL
),
rivals AS (SELECT DISTINCT x.tax_id AS id, y.tax_id AS other FROM offers x JOIN offers y USING (activity_code)),
ranked AS (
    SELECT s.*, n, v, row_number() OVER (PARTITION BY s.id ORDER BY shared_buyers DESC, v DESC, other) AS position
    FROM shared s JOIN rivals USING (id, other) JOIN totals t ON t.id = other
)
SELECT id AS supplier_tax_id, CAST(position AS INTEGER) AS position, other AS competitor_id, shared_buyers,
       n AS competitor_contracts, v AS competitor_value, CAST(v AS DOUBLE) / n AS value_per_contract
FROM ranked WHERE position <= 10"""
