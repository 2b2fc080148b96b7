"""DuckDB reference queries for the mapping jobs."""

from tallyloom.functions.sql import CENTS, DAY, IN_RANGE, normalize_name, cast_money
from tallyloom.sources.sql import VALID_MAPPING_LINES

CATEGORIES = """(
    SELECT account_no AS account_number, gl_category FROM gl_mapping WHERE account_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_no ORDER BY gl_category NULLS FIRST) = 1
)"""

ENRICHED_LEDGER = f"""
SELECT account_number, company_name, gl_category, cost, date_text, file_name
FROM structured_ledger LEFT JOIN {CATEGORIES} USING (account_number) WHERE {IN_RANGE}
"""

MAPPING_CONFLICTS = """
SELECT account_no, first(gl_category ORDER BY gl_category NULLS FIRST) AS gl_category, count(*) AS n_rows,
       count(DISTINCT [gl_category]) AS n_categories, n_categories > 1 AS has_conflict
FROM gl_mapping GROUP BY account_no
"""

UNCATEGORIZED_ACCOUNTS = f"""
WITH gap AS (
    SELECT account_number, count(*) AS n_rows, {cast_money(f"coalesce(sum(abs({CENTS})), 0)")} AS gross
    FROM ({ENRICHED_LEDGER}) WHERE gl_category IS NULL GROUP BY ALL
)
SELECT g.account_number, EXISTS (FROM gl_mapping WHERE account_no = g.account_number) AS in_mapping, n_rows, gross,
       (SELECT account_name FROM structured_ledger s
        WHERE s.account_number = g.account_number AND account_name IS NOT NULL
        GROUP BY account_name ORDER BY count(*) DESC, account_name LIMIT 1) AS usual_name,
       n.account_number AS nearest_account, n.gl_category AS nearest_category
FROM gap g LEFT JOIN LATERAL (
    FROM {CATEGORIES} c WHERE c.{IN_RANGE} AND gl_category IS NOT NULL
    ORDER BY abs(c.account_number - g.account_number), c.account_number LIMIT 1
) n ON true
"""

ACCOUNT_NAME_MISMATCHES = f"""
WITH known AS (
    SELECT account_no, gl_name, {normalize_name("gl_name")} AS folded
    FROM gl_mapping WHERE account_no IS NOT NULL AND gl_name IS NOT NULL
), used AS (
    SELECT account_number, account_name, {normalize_name("account_name")} AS folded, count(*) AS n_rows
    FROM structured_ledger WHERE account_name IS NOT NULL GROUP BY ALL
)
SELECT account_number, account_name, min(gl_name) AS mapping_name, n_rows,
       (SELECT min(account_no) FROM known o WHERE o.folded = u.folded) AS other_account
FROM used u JOIN known k ON account_no = account_number
GROUP BY account_number, account_name, n_rows, u.folded HAVING NOT bool_or(k.folded = u.folded)
"""

MASTER_MAPPING_MISMATCHES = f"""
SELECT DISTINCT file_name, account_no AS account_number, g.gl_category AS group_category,
       m.gl_category AS master_category,
       CASE WHEN m.account_number IS NULL THEN 'not_in_master' WHEN m.gl_category IS NULL THEN 'master_has_none'
            ELSE 'differs' END AS finding
FROM ({VALID_MAPPING_LINES}) g LEFT JOIN {CATEGORIES} m ON m.account_number = account_no
WHERE account_no IS NOT NULL AND g.gl_category IS NOT NULL AND g.gl_category IS DISTINCT FROM m.gl_category
"""

_STATES = f"""(
    SELECT account_number AS account_no, gl_category, 'set' AS edit_kind, NULL AS edit_id, NULL AS effective_date
    FROM {CATEGORIES}
    UNION ALL
    SELECT account_no, CASE WHEN edit_kind = 'set' THEN gl_category END, edit_kind, edit_id, effective_date
    FROM mapping_edits WHERE edit_kind IN ('set', 'drop')
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY account_no, effective_date)
)"""

EDITED_MAPPING = f"""
SELECT account_no, gl_category, edit_id, effective_date FROM {_STATES}
QUALIFY row_number() OVER (PARTITION BY account_no ORDER BY effective_date DESC NULLS LAST) = 1
    AND edit_kind = 'set'
"""

CATEGORY_HISTORY = f"""
WITH spans AS (
    SELECT *, lead(effective_date) OVER days AS until,
           row_number() OVER days - row_number() OVER (
               PARTITION BY account_no, edit_kind, gl_category ORDER BY effective_date NULLS FIRST) AS island
    FROM {_STATES} WINDOW days AS (PARTITION BY account_no ORDER BY effective_date NULLS FIRST)
)
SELECT account_no, first(effective_date ORDER BY effective_date NULLS FIRST) AS valid_from,
       last(until ORDER BY effective_date NULLS FIRST) AS valid_to, gl_category
FROM spans WHERE edit_kind = 'set' GROUP BY account_no, gl_category, island
"""

CATEGORIES_AS_OF = f"""
SELECT file_name, l.account_number, company_name, full_date, metric, cost,
       CASE WHEN e.edit_id IS NULL THEN c.gl_category WHEN edit_kind = 'set' THEN e.gl_category END AS gl_category,
       e.edit_id
FROM (SELECT *, {DAY} AS full_date FROM structured_ledger WHERE {IN_RANGE}) l
LEFT JOIN {CATEGORIES} c USING (account_number)
LEFT JOIN LATERAL (
    FROM mapping_edits
    WHERE account_no = l.account_number AND edit_kind IN ('set', 'drop') AND effective_date <= l.full_date
    ORDER BY effective_date DESC, edit_id DESC LIMIT 1
) e ON true
"""

FINAL_ACCOUNTS = """
WITH RECURSIVE successor AS (
    SELECT account_no, merged_into FROM mapping_edits WHERE edit_kind = 'merge' AND merged_into IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_no ORDER BY effective_date DESC, edit_id DESC) = 1
), account AS (
    SELECT account_no AS account_number FROM successor UNION SELECT account_number FROM posted_ledger
), walk AS (
    SELECT account_number, account_number AS reached, [account_number] AS met FROM account
    UNION ALL
    SELECT account_number, merged_into, list_append(met, merged_into)
    FROM walk JOIN successor ON account_no = reached WHERE NOT list_contains(met, merged_into)
)
SELECT a.account_number, reached AS final_account, CAST(len(met) - 1 AS INT) AS n_steps,
       (SELECT count(*) FROM posted_ledger p WHERE p.account_number = a.account_number) AS n_rows
FROM account a
LEFT JOIN (FROM walk WHERE reached NOT IN (SELECT account_no FROM successor)) USING (account_number)
"""
