"""DuckDB reference queries for the source readers."""

LANDING_MANIFEST = """
WITH listed AS (
    SELECT file_path || '/' || file_name AS full_path, count(*) AS n_entries,
           count(DISTINCT [sheet_name]) AS n_sheets
    FROM workbook_metadata GROUP BY 1
)
SELECT coalesce(l.full_path, f.full_path) AS full_path, coalesce(n_entries, 0) AS n_entries,
       octet_length(file_bytes) AS size_bytes,
       CASE WHEN f.full_path IS NULL THEN 'missing' WHEN n_entries IS NULL THEN 'unlisted'
            WHEN size_bytes = 0 THEN 'empty' WHEN n_sheets < n_entries THEN 'listed_twice'
            ELSE 'ready' END AS status
FROM listed l FULL JOIN workbook_files f ON l.full_path = f.full_path
"""

_VALID_LINE_PATTERN = (
    r"""'^(\d{0,18}|"\d{0,18}"),([^",]*|"(?:[^"]|"")*"),([^",]*|"(?:[^"]|"")*")$'"""
)

VALID_MAPPING_LINES = rf"""
WITH lines AS (
    SELECT file_name, unnest(regexp_split_to_array(csv_text, '\r?\n')[2:]) AS line FROM mapping_files
), parsed AS (
    SELECT file_name, regexp_extract(line, {_VALID_LINE_PATTERN}, ['a', 'b', 'c']) AS raw
    FROM lines WHERE regexp_matches(line, {_VALID_LINE_PATTERN})
), fields AS (
    SELECT file_name, [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                       FOR f IN [raw.a, raw.b, raw.c]] AS f
    FROM parsed
)
SELECT file_name, CAST(f[1] AS BIGINT) AS account_no, f[2] AS gl_name, f[3] AS gl_category FROM fields
"""
