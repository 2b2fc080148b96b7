"""DuckDB reference queries for the corpus job columns that plain SQL can express. Used only in tests."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_NORMALIZED_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _explode_words_sql(table: str, key: str) -> str:
    return f"""(SELECT {key}, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
                FROM {table})"""


def _ngram_sql(key: str, width: str | int) -> str:
    frame = f"ROWS BETWEEN CURRENT ROW AND {width} - 1 FOLLOWING"
    return f"string_agg(word, ' ') OVER (PARTITION BY {key} ORDER BY place {frame}) AS stretch"


BENCHMARK_HITS = f"""
WITH doc AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
item AS (SELECT item_id, {_NORMALIZED_WORDS} AS words FROM benchmark),
item_window AS (
    SELECT item_id, least(n, 10) AS width, {_ngram_sql("item_id", 10)} FROM {_explode_words_sql("item", "item_id")}
    QUALIFY place + width - 1 <= n
), doc_window AS (
    SELECT doc_id, width, place, {_ngram_sql("doc_id, width", "width")}
    FROM {_explode_words_sql("doc", "doc_id")}, (SELECT DISTINCT width FROM item_window)
), hit AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + width)) AS word_no
    FROM doc_window JOIN item_window USING (stretch, width)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM doc LEFT JOIN hit USING (doc_id) GROUP BY doc_id
"""

# CRC-32 of doc_id as a decimal string, computed bit by bit.
_CRC32 = """xor(4294967295, list_reduce(
    flatten([[(ascii(digit) >> n) & 1 FOR n IN range(8)] FOR digit IN string_split(CAST(doc_id AS VARCHAR), '')]),
    lambda crc, next_bit: xor(crc >> 1, xor(crc & 1, next_bit) * 3988292384), 4294967295))"""

UNIGRAM_BASELINE = f"""
WITH token AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}), ' ')) AS word
    FROM (SELECT *, {_CRC32} % 7 = 2 AS held_out FROM documents)
), seen AS (SELECT word, count(*) AS n FROM token WHERE NOT held_out GROUP BY word),
corpus AS (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS train_tokens, count(*) AS n_different FROM seen)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       fsum(log10((coalesce(n, 0) + 1) / (train_tokens + n_different + 1))) AS base_score
FROM token LEFT JOIN seen USING (word), corpus GROUP BY ALL
"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE doc AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents),
shingle AS (
    SELECT DISTINCT doc_id, {_ngram_sql("doc_id", 5)} FROM {_explode_words_sql("doc", "doc_id")}
    QUALIFY place <= greatest(n - 4, 1)
), member AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingle),
link AS MATERIALIZED (
    SELECT a.doc_id AS one, a.size, b.doc_id AS other FROM member a JOIN member b USING (stretch)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach AS (FROM link UNION SELECT reach.one, reach.size, link.other FROM reach JOIN link ON reach.other = link.one)
SELECT doc_id, coalesce(min(size), 0) AS n_shingles, coalesce(min(other), doc_id) AS component_id
FROM documents LEFT JOIN reach ON one = doc_id GROUP BY doc_id
"""

TEXT_MEASURES = f"""
WITH doc AS (
    SELECT doc_id, coalesce(text, '') AS content, regexp_extract_all(content, {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), triple AS (
    SELECT doc_id, place, {_ngram_sql("doc_id", 3)} FROM {_explode_words_sql("doc", "doc_id")} QUALIFY place <= n - 2
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM triple QUALIFY count(*) OVER (PARTITION BY doc_id, stretch) > 1), range(3) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM doc LEFT JOIN repeated USING (doc_id)
"""
