"""Reference DuckDB SQL for the corpus queries that SQL can express. Not run by any job."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATES = f"""
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       text_sha256
FROM (SELECT doc_id, sha256({_LOWERCASE_TEXT}) AS text_sha256 FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""

REPEATED_PASSAGES = f"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id,
           regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words
    FROM documents
), words AS (
    SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS text
    FROM words
    WINDOW ahead AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT *, count(text) OVER (PARTITION BY text) > 1 AS repeated FROM windows
), kept AS (
    SELECT number, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (
        FROM judged
        QUALIFY NOT bool_or(repeated) OVER (PARTITION BY number ORDER BY place ROWS 34 PRECEDING)
    )
    GROUP BY number
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (number)
"""
