"""DuckDB reference queries for the corpus reports, comparing words and lines instead of hashes."""

_WORD_LISTS_CTE = r"""
word_lists AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
           unnest(words) AS word
    FROM word_lists
)"""

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""

LANGUAGE_MODEL_SCORES = f"""
WITH {_WORD_LISTS_CTE},
ngrams AS (
    SELECT *, lag(word) OVER own AS previous, lag(word, 2) OVER own AS earlier
    FROM words
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
counted_elsewhere AS (
    SELECT doc_id, place, least(place, 3) AS longest,
           greatest(count(*) OVER () - n_words, 1) AS all_words,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS singles,
           count(previous) OVER (PARTITION BY previous, word)
               - count(previous) OVER (PARTITION BY previous, word, doc_id) AS pairs,
           count(earlier) OVER (PARTITION BY earlier, previous, word)
               - count(earlier) OVER (PARTITION BY earlier, previous, word, doc_id) AS triples
    FROM ngrams
),
shares AS (
    SELECT doc_id, longest, sign(singles) + sign(pairs) + sign(triples) AS matched,
           CASE WHEN triples > 0 THEN triples / lag(pairs) OVER own
                WHEN pairs > 0 THEN pairs / lag(singles) OVER own
                ELSE greatest(singles, 1) / all_words END AS share
    FROM counted_elsewhere
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
scores AS (SELECT *, ln(share) + (longest - matched) * ln(0.4) AS score FROM shares)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (matched < longest) AS n_backed_off,
       count(*) FILTER (matched = 0) AS n_unknown, coalesce(sum(score), 0) AS log_score,
       exp(-avg(score)) AS perplexity
FROM documents LEFT JOIN scores USING (doc_id)
GROUP BY doc_id
"""

REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
),
filled AS (
    SELECT doc_id, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines
    WHERE content <> ''
),
runs AS (
    SELECT doc_id, place, width, max(place) OVER own AS last_place, list(content) OVER own AS run
    FROM filled, (VALUES (1), (2), (3)) AS widths(width)
    WINDOW own AS (
        PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    )
),
later AS (
    SELECT * FROM runs
    WHERE len(run) = width
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AND (
        width = 3
        OR len(regexp_extract_all(array_to_string(run, ' '), '[^\x20\x09-\x0D]+')) >= 20
        OR count(DISTINCT doc_id) OVER (PARTITION BY run) >= 10
    )
),
deleted AS (
    SELECT DISTINCT doc_id, unnest(generate_series(place, last_place)) AS place, true AS gone
    FROM later
),
shortened AS (
    SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed,
           string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL) AS kept
    FROM lines LEFT JOIN deleted USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
       CASE WHEN text IS NOT NULL THEN coalesce(kept, '') END AS text
FROM documents LEFT JOIN shortened USING (doc_id)
"""

REPEATED_WORDS = f"""
WITH {_WORD_LISTS_CTE},
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS content
    FROM words
),
counted AS (
    SELECT doc_id, place, word,
           place + 34 <= n_words AND count(*) OVER (PARTITION BY content) > 1 AS repeated
    FROM windows
),
judged AS (
    SELECT *, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW
    ) AS gone
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
