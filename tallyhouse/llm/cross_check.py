"""Independent DuckDB SQL reference implementations of selected queries over ``documents``.

Each computes the columns derivable from the text alone, as simply as possible and without the
algorithm that the corresponding operator uses at scale.
"""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

SUBSTRING_DEDUP_WORD_COUNT_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 49)) AS start,
           unnest([array_to_string(words[i:i + 49], ' ') FOR i IN range(1, len(words) - 48)])
               AS span
    FROM texts
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place, true AS gone
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY span))
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), ''))
           AS kept_sha256
FROM documents LEFT JOIN placed USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

TEXT_METRICS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS start,
           unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS span
    FROM texts
),
repeated AS (
    SELECT doc_id, unnest(range(start, start + 3)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, span) > 1)
),
covered AS (SELECT doc_id, count(DISTINCT place) AS places FROM repeated GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

UNIGRAM_SCORES_SQL = f"""
WITH lowered AS (
    SELECT doc_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
tokens AS (SELECT doc_id, unnest(list_append({_WORDS_SQL}, ' ')) AS token FROM lowered),
counts AS (
    SELECT token, count(*) AS seen FROM tokens
    WHERE doc_id NOT IN (SELECT unnest($held_out)) GROUP BY token
),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, train_tokens
"""
