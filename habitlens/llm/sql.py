"""DuckDB queries for the corpus results, or the parts of them, that can be expressed in SQL."""

_WORDS_TEMPLATE = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE texts AS (
    SELECT coalesce(text, '') AS body, min(doc_id) AS id FROM documents GROUP BY ALL
), words AS (
    SELECT id, len(list) AS length, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT id, {_WORDS_TEMPLATE.format("lower(body)")} AS list FROM texts)
), shingles AS (
    SELECT id, string_agg(word, ' ') OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM words QUALIFY place <= greatest(length - 4, 1)
), weights AS (
    SELECT id, shingle, count(*) * (
        2 - log((SELECT count(*) FROM texts) + 1, count(*) OVER (PARTITION BY shingle) + 1)
    ) AS weight
    FROM shingles GROUP BY id, shingle
), totals AS (
    SELECT id, sum(weight) AS total FROM weights GROUP BY id
), pairs AS (
    SELECT a.id, b.id AS other, sum(least(a.weight, b.weight)) AS common
    FROM weights a JOIN weights b ON a.shingle = b.shingle AND a.id <> b.id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT pairs.id, other
    FROM pairs JOIN totals a ON a.id = pairs.id JOIN totals b ON b.id = other
    WHERE common / (a.total + b.total - common) >= 0.8 - 1e-9
), reached(id, origin) AS (
    SELECT id, id FROM texts
    UNION
    SELECT other, origin FROM reached JOIN links USING (id)
), classes AS (
    SELECT body, min(origin) AS class_id FROM reached JOIN texts USING (id) GROUP BY body
)
SELECT doc_id, class_id, count(*) OVER (PARTITION BY class_id) AS class_size
FROM documents JOIN classes ON coalesce(text, '') = body
"""

_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

WORD_MODEL_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_TEMPLATE.format(_ASCII_LOWER)}, '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

TEXT_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_TEMPLATE.format("text")} AS list,
        list_filter(string_split(body, chr(10)), lambda line: len({_WORDS_TEMPLATE.format("line")}) > 0)
            AS lines
    FROM documents
), words AS (
    SELECT doc_id, len(list) AS length, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS spelled
    FROM words QUALIFY place <= length - 7
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS inside FROM repeated, range(8) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(list) AS n_words,
    length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(inside, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

SOURCE_SIZES = f"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT doc_id, source, len({_WORDS_TEMPLATE.format("text")}) AS size FROM documents)
"""
