"""DuckDB equivalents of the corpus queries, as far as SQL can express them. Tests compare the two implementations."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = _WORDS.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)

ARCHIVED_PAGES = """
WITH latest AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) FILTER (strlen(html) >= 1000) OVER (PARTITION BY html) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(original <> page_id, 'revisit', 'response') AS record_type, nullif(original, page_id) AS refers_to,
       sha256(payload) AS payload_address
FROM latest
"""

REPETITION_VERDICTS = rf"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, n, place, string_agg(word, ' ') OVER ahead AS gram
    FROM placed, (VALUES (3), (5), (10), (20)) AS lengths(n)
    WINDOW ahead AS (PARTITION BY doc_id, n ORDER BY place ROWS BETWEEN CURRENT ROW AND n - 1 FOLLOWING)
    QUALIFY count(*) OVER ahead = n
),
repeated AS (SELECT doc_id, n, place AS start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, n, gram) > 1),
covered AS (SELECT DISTINCT doc_id, n, unnest(range(start, start + n)) AS place FROM repeated),
coverage AS (
    SELECT doc_id, sum((n = 3)::INT) AS repeat_words,
           sum(length(word) * (n = 3)::INT) AS in_3, sum(length(word) * (n = 5)::INT) AS in_5,
           sum(length(word) * (n = 10)::INT) AS in_10, sum(length(word) * (n = 20)::INT) AS in_20
    FROM covered JOIN placed USING (doc_id, place) GROUP BY doc_id
),
lines AS (
    SELECT doc_id, length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars, count(*) - 1 AS repeats
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts) GROUP BY doc_id, line
),
line_totals AS (
    SELECT doc_id, sum(repeats) AS lines, sum(repeats * chars) AS in_lines FROM lines WHERE chars > 0 GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(lines, 0)::BIGINT AS n_dup_lines,
       coalesce(repeat_words, 0)::BIGINT AS n_repeat_words, coalesce(in_lines, 0)::BIGINT AS dup_line_chars,
       coalesce(in_3, 0)::BIGINT AS dup_3gram_chars, coalesce(in_5, 0)::BIGINT AS dup_5gram_chars,
       coalesce(in_10, 0)::BIGINT AS dup_10gram_chars, coalesce(in_20, 0)::BIGINT AS dup_20gram_chars,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * dup_3gram_chars <= 50 * word_chars AND 100 * dup_5gram_chars <= 45 * word_chars
           AND 100 * dup_10gram_chars <= 40 * word_chars AND 100 * dup_20gram_chars <= 35 * word_chars
           AND 100 * dup_line_chars <= 25 * word_chars AND 100 * n_symbols <= 20 * n_words AS kept
FROM texts LEFT JOIN coverage USING (doc_id) LEFT JOIN line_totals USING (doc_id)
"""

SIMILAR_DOCUMENTS = f"""
WITH texts AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
corpus AS (SELECT count(*) AS documents, avg(len(words)) AS average FROM texts),
postings AS (
    SELECT doc_id, size, term, count(*) AS frequency, count(*) OVER (PARTITION BY term) AS holders
    FROM (SELECT doc_id, len(words) AS size, unnest(words) AS term FROM texts) GROUP BY doc_id, size, term
),
impacts AS (
    SELECT doc_id, term, ln(1 + (documents - holders + 0.5) / (holders + 0.5))
           * frequency * 2.2 / (frequency + 1.2 * (0.25 + 0.75 * size / average)) AS impact
    FROM postings, corpus
),
scores AS (
    SELECT q.doc_id AS query_id, d.doc_id, sum(ceil(d.impact * 2 ** 30)) / 2 ** 30 AS score
    FROM impacts AS q JOIN impacts AS d USING (term) WHERE q.doc_id % 100 = 0 GROUP BY ALL
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores QUALIFY rank <= 10
"""

UNIGRAM_SCORES = f"""
WITH tokens AS (SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS}, ' ')) AS token FROM documents),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, train_tokens
"""
