"""DuckDB versions of the corpus queries that SQL can express, run against views named after the corpus tables.

These compare texts directly where the operators use hashes, so they are only suitable for small tables.
"""

# Assumes distinct texts have distinct ids. Prefixes and suffixes serve as join keys because a single edit preserves
# the first or last four of at least ten characters, and the first or last two of at least five words.
LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT DISTINCT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), placed AS (
    SELECT *, row_number() OVER (ORDER BY doc_id NULLS LAST, number) AS place FROM lines
), firsts AS (
    SELECT line, min(place) AS first FROM placed WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY line
), ends AS (
    SELECT *, length(line) AS size, unnest([left(line, 4), right(line, 4)]) AS intact FROM firsts WHERE size >= 10
), gaps AS (
    SELECT later.line, earlier.line AS other, later.first, greatest(later.size, earlier.size) AS longer,
           unnest(range(longer)) AS gap
    FROM ends later JOIN ends earlier USING (intact)
    WHERE earlier.first < later.first AND abs(later.size - earlier.size) <= 1
), word_ends AS (
    SELECT *, len(words) AS size, unnest([words[:2], words[-2:]]) AS intact
    FROM (SELECT first, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words FROM firsts) WHERE size >= 5
), word_gaps AS (
    SELECT later.words, earlier.words AS other, later.first, greatest(later.size, earlier.size) AS longer,
           unnest(range(longer)) AS gap
    FROM word_ends later JOIN word_ends earlier USING (intact)
    WHERE earlier.first < later.first AND abs(later.size - earlier.size) <= 1
), edited AS (
    SELECT first FROM gaps
    WHERE left(line, gap) = left(other, gap) AND right(line, longer - gap - 1) = right(other, longer - gap - 1)
    UNION ALL
    SELECT first FROM word_gaps
    WHERE words[:gap] = other[:gap] AND words[len(words) - longer + gap + 2:] = other[len(other) - longer + gap + 2:]
), judged AS (
    SELECT *, coalesce(place > first, false) AS exact, place IN (FROM edited) AS near
    FROM placed LEFT JOIN firsts USING (line)
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT exact AND NOT near), '') AS text,
           count(*) FILTER (exact) AS n_exact, count(*) FILTER (near) AS n_near
    FROM judged GROUP BY doc_id
)
SELECT documents.doc_id, cleaned.text, coalesce(n_exact, 0) AS n_exact_lines, coalesce(n_near, 0) AS n_near_lines
FROM documents LEFT JOIN cleaned ON documents.doc_id IS NOT DISTINCT FROM cleaned.doc_id
"""

REPETITION_CHECK_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS parts
    FROM documents
), words AS (
    SELECT *, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS onward
    FROM (SELECT doc, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM texts)
), repeated AS (
    SELECT doc, n, place, count(*) OVER same AS uses, min(place) OVER same AS first
    FROM (SELECT *, unnest(range(2, len(onward) + 1)) AS n FROM words)
    WINDOW same AS (PARTITION BY doc, onward[:n]) QUALIFY uses > 1
), covered AS (
    SELECT DISTINCT doc, n, unnest(range(place, place + n)) AS place
    FROM (FROM repeated QUALIFY n >= 5 OR rank() OVER (PARTITION BY doc, n ORDER BY uses DESC, first) = 1)
), ngrams AS (
    SELECT doc, map(list(n), list(chars)) AS chars, max(inside) FILTER (n = 5) AS in_windows
    FROM (SELECT doc, n, count(*) AS inside, sum(length(word)) AS chars FROM covered NATURAL JOIN words GROUP BY ALL)
    GROUP BY doc
), line_uses AS (
    SELECT doc, line, count(*) AS uses FROM (SELECT doc, unnest(string_split(whole, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY ALL
), lines AS (
    SELECT doc, sum(uses - 1)::BIGINT AS repeats, sum(uses - 1) / sum(uses) AS share,
           sum((uses - 1) * length(line)) / sum(uses * length(line)) AS char_share
    FROM line_uses GROUP BY doc
), measured AS (
    SELECT doc_id, len(parts) AS n_words, length(array_to_string(parts, '')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, coalesce(repeats, 0) AS n_dup_lines,
           coalesce(in_windows, 0) AS n_repeat_words, n_words < 10 OR 5 * n_repeat_words > n_words AS base_failed,
           coalesce(share, 0) AS dup_line_share, coalesce(char_share, 0) AS dup_line_char_share,
           [coalesce(chars[n] / word_chars, 0) FOR n IN range(1, 11)] AS shares
    FROM texts LEFT JOIN ngrams USING (doc) LEFT JOIN lines USING (doc)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND dup_line_share <= 0.30 AND dup_line_char_share <= 0.20
           AND shares[2] <= 0.20 AND shares[3] <= 0.18 AND shares[4] <= 0.16 AND shares[5] <= 0.15 AND shares[6] <= 0.14
           AND shares[7] <= 0.13 AND shares[8] <= 0.12 AND shares[9] <= 0.11 AND shares[10] <= 0.10 AS kept,
       dup_line_share, dup_line_char_share,
       shares[2] AS top_2gram_char_share, shares[3] AS top_3gram_char_share, shares[4] AS top_4gram_char_share,
       shares[5] AS dup_5gram_char_share, shares[6] AS dup_6gram_char_share, shares[7] AS dup_7gram_char_share,
       shares[8] AS dup_8gram_char_share, shares[9] AS dup_9gram_char_share, shares[10] AS dup_10gram_char_share
FROM measured
"""
