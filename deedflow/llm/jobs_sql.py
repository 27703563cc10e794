"""DuckDB reference queries that the tests compare with corpus job output, where it can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

_LINES_CTE = """lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents))"""

KEPT_LINE_DIGESTS = rf"""
WITH {_LINES_CTE},
keyed AS (SELECT *, regexp_replace({_LOWER_SQL.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
          FROM lines),
owners AS (SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 40
           GROUP BY key HAVING count(DISTINCT doc_id) >= 5)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> owner) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (doc_id = coalesce(owner, doc_id)), ''))
           AS kept_sha256
FROM keyed LEFT JOIN owners USING (key) GROUP BY doc_id"""

ARCHIVED_RECORDS = """
WITH payloads AS (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
                         sha256(coalesce(html, '')) AS payload_digest FROM pages),
linked AS (SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL)
                         AS refers_to FROM payloads)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked"""

QUALITY_VERDICTS = f"""
WITH {_LINES_CTE},
texts AS (SELECT doc_id, source, coalesce(text, '') AS whole, {_WORDS_SQL.format("whole")} AS words FROM documents),
starts AS (SELECT doc_id, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM texts),
runs AS (SELECT doc_id, start,
                list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
         FROM starts QUALIFY len(run) = 5),
twins AS (SELECT doc_id, start FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
repeats AS (SELECT doc_id, count(DISTINCT place) AS n
            FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM twins) GROUP BY doc_id),
echoes AS (SELECT doc_id, count(*) - count(DISTINCT line) AS n FROM lines WHERE len({_WORDS_SQL.format("line")}) > 0
           GROUP BY doc_id),
worded AS (SELECT doc_id, source, host_size, {_WORDS_SQL.format("line")} AS own,
                  regexp_replace(lower(array_to_string(own, ' ')), '[0-9]+', '0', 'g') AS normalised
           FROM lines JOIN (SELECT doc_id, source, count(*) OVER (PARTITION BY source) AS host_size FROM texts)
           USING (doc_id) WHERE len(own) > 0),
cuts AS (SELECT doc_id, count(*) AS n, sum(len(own))::BIGINT AS lost
         FROM (FROM worded
               QUALIFY count(DISTINCT doc_id) OVER (PARTITION BY source, normalised) > greatest(5, 0.005 * host_size))
         GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, coalesce(echoes.n, 0) AS n_dup_lines,
       coalesce(repeats.n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND n_words - coalesce(lost, 0) >= greatest(10, n_words / 2) AS kept,
       coalesce(cuts.n, 0) AS n_removed_lines, n_words - coalesce(lost, 0) AS n_kept_words
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN echoes USING (doc_id) LEFT JOIN cuts USING (doc_id)"""
