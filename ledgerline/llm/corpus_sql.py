"""The results of corpus operators stated in SQL (DuckDB), for comparison."""

KEPT_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS i, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed
    WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (keeper IS NULL OR keeper = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key)
GROUP BY doc_id
"""

COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, doc_id, generate_subscripts(parts, 1) AS piece, unnest(parts) AS part
    FROM (SELECT coalesce(lang, 'und') AS lang, doc_id, regexp_split_to_array(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]') AS parts
          FROM documents WHERE text IS NOT NULL)),
split AS (SELECT lang, doc_id, piece, regexp_extract_all(part, '[^\x20\x09]+') AS ws FROM pieces),
words AS (SELECT lang, doc_id, piece, generate_subscripts(ws, 1) AS i, unnest(ws) AS w FROM split),
runs AS (
    SELECT lang, w AS a, lead(w, 1) OVER p AS b, lead(w, 2) OVER p AS c FROM words
    WINDOW p AS (PARTITION BY doc_id, piece ORDER BY i)),
one AS (SELECT lang, a, count(*)::HUGEINT AS n FROM runs GROUP BY ALL),
two AS (SELECT lang, a, b, count(*)::HUGEINT AS n FROM runs WHERE b IS NOT NULL GROUP BY ALL HAVING count(*) >= 10),
three AS (SELECT lang, a, b, c, count(*)::HUGEINT AS n FROM runs WHERE c IS NOT NULL GROUP BY ALL HAVING count(*) >= 10),
covered AS (
    SELECT lang, a, b, max(n) AS most
    FROM (SELECT lang, a, b, n FROM three UNION ALL SELECT lang, b, c, n FROM three) GROUP BY ALL),
cuts AS (
    SELECT two.lang, two.a || ' ' || two.b AS phrase, two.n AS a, x.n AS l, y.n AS r, 1 AS k
    FROM two JOIN one x ON x.lang = two.lang AND x.a = two.a JOIN one y ON y.lang = two.lang AND y.a = two.b
    LEFT JOIN covered ON covered.lang = two.lang AND covered.a = two.a AND covered.b = two.b
    WHERE most IS NULL OR 100 * most < 50 * two.n
    UNION ALL
    SELECT t.lang, t.a || ' ' || t.b || ' ' || t.c, t.n, x.n, y.n, 1
    FROM three t JOIN one x ON x.lang = t.lang AND x.a = t.a JOIN two y ON y.lang = t.lang AND y.a = t.b AND y.b = t.c
    UNION ALL
    SELECT t.lang, t.a || ' ' || t.b || ' ' || t.c, t.n, x.n, y.n, 2
    FROM three t JOIN two x ON x.lang = t.lang AND x.a = t.a AND x.b = t.b JOIN one y ON y.lang = t.lang AND y.a = t.c),
scored AS (SELECT *, 1000000 * a * a // (l * r) AS score FROM cuts),
weakest AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank FROM weakest),
totals AS (SELECT lang, sum(n) AS n FROM one GROUP BY lang)
SELECT lang, rank, phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, totals.n::BIGINT AS n, score::BIGINT AS score
FROM ranked JOIN totals USING (lang) WHERE rank <= 2000
"""
