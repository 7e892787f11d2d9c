WITH texts AS (
    SELECT row_number() OVER () AS text_no, doc_id, text, string_split(text, chr(10)) AS lines
    FROM (SELECT DISTINCT doc_id, coalesce(text, '') AS text FROM documents)
), lines AS (
    SELECT text_no, line, line_no, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT text_no, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts)
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT text_no) OVER (PARTITION BY key) >= 10 AS is_dropped FROM lines
), cleaned AS (
    SELECT text_no, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_dropped), '')) AS kept_sha256
    FROM judged GROUP BY text_no
)
SELECT d.doc_id, n_lines, n_dropped, kept_sha256
FROM documents d
JOIN texts t ON d.doc_id IS NOT DISTINCT FROM t.doc_id AND coalesce(d.text, '') = t.text
JOIN cleaned USING (text_no)
