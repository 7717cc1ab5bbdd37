WITH numbered AS (
    SELECT row_number() OVER () AS row_no, doc_id, source, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT row_no, source, line, position, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT row_no, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM numbered)
), widespread AS (
    SELECT bare FROM lines WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT [source]) >= 5
), edited AS (
    SELECT row_no,
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (widespread.bare IS NULL), '') AS text,
           count(widespread.bare) AS removed
    FROM lines LEFT JOIN widespread ON lines.bare = widespread.bare
    GROUP BY row_no
)
SELECT doc_id, text, coalesce(removed, 0)::INT AS n_lines_removed
FROM numbered LEFT JOIN edited USING (row_no)
