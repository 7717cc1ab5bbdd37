WITH texts AS (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), counted AS (
    SELECT row_no, is_item, id, n, term, count(*) AS tf
    FROM (SELECT row_no, is_item, id, len(terms) AS n, unnest(terms) AS term FROM texts)
    GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT row_no) AS documents, sum(tf)::BIGINT AS terms FROM counted WHERE NOT is_item
), postings AS (
    SELECT row_no, id, term, tf, 50 + (50 * n * documents) // terms AS m,
           floor(1000 * ln((2 * documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight
    FROM counted, corpus
    WHERE NOT is_item
), scored AS (
    SELECT i.row_no AS item_row, i.id AS item_id, p.id AS doc_id,
           sum(weight * ((1000000000 * p.tf) // (1000 * p.tf + 20 * m)))::BIGINT AS score
    FROM counted i JOIN postings p USING (term)
    WHERE i.is_item
    GROUP BY i.row_no, i.id, p.row_no, p.id
)
SELECT item_id, row_number() OVER (PARTITION BY item_row ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 50
