WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, coalesce(text, '') FROM documents
          UNION ALL
          SELECT true, item_id, coalesce(text, '') FROM benchmark) AS texts(is_item, id, text)
),
windows AS (
    SELECT id AS item_id,
           unnest([words[i:i + 9] FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS terms
    FROM worded
    WHERE is_item AND len(words) > 0
),
stretches AS (
    SELECT doc_id, place,
           list(word) OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM worded WHERE NOT is_item)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word_no
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(terms)) FROM windows)) AS width FROM stretches)
    JOIN windows ON terms = ahead[:width] AND len(terms) = width
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word_no) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits ON doc_id = id
WHERE NOT is_item
GROUP BY id
