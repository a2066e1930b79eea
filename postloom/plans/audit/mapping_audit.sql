WITH codes AS (
    SELECT feed, charge_code, count(*) AS mapping_rows,
           count(DISTINCT (charge_desc, konto, kontonavn, prosess, prosessnavn, konto_tekst))
               AS distinct_targets,
           count(*) - count(charge_desc || konto || kontonavn || prosess || prosessnavn
                            || konto_tekst) AS incomplete_rows
    FROM mapping
    GROUP BY ALL
)
SELECT c.*, count(row_no) AS line_count, coalesce(sum(billed_net), 0) AS billed_net,
       max(snapshot) AS last_snapshot
FROM codes c
LEFT JOIN sheet_lines l ON l.feed = c.feed AND l.charge_code IS NOT DISTINCT FROM c.charge_code
GROUP BY ALL
