WITH copies AS (
    SELECT feed, invoice_no, snapshot,
           (cost_center_key, vehicle, customer_no, charge_code, period, billed_net, vat,
            billed_gross, vat_code) AS content,
           count(*) AS copies
    FROM sheet_lines
    GROUP BY ALL
),
deliveries AS (
    SELECT feed, invoice_no, snapshot, lag(snapshot) OVER earlier AS previous_snapshot,
           count(*) AS now, lag(count(*)) OVER earlier AS before,
           coalesce(sum(billed_net), 0) - coalesce(lag(sum(billed_net)) OVER earlier, 0)
               AS net_change
    FROM sheet_lines
    WHERE invoice_no IS NOT NULL
    GROUP BY feed, invoice_no, snapshot
    WINDOW earlier AS (PARTITION BY feed, invoice_no ORDER BY snapshot)
),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(least(newer.copies, older.copies)), 0)::BIGINT
        FROM copies newer
        JOIN copies older
            ON older.feed = newer.feed AND older.invoice_no = newer.invoice_no
           AND older.content IS NOT DISTINCT FROM newer.content
        WHERE newer.feed = d.feed AND newer.invoice_no = d.invoice_no
          AND newer.snapshot = d.snapshot AND older.snapshot = d.previous_snapshot
    ) AS unchanged_lines
    FROM deliveries d
    WHERE previous_snapshot IS NOT NULL
)
SELECT feed, invoice_no, snapshot, previous_snapshot, unchanged_lines,
       now - unchanged_lines AS added_lines, before - unchanged_lines AS removed_lines, net_change,
       added_lines = 0 AND removed_lines = 0 AS identical
FROM compared
