WITH winners AS (
    SELECT 'lease' AS feed, trim(kodeforklaring, (FROM white_space)) AS charge_code,
           '' AS charge_desc, konto, kontonavn, prosess, prosessnavn, konto_tekst, row_no
    FROM lease_account_changes
    WHERE kodeforklaring IS NOT NULL
),
amended AS (
    SELECT * FROM mapping ANTI JOIN winners USING (charge_code) WHERE feed = 'lease'
    UNION ALL
    SELECT * EXCLUDE (row_no) FROM winners
    QUALIFY row_no = max(row_no) OVER (PARTITION BY charge_code)
),
amended_sums AS (
    SELECT snapshot, invoice_no, unit_no, prepaid, konto, kontonavn, prosess, prosessnavn,
           konto_tekst, vat_code, customer_no, coalesce(sum(billed_net), 0) AS billed_net,
           coalesce(sum(vat), 0) AS vat
    FROM postable_lines JOIN (FROM amended WHERE COLUMNS(*) IS NOT NULL) USING (feed, charge_code)
    GROUP BY ALL
),
amended_charges AS (
    SELECT *,
           CASE vat_code
               WHEN 2 THEN vat * 4
               WHEN 4 THEN sign(vat) * (((abs(vat) * 1000000)::HUGEINT * 100 + 6) // 12)
                           ::DECIMAL(30, 0) * 0.000001
               ELSE billed_net
           END::DECIMAL(38, 6) AS net
    FROM amended_sums
),
sides AS (
    SELECT snapshot, unit_no, account, process, net AS old, 0 AS new
    FROM postings
    WHERE feed = 'lease'
    UNION ALL
    SELECT snapshot, unit_no, konto::VARCHAR, prosess::VARCHAR, 0, net FROM amended_charges
    UNION ALL
    SELECT snapshot, min(unit_no), '779000', '0000', 0, sum(billed_net - net)
    FROM amended_charges
    GROUP BY snapshot, invoice_no
)
SELECT snapshot, unit_no, account, process, sum(old) AS old_net, sum(new) AS new_net,
       sum(new - old) AS net_change
FROM sides
GROUP BY ALL
HAVING net_change != 0
