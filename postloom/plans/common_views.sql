-- The terms that the jobs' statements share: lines, units, mappings, postings and the ledger.
WITH white_space AS (
    SELECT string_agg(chr(point::INTEGER), '') AS characters
    FROM range(12289) AS points(point)
    WHERE point BETWEEN 9 AND 13 OR point BETWEEN 28 AND 32 OR point BETWEEN 8192 AND 8202
       OR point IN (133, 160, 5760, 8232, 8233, 8239, 8287, 12288)
),
units AS (
    SELECT snapshot, kopcno AS cost_center_key, kostsenter_beskrivelse_3 AS unit_no, row_no
    FROM voucher_sheet
    QUALIFY row_number() OVER (PARTITION BY snapshot, kopcno ORDER BY row_no) = 1
),
last_snapshot AS (
    SELECT max(snapshot) AS snapshot FROM snapshot_files WHERE NOT starts_with(snapshot, '~$')
),
sheet_lines AS (
    SELECT snapshot, 'lease' AS feed, row_no, kostsenter AS cost_center_key, rgno AS vehicle,
           ivno AS invoice_no, cuno AS customer_no,
           trim(kodeforklaring, (FROM white_space)) AS charge_code, periode AS period,
           ivam AS billed_net, moms AS vat, ivam_ink_moms AS billed_gross, vtcd AS vat_code
    FROM lease_sheet
    UNION ALL
    SELECT snapshot, 'pass_on', row_no, kostsenter, rgno, piiv, kundnr, picd::VARCHAR, NULL,
           piam, mva, NULL, pivt
    FROM pass_on_sheet
),
lines AS (
    SELECT l.*, u.unit_no, u.row_no IS NOT NULL AS in_voucher,
           date_trunc('month', f.run_date)::DATE AS run_month,
           coalesce(starts_with(period, strftime(run_month + INTERVAL 1 MONTH, '%Y%m')), false)
               AS prepaid,
           CASE WHEN regexp_matches(period, '^[0-9]{6}') AND period[:4] >= '1900'
                THEN try_strptime(period[:4] || '-' || period[5:6], '%Y-%m')::DATE
           END AS billing_month
    FROM sheet_lines l
    LEFT JOIN snapshot_files f ON f.snapshot = l.snapshot
    LEFT JOIN units u
        ON u.snapshot = l.snapshot AND u.cost_center_key IS NOT DISTINCT FROM l.cost_center_key
),
current_lines AS (
    SELECT * FROM lines
    QUALIFY invoice_no IS NULL OR snapshot = max(snapshot) OVER (PARTITION BY feed, invoice_no)
),
mapping AS (
    SELECT 'lease' AS feed, trim(kodeforklaring, (FROM white_space)) AS charge_code,
           '' AS charge_desc, konto, kontonavn, prosess, prosessnavn, konto_tekst
    FROM lease_accounts
    UNION ALL
    SELECT 'pass_on', picd::VARCHAR, pids, konto, kontonavn, prosess, prosessnavn, konto_tekst
    FROM pass_on_accounts
),
postable_lines AS (
    SELECT * FROM lines
    WHERE COLUMNS(['run_month', 'unit_no', 'invoice_no', 'vat_code', 'customer_no']) IS NOT NULL
),
coded_lines AS (
    SELECT *, dense_rank() OVER (
               PARTITION BY snapshot, invoice_no
               ORDER BY unit_no, prepaid DESC, konto, kontonavn, prosess, prosessnavn, konto_tekst,
                        vat_code, customer_no)::INTEGER AS line_no
    FROM postable_lines JOIN (FROM mapping WHERE COLUMNS(*) IS NOT NULL) USING (feed, charge_code)
    WHERE feed = 'lease'
    UNION ALL
    SELECT *, dense_rank() OVER (
               PARTITION BY snapshot, invoice_no
               ORDER BY konto_tekst, unit_no, customer_no, vat_code, charge_desc, konto, kontonavn,
                        prosess, prosessnavn)::INTEGER
    FROM postable_lines JOIN (FROM mapping WHERE COLUMNS(*) IS NOT NULL) USING (feed, charge_code)
    WHERE feed = 'pass_on'
),
summed_lines AS (
    SELECT snapshot, feed, invoice_no, line_no, run_month, unit_no, prepaid, charge_desc, konto,
           kontonavn, prosess, prosessnavn, konto_tekst, vat_code, customer_no,
           coalesce(sum(billed_net), 0) AS billed_net, coalesce(sum(vat), 0) AS vat
    FROM coded_lines
    GROUP BY ALL
),
charges AS (
    SELECT *,
           CASE vat_code
               WHEN 2 THEN vat * 4
               -- VAT / 0.12 in whole millionths, because dividing decimals would give a double.
               WHEN 4 THEN sign(vat) * (((abs(vat) * 1000000)::HUGEINT * 100 + 6) // 12)
                           ::DECIMAL(30, 0) * 0.000001
               ELSE billed_net
           END::DECIMAL(38, 6) AS net,
           CASE customer_no WHEN 99389 THEN '000726' ELSE '000020' END AS own_segment
    FROM summed_lines
),
invoices AS (
    SELECT snapshot, feed, invoice_no, run_month, arg_min(own_segment, line_no) AS segment,
           arg_min(unit_no, line_no) AS unit_no, count(*) AS charge_rows,
           sum(billed_net) AS billed_net, sum(net) AS posted_net, sum(billed_net - net) AS residual
    FROM charges
    GROUP BY ALL
),
postings AS (
    SELECT snapshot, feed, invoice_no, line_no, segment, konto::VARCHAR AS account, c.unit_no,
           prosess::VARCHAR AS process,
           strftime(c.run_month + INTERVAL (prepaid::INTEGER) MONTH, '%Y_%m_') || konto_tekst
               AS comment,
           net, vat, net + vat AS gross,
           CASE vat_code WHEN 2 THEN 1 WHEN 4 THEN 13 ELSE 0 END AS tax_code,
           CASE WHEN prepaid THEN strftime(c.run_month + INTERVAL 1 MONTH, '%m.%m.%Y') END
               AS accrual_start,
           CASE WHEN prepaid THEN 1 END AS accrual_periods
    FROM charges c JOIN invoices USING (snapshot, feed, invoice_no)
    UNION ALL
    SELECT snapshot, feed, invoice_no, (charge_rows + 1)::INTEGER, segment, '779000', unit_no,
           '0000',
           CASE feed WHEN 'lease' THEN strftime(run_month, '%Y - %m')
                     ELSE strftime(run_month, '%Y_%m') END || '_Ørediff',
           residual, 0, residual, 0, NULL, NULL
    FROM invoices
),
ledger AS (
    SELECT postings.*, date_trunc('month', run_date)::DATE AS run_month
    FROM postings JOIN snapshot_files USING (snapshot)
    QUALIFY snapshot = max(snapshot) OVER (PARTITION BY feed, invoice_no)
)
