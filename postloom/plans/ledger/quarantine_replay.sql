WITH released AS (
    SELECT l.* REPLACE (v.kostsenter_beskrivelse_3 AS unit_no)
    FROM lines l
    JOIN voucher_sheet v
        ON v.kopcno = l.cost_center_key AND v.snapshot <= l.snapshot
       AND v.kostsenter_beskrivelse_3 IS NOT NULL
    WHERE l.unit_no IS NULL
      AND COLUMNS(['run_month', 'invoice_no', 'vat_code', 'customer_no']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY l.snapshot, l.feed, l.row_no ORDER BY v.snapshot DESC, v.row_no) = 1
),
sums AS (
    SELECT snapshot, feed, invoice_no, run_month, unit_no, prepaid, charge_desc, konto, kontonavn,
           prosess, prosessnavn, konto_tekst, vat_code, customer_no,
           coalesce(sum(billed_net), 0) AS billed_net, coalesce(sum(vat), 0) AS vat
    FROM released JOIN (FROM mapping WHERE COLUMNS(*) IS NOT NULL) USING (feed, charge_code)
    GROUP BY ALL
),
numbered AS (
    SELECT *,
           CASE feed WHEN 'lease' THEN row_number() OVER (
                         invoice ORDER BY unit_no, prepaid DESC, konto, kontonavn, prosess,
                                          prosessnavn, konto_tekst, vat_code, customer_no)
                     ELSE row_number() OVER (
                         invoice ORDER BY konto_tekst, unit_no, customer_no, vat_code, charge_desc,
                                          konto, kontonavn, prosess, prosessnavn)
           END AS place,
           CASE vat_code
               WHEN 2 THEN vat * 4
               -- VAT / 0.12 in whole millionths, because dividing decimals would give a double.
               WHEN 4 THEN sign(vat) * (((abs(vat) * 1000000)::HUGEINT * 100 + 6) // 12)
                           ::DECIMAL(30, 0) * 0.000001
               ELSE billed_net
           END::DECIMAL(38, 6) AS net,
           CASE customer_no WHEN 99389 THEN '000726' ELSE '000020' END AS own_segment
    FROM sums
    WINDOW invoice AS (PARTITION BY snapshot, feed, invoice_no)
),
supplements AS (
    SELECT snapshot, feed, invoice_no, n.run_month,
           coalesce(any_value(earlier.segment), arg_min(own_segment, place)) AS segment,
           coalesce(any_value(earlier.charge_rows) + 1, 0) AS rows_before,
           arg_min(n.unit_no, place) AS first_unit, count(*) AS added_rows,
           sum(n.billed_net - net) AS residual
    FROM numbered n LEFT JOIN invoices earlier USING (snapshot, feed, invoice_no)
    GROUP BY ALL
)
SELECT snapshot, feed, invoice_no, (rows_before + place)::INTEGER AS line_no, segment,
       konto::VARCHAR AS account, unit_no, prosess::VARCHAR AS process,
       strftime(run_month + INTERVAL (prepaid::INTEGER) MONTH, '%Y_%m_') || konto_tekst AS comment,
       net, vat, net + vat AS gross,
       CASE vat_code WHEN 2 THEN 1 WHEN 4 THEN 13 ELSE 0 END AS tax_code,
       CASE WHEN prepaid THEN strftime(run_month + INTERVAL 1 MONTH, '%m.%m.%Y') END
           AS accrual_start,
       CASE WHEN prepaid THEN 1 END AS accrual_periods
FROM numbered JOIN supplements USING (snapshot, feed, invoice_no, run_month)
UNION ALL
SELECT snapshot, feed, invoice_no, (rows_before + added_rows + 1)::INTEGER, segment, '779000',
       first_unit, '0000',
       CASE feed WHEN 'lease' THEN strftime(run_month, '%Y - %m')
                 ELSE strftime(run_month, '%Y_%m') END || '_Ørediff',
       residual, 0, residual, 0, NULL, NULL
FROM supplements
