WITH months AS (
    SELECT run_month, segment, tax_code, sum(net) AS tax_base, sum(vat) AS vat,
           sum(least(vat, 0)) AS credited_vat, count(DISTINCT (feed, invoice_no)) AS invoice_count
    FROM ledger
    GROUP BY ALL
)
SELECT *, sum(vat) OVER (PARTITION BY segment, tax_code, year(run_month) ORDER BY run_month)
              AS vat_year_to_date
FROM months
