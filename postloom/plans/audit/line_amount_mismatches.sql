WITH amounts AS (
    SELECT * REPLACE (coalesce(billed_net, 0)::DECIMAL(30, 6) AS billed_net,
                      coalesce(vat, 0)::DECIMAL(38, 6) AS vat)
    FROM sheet_lines
),
tests AS (
    SELECT snapshot, feed, row_no, 'vat' AS test, invoice_no,
           round(billed_net * if(vat_code = 2, 0.25, 0.12), 2)::DECIMAL(38, 6) AS expected,
           vat AS found
    FROM amounts
    WHERE vat_code IN (2, 4)
    UNION ALL
    SELECT snapshot, feed, row_no, 'gross', invoice_no, billed_net + vat, billed_gross
    FROM amounts
    WHERE billed_gross IS NOT NULL
)
SELECT *, found - expected AS difference FROM tests WHERE abs(difference) > 0.01
