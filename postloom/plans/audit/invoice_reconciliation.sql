WITH kept AS (SELECT DISTINCT snapshot, feed, row_no, true AS is_kept FROM coded_lines),
billed AS (
    SELECT snapshot, feed, invoice_no, count(*) AS line_count,
           coalesce(sum(billed_net), 0) AS billed_net,
           count(*) FILTER (is_kept IS NULL) AS rejected_count,
           coalesce(sum(billed_net) FILTER (is_kept IS NULL), 0) AS rejected_net
    FROM sheet_lines LEFT JOIN kept USING (snapshot, feed, row_no)
    GROUP BY ALL
),
compared AS (
    SELECT billed.*, count(line_no) AS posting_rows, coalesce(sum(net), 0) AS posted_net
    FROM billed LEFT JOIN postings USING (snapshot, feed, invoice_no)
    GROUP BY ALL
)
SELECT *, posted_net + rejected_net - billed_net AS excess_net,
       CASE WHEN posting_rows = 0 THEN 'not_posted'
            WHEN rejected_count > 0 THEN 'partial'
            ELSE 'complete'
       END AS status
FROM compared
