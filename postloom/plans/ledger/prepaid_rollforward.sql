WITH movements AS (
    SELECT unit_no, account, run_month AS ledger_month, net AS posted,
           if(accrual_periods = 1, net, 0) AS deferred, 0 AS released
    FROM ledger
    WHERE feed = 'lease'
    UNION ALL
    SELECT unit_no, account, (run_month + INTERVAL 1 MONTH)::DATE, 0, 0, net
    FROM ledger
    WHERE accrual_periods = 1
)
SELECT unit_no, account, ledger_month, sum(posted) AS posted_net, sum(deferred) AS deferred_net,
       sum(released) AS released_net, sum(posted - deferred + released) AS expense_net
FROM movements
GROUP BY ALL
