SELECT snapshot, run_date,
       count(*) FILTER (feed = 'lease') AS lease_lines,
       count(*) FILTER (feed = 'pass_on') AS pass_on_lines,
       snapshot = (FROM last_snapshot) AS chosen
FROM snapshot_files LEFT JOIN sheet_lines USING (snapshot)
WHERE NOT starts_with(snapshot, '~$')
GROUP BY snapshot, run_date
