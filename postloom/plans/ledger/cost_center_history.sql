WITH marked AS (
    SELECT *, unit_no IS DISTINCT FROM
              lag(unit_no) OVER (PARTITION BY cost_center_key ORDER BY snapshot) AS moved
    FROM units
    WHERE cost_center_key IS NOT NULL AND unit_no IS NOT NULL
),
versions AS (
    SELECT cost_center_key, (row_number() OVER stays)::INTEGER AS version, unit_no,
           snapshot AS valid_from, lead(snapshot) OVER stays AS valid_to
    FROM marked
    WHERE moved
    WINDOW stays AS (PARTITION BY cost_center_key ORDER BY snapshot)
)
SELECT versions.*, count(*) AS snapshot_count
FROM versions JOIN marked USING (cost_center_key)
WHERE snapshot >= valid_from AND (snapshot < valid_to OR valid_to IS NULL)
GROUP BY ALL
