WITH RECURSIVE stays AS (
    SELECT DISTINCT cost_center_key, unit_no
    FROM units
    WHERE cost_center_key IS NOT NULL AND unit_no IS NOT NULL
),
links AS (
    SELECT DISTINCT a.unit_no, b.unit_no AS other FROM stays a JOIN stays b USING (cost_center_key)
),
reach AS (
    SELECT unit_no, other FROM links
    UNION
    SELECT reach.unit_no, links.other FROM reach JOIN links ON links.unit_no = reach.other
),
members AS (SELECT unit_no, min(other) AS group_id FROM reach GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT unit_no) AS group_units,
           count(DISTINCT cost_center_key) AS group_cost_centers
    FROM members JOIN stays USING (unit_no)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_id)
