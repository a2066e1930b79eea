SELECT vehicle,
       first(vehicle) OVER (
           PARTITION BY upper(translate(vehicle, (FROM white_space), ''))
           ORDER BY count(*) DESC, vehicle) AS usual_spelling,
       count(*) AS line_count, coalesce(sum(billed_net), 0) AS billed_net
FROM current_lines
WHERE vehicle IS NOT NULL
GROUP BY vehicle
QUALIFY vehicle != usual_spelling
