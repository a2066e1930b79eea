SELECT l.snapshot, l.feed, l.row_no, l.cost_center_key, l.billed_net,
       v.kostsenter_beskrivelse_3 AS proposed_unit, v.snapshot AS source_snapshot
FROM lines l
LEFT JOIN voucher_sheet v
    ON v.kopcno = l.cost_center_key AND v.snapshot <= l.snapshot
   AND v.kostsenter_beskrivelse_3 IS NOT NULL
WHERE l.cost_center_key IS NOT NULL AND l.unit_no IS NULL
QUALIFY row_number() OVER (
    PARTITION BY l.snapshot, l.feed, l.row_no ORDER BY v.snapshot DESC, v.row_no) = 1
