SELECT cost_center_key, unit_no FROM units SEMI JOIN last_snapshot USING (snapshot)
