SELECT * FROM $write_reject_log ORDER BY reject_id DESC LIMIT 10
