SELECT * FROM ownership_records WHERE status IN ('ACTIVE', 'PENDING')
