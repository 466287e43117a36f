SELECT * FROM ownership_records WHERE status = 'ACTIVE' AND ownership_type = 'OWNED'
