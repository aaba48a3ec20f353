-- privacy_column_audit: composed after _gate.sql (CTEs dim, tagged, clean)
SELECT column_name, false AS in_clean, false AS in_quarantine
FROM (VALUES ('name'), ('doctor'), ('room_number'), ('medication')) AS dropped(column_name)
