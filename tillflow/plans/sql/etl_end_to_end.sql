FROM stored_records
UNION ALL BY NAME
SELECT * EXCLUDE (delivery_date) FROM appended_records
