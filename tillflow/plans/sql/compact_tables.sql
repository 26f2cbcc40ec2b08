FROM stored_records
