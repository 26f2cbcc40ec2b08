FROM appended_records
