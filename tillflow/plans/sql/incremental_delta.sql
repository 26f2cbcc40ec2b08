FROM unseen_records
