SELECT * EXCLUDE (loaded_at) FROM {cleaned_landed_tickets}
