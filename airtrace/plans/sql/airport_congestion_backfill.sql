WITH stored_states AS ${cleaned_states}
SELECT * FROM ${congestion_per_minute}
