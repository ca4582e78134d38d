WITH raw_states AS ${ingest_snapshots},
stored_states AS ${cleaned_states}
SELECT * FROM ${current_flights}
