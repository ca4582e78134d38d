SELECT * FROM stored_states
UNION ALL
SELECT * FROM ${cleaned_states} ANTI JOIN stored_states USING (icao24, time_position)
