WITH before AS ${current_flights},
after AS (
    SELECT * FROM ${cleaned_states}
    QUALIFY time_position = max(time_position) OVER (PARTITION BY icao24))
SELECT *, if(icao24 IN (SELECT icao24 FROM after), 'update_preimage', 'delete') AS change_type
FROM (FROM before EXCEPT FROM after)
UNION ALL
SELECT *, if(icao24 IN (SELECT icao24 FROM before), 'update_postimage', 'insert')
FROM (FROM after EXCEPT FROM before)
