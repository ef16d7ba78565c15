-- uses: parsed_events
SELECT * FROM parsed_events WHERE userid <> '' AND ms IS NOT NULL
