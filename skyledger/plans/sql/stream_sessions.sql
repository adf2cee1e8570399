SELECT aircraft, session_start, session_end, messages FROM sightings
