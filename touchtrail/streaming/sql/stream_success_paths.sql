SELECT projectid, clientid, end_ms AS conversion_ms, user_path, timeline
FROM journeys WHERE converted AND end_ms >= 1569888000000
