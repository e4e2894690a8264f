SELECT * FROM journeys
