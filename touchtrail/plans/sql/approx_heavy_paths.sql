SELECT user_path, count(*) AS journeys, (sum(count(*)) OVER ())::BIGINT AS total_journeys
FROM journeys GROUP BY user_path
QUALIFY count(*) * 1000 > total_journeys
