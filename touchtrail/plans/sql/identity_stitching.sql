SELECT *, count(*) OVER (PARTITION BY projectid, person_id) AS cookies FROM persons
