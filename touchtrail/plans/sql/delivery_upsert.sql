SELECT * FROM merged_hits
