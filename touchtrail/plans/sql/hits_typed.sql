SELECT * EXCLUDE (utm_campaign, landing_url) FROM hits_current
