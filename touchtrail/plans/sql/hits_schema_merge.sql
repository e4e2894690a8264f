SELECT projectid, clientid, hittimestamp, ga_sourcemedium, utm_source, utm_medium, adr_typenum,
    adr_profile, ga_location, goal, src, adr_format, utm_campaign, landing_url
FROM exports
