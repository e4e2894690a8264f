SELECT projectid, clientid, journey_no, step, hittimestamp, channel, is_conversion, converted
FROM steps
