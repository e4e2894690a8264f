SELECT line_id, projectid, clientid, hittimestamp, goal, channel,
    epoch_us(received_at) - hittimestamp::HUGEINT * 1000 > 86400000000 AS is_late
FROM labelled_rows WHERE source_table = 'typed_lines' AND malformed IS NULL
