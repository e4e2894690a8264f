SELECT request_id, user_path, "count"
FROM run_frequencies JOIN report_requests ON run = request_id::VARCHAR
