SELECT request_id, status,
    CASE WHEN status = 'ok' THEN start_ms END AS start_ms,
    CASE WHEN status = 'ok' THEN finish_ms END AS finish_ms,
    CASE WHEN status = 'ok' THEN output_path || concat_ws('_',
        projectid, date_start, date_finish, product_name, array_to_string(target_numbers, ';'))
    END AS output_folder,
    CASE WHEN status = 'ok' THEN request_id < max(request_id) OVER (PARTITION BY output_folder)
    END AS overwritten
FROM checked_requests
