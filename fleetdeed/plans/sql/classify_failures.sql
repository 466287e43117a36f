SELECT DISTINCT reply_id, call_id, status_code,
       if(status_code IS NULL,
          regexp_matches(lower(coalesce(transport_error, '')),
                         '429|api 5|timed out|timeout|could not be resolved|cannot connect'
                         || '|connection|winhttp'),
          status_code = 429 OR status_code BETWEEN 500 AND 599) AS is_transient
FROM responses WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 299
