SELECT coalesce(from_dealer_code, '') AS from_dealer_code, to_dealer_code,
       count(*) AS request_count,
       count(*) FILTER (request_state = 'PENDING') AS open_count,
       count(*) FILTER (request_state = 'APPROVED') AS approved_count,
       count(*) FILTER (request_state = 'REJECTED') AS rejected_count,
       count(*) FILTER (request_state = 'CANCELLED') AS cancelled_count,
       approved_count / nullif(approved_count + rejected_count, 0) AS approval_rate,
       median((epoch_us(closed_at) - epoch_us(opened_at))::DOUBLE)
           FILTER (request_state IN ('APPROVED', 'REJECTED')) / 3600000000 AS median_hours
FROM transfer_requests
GROUP BY 1, 2
