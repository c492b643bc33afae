-- Every timed inbound or outbound record with its first-contact flag.
SELECT *, if(lead(start_time) OVER issue - start_time <= INTERVAL 24 HOUR, 0, 1) AS flag_fcr
FROM call_detail_legacy
WHERE call_type IN ('in', 'out') AND start_time IS NOT NULL
WINDOW issue AS (PARTITION BY from_phone, custom1 ORDER BY start_time, call_id)
