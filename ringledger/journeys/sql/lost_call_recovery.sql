-- uses: current_calls, end_codes
SELECT l.call_id, l.start_time AS lost_at, r.call_id AS recovery_call_id, r.start_time AS recovered_at
FROM (
    SELECT * FROM current_calls JOIN end_codes ON disposition = code
    WHERE call_type = 'in' AND start_time IS NOT NULL AND ending IN ('queue', 'ringing', 'busy')
) l
LEFT JOIN (SELECT * FROM current_calls WHERE call_type = 'in' AND talk_time > 0) r
  ON r.tenant_name = l.tenant_name AND r.from_phone = l.from_phone
 AND r.start_time > l.start_time AND r.start_time <= l.start_time + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY l.call_id ORDER BY r.start_time, r.call_id) = 1
