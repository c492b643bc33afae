-- uses: current_calls
SELECT r.call_id, r.start_time AS requested_at, count(a.call_id) AS attempts, min(a.start_time) AS first_attempt_at,
       min(a.start_time) FILTER (a.talk_time > 0) AS reached_at,
       CASE WHEN reached_at IS NOT NULL THEN 'reached' WHEN attempts > 0 THEN 'tried' ELSE 'missed' END AS outcome
FROM (SELECT * FROM current_calls WHERE disposition = 'CALLBACK_REQUESTED' AND start_time IS NOT NULL) r
LEFT JOIN (SELECT * FROM current_calls WHERE call_type = 'out') a
  ON a.global_interaction_id = r.global_interaction_id
 AND a.start_time > r.start_time AND a.start_time <= r.start_time + INTERVAL 24 HOUR
GROUP BY r.call_id, r.start_time
