-- The current inbound legs, numbered within their interaction.
-- uses: current_calls
SELECT *, row_number() OVER (PARTITION BY global_interaction_id ORDER BY start_time, call_id) AS leg
FROM current_calls
WHERE call_type = 'in' AND start_time IS NOT NULL AND global_interaction_id IS NOT NULL
