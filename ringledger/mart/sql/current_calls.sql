-- Each call as it was last delivered.
-- uses: directed_calls
SELECT * FROM directed_calls QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY loaded_at DESC) = 1
