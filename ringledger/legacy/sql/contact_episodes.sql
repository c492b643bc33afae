WITH marked AS (
    SELECT *, if(start_time - lag(start_time) OVER issue <= INTERVAL 24 HOUR, 0, 1) AS opens
    FROM (SELECT DISTINCT * FROM call_detail_legacy)
    WHERE call_type = 'in' AND start_time IS NOT NULL AND from_phone IS NOT NULL AND custom1 IS NOT NULL
    WINDOW issue AS (PARTITION BY from_phone, custom1 ORDER BY start_time, call_id)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY from_phone, custom1 ORDER BY start_time, call_id) AS episode FROM marked
)
SELECT first(call_id ORDER BY start_time, call_id) AS first_call_id, from_phone, custom1,
       min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS contacts,
       count(DISTINCT media_type) AS media, last(disposition ORDER BY start_time, call_id) AS last_disposition
FROM numbered
GROUP BY from_phone, custom1, episode
