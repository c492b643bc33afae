SELECT regexp_replace(regexp_replace(string_split(exception_text, chr(10))[1], '''[^'']*''', '?', 'g'),
                      '[0-9]+', '#', 'g') AS signature,
       count(*) AS failures, count(DISTINCT process_key) AS runs, count(DISTINCT id_script) AS scripts,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM (SELECT DISTINCT * FROM run_events WHERE status = 2)
GROUP BY signature
