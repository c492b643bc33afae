-- Every delivery with its direction, report time and operator.
SELECT *,
       start_time + INTERVAL 3 HOUR AS start_time_msk,
       CASE call_type WHEN 'in' THEN callee_login_id WHEN 'out' THEN caller_login_id END AS operator_id
FROM (
    SELECT c.*, coalesce(m.direction, 'other') AS call_type
    FROM call_detail c
    LEFT JOIN (VALUES ('EXTERNAL', 'INTERNAL', 'in'), ('EXTERNAL', NULL, 'in'),
                      ('INTERNAL', 'EXTERNAL', 'out'), (NULL, 'EXTERNAL', 'out'),
                      ('EXTERNAL', 'EXTERNAL', 'external'),
                      ('INTERNAL', 'INTERNAL', 'internal'), ('INTERNAL', NULL, 'internal'),
                      (NULL, 'INTERNAL', 'internal')) m(caller, callee, direction)
      ON c.caller_phone_type IS NOT DISTINCT FROM m.caller AND c.callee_phone_type IS NOT DISTINCT FROM m.callee
)
