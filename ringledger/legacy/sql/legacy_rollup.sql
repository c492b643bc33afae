-- uses: end_codes
SELECT start_time AS dt_d,
       ['ЯНВАРЬ', 'ФЕВРАЛЬ', 'МАРТ', 'АПРЕЛЬ', 'МАЙ', 'ИЮНЬ', 'ИЮЛЬ', 'АВГУСТ', 'СЕНТЯБРЬ', 'ОКТЯБРЬ', 'НОЯБРЬ',
        'ДЕКАБРЬ'][month(start_time)] AS month_name,
       tenant_name_new AS tenant_name, tenant_service_name AS client, service_name_new AS service_name,
       media_type, call_type,
       count(*) FILTER (ending IS NULL) AS flag_new_disposition,
       count(*) FILTER (ending = 'callback') AS flag_callback,
       count(*) FILTER (ending = 'conference') AS flag_conferenc,
       count(DISTINCT global_interaction_id) FILTER (ending = 'conference') AS flag_conferenc_unic,
       count(*) FILTER (ending NOT IN ('callback', 'conference')) AS call_all,
       count(*) FILTER (ending IN ('completed', 'passed')
                        OR ending = 'system' AND talk_time > 0 AND media_type IS DISTINCT FROM 'EMAIL') AS flag_answer,
       count(*) FILTER (ending = 'self') AS flag_answer_ivr,
       count(*) FILTER (ending = 'unreplied') AS flag_not_reply,
       count(*) FILTER (ending IN ('menu', 'queue', 'ringing', 'busy') OR silent) AS flag_lost,
       count(*) FILTER (ending = 'menu' OR silent AND pending_time = 0 AND queue_time = 0) AS flag_lost_ivr,
       count(*) FILTER (ending = 'queue' OR silent AND pending_time = 0 AND queue_time > 0) AS flag_lost_que,
       count(*) FILTER (ending = 'ringing' OR silent AND pending_time > 0) AS flag_lost_ring,
       count(*) FILTER (ending = 'busy') AS flag_not_reach,
       count(*) FILTER (waited <= 4 AND (ending IN ('queue', 'ringing', 'busy') OR silent AND waited > 0))
           AS flag_lost_que_short,
       count(*) FILTER (ending = 'passed') AS flag_transfer,
       count(*) FILTER (call_type = 'out' AND caller_login_id IS NULL AND talk_time = 0
                        AND ending IN ('system', 'menu')) AS flag_out_autodial,
       count(caller_login_id) FILTER (call_type = 'out') AS flag_out_manual_call,
       count(*) FILTER (ending = 'system') AS flag_disconnect,
       sum(queue_time)::BIGINT AS queue_time,
       sum(pending_time)::BIGINT AS pending_time,
       sum(talk_time)::BIGINT AS talk_time,
       sum(hold_time)::BIGINT AS hold_time,
       sum(acw_time)::BIGINT AS acw_time,
       sum(duration)::BIGINT AS duration,
       sum(pending_time::BIGINT + talk_time + hold_time + acw_time)::BIGINT AS service_time,
       count(custom1) FILTER (call_type = 'in' AND repeated IS NOT TRUE) AS flag_fcr,
       count(custom1) FILTER (call_type = 'in' AND ending IN ('completed', 'passed')) AS flag_fcr_znam
FROM (
    SELECT *, ending = 'system' AND talk_time = 0 AS silent, queue_time::BIGINT + pending_time AS waited,
           lead(start_time) OVER issue - start_time <= INTERVAL 24 HOUR AS repeated
    FROM call_detail_legacy LEFT JOIN end_codes ON disposition IS NOT DISTINCT FROM code
    WHERE call_type IN ('in', 'out') AND tenant_service_name IN ('Brelvika', 'Зурнавель')
      AND start_time::DATE BETWEEN DATE '2021-10-01' AND DATE '2022-01-12'
    WINDOW issue AS (PARTITION BY from_phone, custom1 ORDER BY start_time, call_id)
)
GROUP BY ALL
