-- uses: end_codes
SELECT call_id, tenant_service_name AS client, call_type,
       if(ending IS NULL, 1, 0) AS flag_new_disposition,
       if(ending = 'callback', 1, 0) AS flag_callback,
       if(ending = 'conference', 1, 0) AS flag_conferenc,
       if(ending NOT IN ('callback', 'conference'), 1, 0) AS call_all,
       if(ending IN ('completed', 'passed'), 1, 0) AS flag_answer,
       if(ending = 'self', 1, 0) AS flag_answer_ivr,
       if(ending = 'unreplied', 1, 0) AS flag_not_reply,
       if(ending = 'menu', 1, 0) AS flag_lost_ivr,
       if(ending = 'queue', 1, 0) AS flag_lost_que,
       if(ending = 'ringing', 1, 0) AS flag_lost_ring,
       if(ending = 'busy', 1, 0) AS flag_not_reach,
       if(ending = 'passed', 1, 0) AS flag_transfer,
       if(ending = 'system', 1, 0) AS flag_disconnect,
       if(talk_time > 0 AND media_type IS DISTINCT FROM 'EMAIL', flag_disconnect, 0) AS flag_with_talk,
       if(talk_time = 0, flag_disconnect, 0) AS flag_no_talk,
       if(pending_time = 0 AND queue_time = 0, flag_no_talk, 0) AS flag_no_talk_no_ring_no_que,
       if(pending_time = 0 AND queue_time > 0, flag_no_talk, 0) AS flag_no_talk_no_ring_with_que,
       if(pending_time > 0, flag_no_talk, 0) AS flag_no_talk_with_ring,
       if(queue_time::BIGINT + pending_time BETWEEN 1 AND 4, flag_no_talk, 0) AS flag_no_talk_with_que_short,
       if(queue_time::BIGINT + pending_time <= 4 AND ending IN ('queue', 'ringing', 'busy'), 1, 0)
           AS flag_lost_que_short,
       if(call_type = 'out' AND caller_login_id IS NULL AND talk_time = 0 AND ending IN ('system', 'menu'), 1, 0)
           AS flag_out_autodial,
       if(call_type = 'out' AND caller_login_id IS NOT NULL, 1, 0) AS flag_out_manual_call,
       if(custom1 IS NULL, 0, 1) AS flag_subject,
       pending_time::BIGINT + talk_time + hold_time + acw_time AS service_time
FROM call_detail_legacy LEFT JOIN end_codes ON disposition IS NOT DISTINCT FROM code
WHERE call_type IN ('in', 'out')
