-- uses: targeted_contacts
SELECT date_trunc('hour', start_time_msk) AS dt_h, client, tenant, service, media_type, call_type,
       count(*) FILTER (ending = 'new') AS flag_new_disposition,
       count(*) FILTER (ending = 'callback') AS flag_callback,
       count(*) FILTER (ending = 'conference') AS flag_conferenc,
       count(DISTINCT global_interaction_id) FILTER (ending = 'conference') AS flag_conferenc_unic,
       count(*) FILTER (ending NOT IN ('new', 'callback', 'conference') OR listed_chat) AS call_all,
       count(*) FILTER (answered) AS flag_answer,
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
       count(*) FILTER (call_type = 'out' AND operator_id IS NULL AND talk_time = 0 AND ending IN ('system', 'menu'))
           AS flag_out_autodial,
       count(operator_id) FILTER (call_type = 'out') AS flag_out_manual_call,
       count(*) FILTER (ending = 'system') AS flag_disconnect,
       sum(queue_time)::BIGINT AS queue_time,
       sum(pending_time)::BIGINT AS pending_time,
       sum(talk_time)::BIGINT AS talk_time,
       sum(hold_time)::BIGINT AS hold_time,
       sum(acw_time)::BIGINT AS acw_time,
       count(*) FILTER (answered AND waited <= sl_sec) AS flag_sl,
       sum(sl_perc)::DECIMAL(38, 6) AS sl_perc_chisl,
       sum(lcr_perc)::DECIMAL(38, 6) AS lcr_perc_chisl,
       sum(aht_sec)::BIGINT AS aht_sec_chisl,
       count(sl_perc) AS sl_perc_znam,
       count(lcr_perc) AS lcr_perc_znam,
       count(aht_sec) AS aht_sec_znam
FROM (
    SELECT *, by_times AND talk_time = 0 AS silent,
           ending IN ('completed', 'passed') OR by_times AND talk_time > 0 AND media_type IS DISTINCT FROM 'EMAIL'
               AS answered
    FROM targeted_contacts
)
GROUP BY ALL
