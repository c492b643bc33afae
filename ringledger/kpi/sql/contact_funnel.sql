-- uses: hourly_rollup
SELECT *, offered - answered - lost_in_queue - lost_ringing - not_reached AS unexplained,
       answered / nullif(offered, 0) AS answer_share
FROM (
    SELECT dt_h::DATE AS report_day, client, tenant, service, media_type,
           sum(call_all)::BIGINT AS arrived, sum(flag_lost_ivr)::BIGINT AS ended_in_menu,
           sum(flag_answer_ivr)::BIGINT AS self_served,
           sum(call_all - flag_lost_ivr - flag_answer_ivr)::BIGINT AS offered, sum(flag_answer)::BIGINT AS answered,
           sum(flag_lost_que)::BIGINT AS lost_in_queue, sum(flag_lost_ring)::BIGINT AS lost_ringing,
           sum(flag_not_reach)::BIGINT AS not_reached
    FROM hourly_rollup
    WHERE call_type = 'in' AND media_type IN ('VOICE', 'CHAT') AND dt_h IS NOT NULL
    GROUP BY ALL
)
