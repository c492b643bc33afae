-- uses: hourly_rollup
SELECT *, hits / nullif(calls + set_aside, 0) AS sl_added, hits / nullif(calls - set_aside, 0) AS sl_subtracted
FROM (
    SELECT date_trunc('month', dt_h)::DATE AS report_month, client, media_type, sum(flag_sl)::BIGINT AS hits,
           sum(call_all)::BIGINT AS calls,
           sum(flag_lost_ivr + flag_answer_ivr + flag_lost_que_short)::BIGINT AS set_aside
    FROM hourly_rollup WHERE call_type = 'in' GROUP BY ALL
)
