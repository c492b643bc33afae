-- uses: directed_calls
SELECT * FROM (
    SELECT call_id, loaded_at, concat_ws(',',
        if(start_time IS NULL, 'no_start', NULL),
        if(start_time NOT BETWEEN TIMESTAMP '2000-01-01' AND loaded_at, 'bad_clock', NULL),
        if(ifnull(tenant_name, '') = '', 'no_tenant', NULL),
        if(call_type = 'other', 'no_direction', NULL),
        if(media_type IN ('VOICE', 'CHAT', 'EMAIL'), NULL, 'bad_medium'),
        if(duration::BIGINT + queue_time + pending_time + talk_time + hold_time + acw_time IS NULL,
           'missing_time', NULL),
        if(least(duration, queue_time, pending_time, talk_time, hold_time, acw_time) < 0, 'negative_time', NULL)
    ) AS reasons
    FROM directed_calls
)
WHERE reasons <> ''
