-- uses: targeted_contacts
SELECT call_id, start_time_msk, client, tenant, service, media_type, call_type, sl_sec, sl_perc, lcr_perc, aht_sec
FROM targeted_contacts
