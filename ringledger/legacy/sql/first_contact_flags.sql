-- uses: judged_contacts
SELECT call_id, start_time, call_type, from_phone, custom1, flag_fcr FROM judged_contacts
