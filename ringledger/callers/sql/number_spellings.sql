-- uses: directed_calls
SELECT '+' || digits AS number, count(DISTINCT from_phone) AS spellings, count(*) AS records,
       count(*) - max(alike) AS stray_records
FROM (
    SELECT from_phone, regexp_replace(from_phone, '[+ ()-]', '', 'g') AS digits,
           count(*) OVER (PARTITION BY from_phone) AS alike
    FROM directed_calls WHERE call_type = 'in'
)
WHERE regexp_full_match(digits, '[0-9]{7,15}')
GROUP BY digits
HAVING spellings > 1
