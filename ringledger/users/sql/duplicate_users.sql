SELECT id_user, name, min(id_user) OVER person AS first_id, count(*) OVER person AS entries
FROM app_users
WINDOW person AS (
    PARTITION BY lower(trim(regexp_replace(name, '[ \t\r\n\x{00A0}]+', ' ', 'g'))), age, sex, income, date_added
)
QUALIFY id_user > first_id
