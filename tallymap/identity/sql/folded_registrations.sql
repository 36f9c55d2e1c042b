SELECT DISTINCT ncid, born,
    nullif(regexp_replace(upper(trim(COLUMNS('first_name|last_name|street_address|zip_code|phone_number'), ' ')), ' +',
        ' ', 'g'), '')
FROM registrations
