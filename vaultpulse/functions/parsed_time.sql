CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3])(:[0-5][0-9]){2}\.[0-9]{1,6}')
          AND NOT starts_with(time_text, '0000')
     THEN try_cast(time_text AS timestamp) END
