SELECT nullif(trim(COLUMNS(*), ' '), '') AS "\0" FROM smart_raw
