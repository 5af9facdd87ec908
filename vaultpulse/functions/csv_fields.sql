CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
     THEN [if(starts_with(field, '"'), replace(field[2:-3], '""', '"'), field[:-2])
           FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')] END
