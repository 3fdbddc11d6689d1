SELECT city_id, line_no,
       list_transform(regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1), lambda field:
           nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')) AS texts
FROM feature_csv_lines
