-- The caller's raw_lines with their fields, which are null if the quoting is broken.
SELECT file_name, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN [nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"')
                              ELSE f END, '')
                  FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
       END AS fields
FROM raw_lines
