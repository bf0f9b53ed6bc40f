-- Data lines, sound lines and damaged lines of each export file (DuckDB).
WITH files AS (
  SELECT file, line_no, ends_with(file, 'positions.csv') AS of_positions,
         CASE WHEN ends_with(line, chr(13)) THEN line[1:-2] ELSE line END AS text
  FROM csv_lines WHERE ends_with(file, 'positions.csv') OR ends_with(file, 'amounts.csv')),
fields AS (
  SELECT *, list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
                           lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM files WHERE line_no <> 1 AND text <> ''),
checked AS (
  SELECT file,
         (length(text) - length(replace(text, '"', ''))) % 2 = 1
         OR len(f) <> CASE WHEN of_positions THEN 4 ELSE 3 END
         OR list_bool_or(list_transform(CASE WHEN of_positions THEN [f[1], f[4]] ELSE [f[1], f[3]] END,
                         lambda x: coalesce(x, '') <> '' AND NOT (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)))
         OR (NOT of_positions AND coalesce(f[2], '') <> ''
             AND NOT (regexp_full_match(f[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AND TRY_CAST(f[2] AS DECIMAL(10,2)) IS NOT NULL)) AS damaged
  FROM fields)
SELECT file, count(damaged) AS data_lines, count(*) FILTER (damaged = false) AS loaded, count(*) FILTER (damaged) AS rejected
FROM (SELECT DISTINCT file FROM files) LEFT JOIN checked USING (file) GROUP BY file
