-- Current stock per position from the export files (DuckDB).
WITH positions AS (SELECT positionId, warehouse, product, eventTime FROM (
WITH lines AS (
  SELECT file, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN line[1:-2] ELSE line END AS text
  FROM csv_lines
  WHERE ends_with(file, 'positions.csv') AND line_no <> 1),
raw AS (
  SELECT file, line_no, regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS parts
  FROM lines WHERE text <> ''),
fields AS (
  SELECT file, line_no,
         list_transform(parts, lambda x: nullif(CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                                                THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
  FROM raw)
SELECT file, line_no,
       CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS positionId,
       f[2] AS warehouse,
       f[3] AS product,
       CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS eventTime
FROM fields
)),
amounts AS (SELECT positionId, amount, eventTime FROM (
WITH lines AS (
  SELECT file, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN line[1:-2] ELSE line END AS text
  FROM csv_lines
  WHERE ends_with(file, 'amounts.csv') AND line_no <> 1),
raw AS (
  SELECT file, line_no, regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS parts
  FROM lines WHERE text <> ''),
fields AS (
  SELECT file, line_no,
         list_transform(parts, lambda x: nullif(CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                                                THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
  FROM raw)
SELECT file, line_no,
       CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS positionId,
       CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN TRY_CAST(f[2] AS DECIMAL(10,2)) END AS amount,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS eventTime
FROM fields
)),
latest AS (
  SELECT a.positionId, a.amount
  FROM amounts a
  JOIN (SELECT positionId, max(eventTime) AS t FROM amounts
        WHERE positionId IS NOT NULL GROUP BY positionId) l
    ON a.positionId = l.positionId AND a.eventTime = l.t)
SELECT p.positionId, p.warehouse, p.product, latest.amount
FROM positions p JOIN latest ON p.positionId = latest.positionId
ORDER BY p.positionId
