-- Export rows that cannot enter yield or map work, with the first reason they meet.
WITH e AS (
  SELECT *,
         CASE WHEN regexp_full_match(begintimestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(begintimestamp, '%Y-%m-%d %H:%M:%S') END AS b,
         CASE WHEN regexp_full_match(endtimestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(endtimestamp, '%Y-%m-%d %H:%M:%S') END AS en
  FROM die_export
), r AS (
  SELECT *, CASE WHEN sbin IS NULL OR hbin IS NULL THEN 'no_bin'
                 WHEN wafer IS NULL OR wafer = '' OR site_no IS NULL OR x IS NULL OR y IS NULL THEN 'no_position'
                 WHEN b IS NULL OR en IS NULL THEN 'bad_time'
                 WHEN en < b THEN 'time_order' END AS reason
  FROM e
)
SELECT reason, lot, wafer, measstep, site_no, x, y, sbin, hbin, begintimestamp, endtimestamp FROM r WHERE reason IS NOT NULL
