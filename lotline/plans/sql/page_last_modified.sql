WITH texts AS (
  SELECT DISTINCT
    capture_id,
    regexp_extract(dom_modified, '^\d\d/\d\d/\d{4} \d\d:\d\d:\d\d$') AS dom_text,
    regexp_extract(
      trim([h.value FOR h IN headers IF lower(h.name) = 'last-modified'][1], '{space}'),
      '^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d\d [A-Z][a-z][a-z] \d{4} \d\d:\d\d:\d\d) GMT$', 1
    ) AS header_text
  FROM result_pages
)
SELECT
  capture_id,
  timezone('UTC', try_strptime(dom_text, '%m/%d/%Y %H:%M:%S')) AS dom_time,
  timezone('UTC', try_strptime(header_text, '%d %b %Y %H:%M:%S')) AS header_time,
  (epoch(dom_time) - epoch(header_time))::BIGINT AS difference_seconds
FROM texts
