WITH names AS (
  SELECT
    card_id,
    regexp_extract(broker_alt, '(?s).* de (.*)', 1) AS written,
    regexp_replace(written, '[{space}]*-[{space}]*.*\n?$', '', 'g') AS without_branch,
    regexp_replace(without_branch, '[{space}]*#\p{Nd}+', '', 'g') AS without_number,
    trim(regexp_replace(without_number, '[{space}]*lic\.[{space}]*\p{Nd}+', '', 'g'), '{space}') AS cleaned,
    CASE
      WHEN regexp_matches(lower(cleaned), '(^|\P{L})lic\.') THEN 'license_left'
      WHEN regexp_matches(written, '^[^-]*\p{L}-\p{L}') THEN 'cut_in_name'
    END AS problem
  FROM complete_cards
  WHERE contains(broker_alt, ' de ') AND NOT contains(link, 'MultipleSellers')
)
SELECT written, cleaned, problem, count(DISTINCT card_id) AS cards FROM names WHERE problem IS NOT NULL GROUP BY ALL
