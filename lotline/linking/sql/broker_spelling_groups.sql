-- DuckDB measures distance in bytes, so each character is first replaced by a one-byte stand-in.
WITH RECURSIVE firms AS (
  SELECT firm, count(DISTINCT card_id) AS cards FROM complete_cards WHERE firm IS NOT NULL GROUP BY firm
),
coded AS (
  SELECT firm, array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(firm, '')], '') AS code
  FROM (SELECT firm, (SELECT list_distinct(flatten(list(string_split(firm, '')))) FROM firms) AS alphabet FROM firms)
  WHERE length(firm) >= 8
),
links AS (
  SELECT a.firm AS member, b.firm AS linked FROM coded AS a JOIN coded AS b ON levenshtein(a.code, b.code) = 1
),
reach AS (
  SELECT firm, cards, firm AS member FROM firms
  UNION
  SELECT firm, cards, linked FROM reach JOIN links USING (member)
)
SELECT r.firm, r.cards, first(m.firm ORDER BY m.cards DESC, m.firm) AS canonical_firm, count(*) AS group_size
FROM reach AS r
JOIN firms AS m ON m.firm = r.member
GROUP BY r.firm, r.cards
