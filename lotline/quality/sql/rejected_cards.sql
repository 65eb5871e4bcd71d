SELECT DISTINCT
  card_id, crawl_id, page_no, slot, table_no,
  concat_ws(
    ',',
    if(title IS NULL, 'title', NULL), if(rooms IS NULL, 'rooms', NULL), if(price IS NULL, 'price', NULL),
    if(type_1 IS NULL, 'type_1', NULL), if(location IS NULL, 'location', NULL), if(link IS NULL, 'link', NULL)
  ) AS missing_fields
FROM card_facts
WHERE NOT is_complete
