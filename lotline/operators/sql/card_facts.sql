card_facts AS (
  SELECT
    *,
    title IS NOT NULL AND rooms IS NOT NULL AND price IS NOT NULL
      AND type_1 IS NOT NULL AND location IS NOT NULL AND link IS NOT NULL AS is_complete,
    regexp_extract(link, '\?ID=([0-9]*)', 1) AS id_text,
    CASE WHEN length(id_text) BETWEEN 1 AND 18 THEN id_text::BIGINT END AS listing_id,
    trim(replace(replace(price, '$', ''), ',', ''), '{space}') AS price_text,
    CASE WHEN regexp_full_match(price_text, '[0-9]{1,15}(\.[0-9]+)?') THEN price_text::DECIMAL(18, 2) END AS amount,
    trim(split_part(location, ',', 1), '{space}') AS neighborhood,
    nullif(trim(regexp_extract(location, '(?s),(.*)', 1), '{space}'), '') AS city,
    nullif(trim(replace(type_1, ',', ''), '{space}'), '') AS base_type,
    regexp_extract(rooms, '([0-9]+)[{space}]+Cuartos.*\|[{space}]*([0-9]+)[{space}]+Baños', ['bed', 'bath']) AS counts,
    coalesce(try_cast(counts['bed'] AS INT), 0) AS bedrooms,
    coalesce(try_cast(counts['bath'] AS INT), 0) AS bathrooms,
    regexp_split_to_array(lower(regexp_extract(broker_alt, '(?s).* de (.*)', 1)), '-|#|lic\.')[1] AS firm_text,
    CASE WHEN NOT contains(link, 'MultipleSellers') THEN nullif(trim(firm_text, '{space}'), '') END AS firm,
    make_timestamp(epoch_us(captured_at))::DATE AS capture_date
  FROM listing_cards
),
complete_cards AS (
  SELECT * FROM card_facts WHERE is_complete
),
sightings AS (
  SELECT DISTINCT * FROM complete_cards WHERE listing_id IS NOT NULL
),
latest_cards AS (
  SELECT * FROM sightings
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY captured_at DESC, card_id DESC) = 1
),
earliest_cards AS (
  SELECT * FROM sightings
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY captured_at, card_id) = 1
),
raw_listings AS (
  SELECT
    card_id, crawl_id, page_no, slot, table_no, title AS Title, rooms AS Rooms, price AS Price,
    CASE WHEN table_no = 2 AND type_2 IS NOT NULL THEN type_1 || ' ' || type_2 ELSE type_1 END AS Type,
    location AS Location, link AS Link,
    if(contains(link, 'MultipleSellers'), 'Multiple Sellers', coalesce(broker_alt, 'No Broker')) AS Broker
  FROM complete_cards
),
probe_facts AS (
  SELECT DISTINCT
    probe_id, link, requested_at, status,
    regexp_extract(link, '\?ID=([0-9]*)', 1) AS id_text,
    CASE WHEN length(id_text) BETWEEN 1 AND 18 THEN id_text::BIGINT END AS listing_id,
    regexp_extract([h.value FOR h IN headers IF lower(h.name) = 'location'][1], '\?ID=([0-9]*)', 1) AS target_text,
    CASE WHEN length(target_text) BETWEEN 1 AND 18 THEN target_text::BIGINT END AS target,
    [h.value FOR h IN headers IF lower(h.name) = 'last-modified'][1] AS header_value,
    regexp_extract(
      trim(header_value, '{space}'),
      '^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), (\d\d [A-Z][a-z][a-z] \d{4} \d\d:\d\d:\d\d) GMT$', 1
    ) AS date_text,
    timezone('UTC', try_strptime(date_text, '%d %b %Y %H:%M:%S')) AS last_modified
  FROM detail_probes
)
