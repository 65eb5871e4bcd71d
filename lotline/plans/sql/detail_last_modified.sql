SELECT
  probe_id, link, header_value, last_modified,
  floor((epoch_us(requested_at) - epoch_us(last_modified)) / 1e6)::BIGINT AS age_seconds
FROM probe_facts
