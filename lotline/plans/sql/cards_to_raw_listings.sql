SELECT * FROM raw_listings
