-- Sellers copied one to one.
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM raw_sellers
