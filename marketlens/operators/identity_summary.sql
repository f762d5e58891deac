-- Customer records, distinct people and extra records.
SELECT count(*) AS source_customer_records, count(DISTINCT customer_unique_id) AS unique_business_customers,
       count(*) - count(DISTINCT customer_unique_id) AS additional_source_records
FROM raw_customers
