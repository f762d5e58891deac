-- Product categories without a translation row.
SELECT product_category_name, count(*) AS product_count
FROM raw_products
WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM raw_category_translation WHERE product_category_name IS NOT NULL)
GROUP BY product_category_name
