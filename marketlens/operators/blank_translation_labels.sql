-- Missing or blank names in the translation table.
SELECT 'blank_product_category_name' AS check_name,
       count(*) FILTER (WHERE product_category_name IS NULL OR trim(product_category_name, ' ') = '') AS invalid_rows
FROM raw_category_translation
UNION ALL
SELECT 'blank_product_category_name_english',
       count(*) FILTER (WHERE product_category_name_english IS NULL OR trim(product_category_name_english, ' ') = '')
FROM raw_category_translation
