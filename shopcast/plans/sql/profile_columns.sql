SELECT 'line_seq' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE line_seq IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE line_seq IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'upload_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE upload_id IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE upload_id IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'shop_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE shop_id IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE shop_id IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'order_name' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE order_name IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE order_name IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'created_at' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE created_at IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE created_at IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'subtotal' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE subtotal IS NOT NULL AND NOT isnan(subtotal)) AS non_null, count(*) - count(*) FILTER (WHERE subtotal IS NOT NULL AND NOT isnan(subtotal)) AS nulls FROM raw
UNION ALL SELECT 'shipping' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE shipping IS NOT NULL AND NOT isnan(shipping)) AS non_null, count(*) - count(*) FILTER (WHERE shipping IS NOT NULL AND NOT isnan(shipping)) AS nulls FROM raw
UNION ALL SELECT 'total' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE total IS NOT NULL AND NOT isnan(total)) AS non_null, count(*) - count(*) FILTER (WHERE total IS NOT NULL AND NOT isnan(total)) AS nulls FROM raw
UNION ALL SELECT 'discount_amount' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE discount_amount IS NOT NULL AND NOT isnan(discount_amount)) AS non_null, count(*) - count(*) FILTER (WHERE discount_amount IS NOT NULL AND NOT isnan(discount_amount)) AS nulls FROM raw
UNION ALL SELECT 'shipping_method' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE shipping_method IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE shipping_method IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'payment_method' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE payment_method IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE payment_method IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'province' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE province IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE province IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'province_name' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE province_name IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE province_name IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'cancelled_at' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE cancelled_at IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE cancelled_at IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'refunded_amount' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE refunded_amount IS NOT NULL AND NOT isnan(refunded_amount)) AS non_null, count(*) - count(*) FILTER (WHERE refunded_amount IS NOT NULL AND NOT isnan(refunded_amount)) AS nulls FROM raw
UNION ALL SELECT 'order_ref' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE order_ref IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE order_ref IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'line_item_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE line_item_id IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE line_item_id IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'email' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE email IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE email IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'phone' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE phone IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE phone IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'shipping_address' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE shipping_address IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE shipping_address IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'discount_code' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE discount_code IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE discount_code IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'notes' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE notes IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE notes IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'item_name' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE item_name IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE item_name IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'sku' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE sku IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE sku IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'quantity' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE quantity IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE quantity IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'price' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE price IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE price IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'line_discount' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE line_discount IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE line_discount IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'compare_at_price' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE compare_at_price IS NOT NULL AND NOT isnan(compare_at_price)) AS non_null, count(*) - count(*) FILTER (WHERE compare_at_price IS NOT NULL AND NOT isnan(compare_at_price)) AS nulls FROM raw
UNION ALL SELECT 'billing_name' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE billing_name IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE billing_name IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'billing_city' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE billing_city IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE billing_city IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'source' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE source IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE source IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'tags' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE tags IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE tags IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'currency' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE currency IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE currency IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'financial_status' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE financial_status IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE financial_status IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'lineitem_taxable' AS column_name, 'boolean' AS data_type, count(*) FILTER (WHERE lineitem_taxable IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE lineitem_taxable IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'lineitem_requires_shipping' AS column_name, 'boolean' AS data_type, count(*) FILTER (WHERE lineitem_requires_shipping IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE lineitem_requires_shipping IS NOT NULL) AS nulls FROM raw
UNION ALL SELECT 'fulfilled_at' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE fulfilled_at IS NOT NULL) AS non_null, count(*) - count(*) FILTER (WHERE fulfilled_at IS NOT NULL) AS nulls FROM raw
