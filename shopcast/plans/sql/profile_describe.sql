SELECT 'subtotal' AS column_name, count(CASE WHEN NOT isnan(subtotal) THEN subtotal END) AS count, avg(CASE WHEN NOT isnan(subtotal) THEN subtotal END) AS mean, stddev_samp(CASE WHEN NOT isnan(subtotal) THEN subtotal END) AS std, min(CASE WHEN NOT isnan(subtotal) THEN subtotal END) AS min, quantile_cont(CASE WHEN NOT isnan(subtotal) THEN subtotal END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(subtotal) THEN subtotal END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(subtotal) THEN subtotal END, 0.75) AS p75, max(CASE WHEN NOT isnan(subtotal) THEN subtotal END) AS max FROM raw
UNION ALL SELECT 'shipping' AS column_name, count(CASE WHEN NOT isnan(shipping) THEN shipping END) AS count, avg(CASE WHEN NOT isnan(shipping) THEN shipping END) AS mean, stddev_samp(CASE WHEN NOT isnan(shipping) THEN shipping END) AS std, min(CASE WHEN NOT isnan(shipping) THEN shipping END) AS min, quantile_cont(CASE WHEN NOT isnan(shipping) THEN shipping END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(shipping) THEN shipping END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(shipping) THEN shipping END, 0.75) AS p75, max(CASE WHEN NOT isnan(shipping) THEN shipping END) AS max FROM raw
UNION ALL SELECT 'total' AS column_name, count(CASE WHEN NOT isnan(total) THEN total END) AS count, avg(CASE WHEN NOT isnan(total) THEN total END) AS mean, stddev_samp(CASE WHEN NOT isnan(total) THEN total END) AS std, min(CASE WHEN NOT isnan(total) THEN total END) AS min, quantile_cont(CASE WHEN NOT isnan(total) THEN total END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(total) THEN total END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(total) THEN total END, 0.75) AS p75, max(CASE WHEN NOT isnan(total) THEN total END) AS max FROM raw
UNION ALL SELECT 'discount_amount' AS column_name, count(CASE WHEN NOT isnan(discount_amount) THEN discount_amount END) AS count, avg(CASE WHEN NOT isnan(discount_amount) THEN discount_amount END) AS mean, stddev_samp(CASE WHEN NOT isnan(discount_amount) THEN discount_amount END) AS std, min(CASE WHEN NOT isnan(discount_amount) THEN discount_amount END) AS min, quantile_cont(CASE WHEN NOT isnan(discount_amount) THEN discount_amount END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(discount_amount) THEN discount_amount END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(discount_amount) THEN discount_amount END, 0.75) AS p75, max(CASE WHEN NOT isnan(discount_amount) THEN discount_amount END) AS max FROM raw
UNION ALL SELECT 'refunded_amount' AS column_name, count(CASE WHEN NOT isnan(refunded_amount) THEN refunded_amount END) AS count, avg(CASE WHEN NOT isnan(refunded_amount) THEN refunded_amount END) AS mean, stddev_samp(CASE WHEN NOT isnan(refunded_amount) THEN refunded_amount END) AS std, min(CASE WHEN NOT isnan(refunded_amount) THEN refunded_amount END) AS min, quantile_cont(CASE WHEN NOT isnan(refunded_amount) THEN refunded_amount END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(refunded_amount) THEN refunded_amount END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(refunded_amount) THEN refunded_amount END, 0.75) AS p75, max(CASE WHEN NOT isnan(refunded_amount) THEN refunded_amount END) AS max FROM raw
UNION ALL SELECT 'compare_at_price' AS column_name, count(CASE WHEN NOT isnan(compare_at_price) THEN compare_at_price END) AS count, avg(CASE WHEN NOT isnan(compare_at_price) THEN compare_at_price END) AS mean, stddev_samp(CASE WHEN NOT isnan(compare_at_price) THEN compare_at_price END) AS std, min(CASE WHEN NOT isnan(compare_at_price) THEN compare_at_price END) AS min, quantile_cont(CASE WHEN NOT isnan(compare_at_price) THEN compare_at_price END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(compare_at_price) THEN compare_at_price END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(compare_at_price) THEN compare_at_price END, 0.75) AS p75, max(CASE WHEN NOT isnan(compare_at_price) THEN compare_at_price END) AS max FROM raw
