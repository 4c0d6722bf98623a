-- Province statistics: 10-second tumbling windows of order time per province.
-- {source} is a view of wide order lines with a `rowtime` timestamp column;
-- {count_expr} counts lines (the default) or distinct orders.
SELECT
  window(rowtime, '{size}') AS w,
  province_id,
  province_name,
  province_area_code,
  province_iso_code,
  province_3166_2_code,
  CAST(sum(split_total_amount) AS DECIMAL(38, 2)) AS order_amount,
  {count_expr} AS order_count
FROM {source}
GROUP BY window(rowtime, '{size}'), province_id, province_name, province_area_code,
         province_iso_code, province_3166_2_code
