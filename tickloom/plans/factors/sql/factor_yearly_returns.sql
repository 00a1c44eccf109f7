SELECT file_path, factor,
       CAST(year(month_start) AS INTEGER) AS year_no,
       CAST(count(*) AS INTEGER) AS month_count,
       product(1 + fraction) - 1 AS year_return,
       product(product(1 + fraction)) OVER (PARTITION BY file_path, factor ORDER BY year_no) AS growth
FROM $factor_values
WHERE fraction IS NOT NULL
GROUP BY file_path, factor, year_no
