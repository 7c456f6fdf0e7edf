SELECT study_id,
       CAST(CASE WHEN end_date < start_date THEN 0
                 ELSE year(end_date) - year(start_date) + 1 END AS INT) AS years,
       CAST(CASE WHEN years IS NOT NULL THEN count(DISTINCT year(ts)) END AS INT) AS years_with_bars
FROM studies s
LEFT JOIN bars b ON b.symbol = s.symbol AND CAST(ts AS DATE) BETWEEN start_date AND end_date
GROUP BY study_id, start_date, end_date
