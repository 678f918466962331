SELECT segment, count(*) AS customers,
       round(100 * sum(recency_days) // customers * 0.01, 1) AS avg_recency_days,
       round((1000 * sum(frequency))::HUGEINT // nullif(customers, 0) * 0.001, 2) AS avg_frequency,
       round((1000 * sum(monetary))::HUGEINT // nullif(customers, 0) * 0.001, 2) AS avg_monetary
FROM $rfm_segments
GROUP BY segment
ORDER BY customers DESC, segment
