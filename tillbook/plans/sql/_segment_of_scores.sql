-- The segment of each of the 125 combinations of scores.
SELECT r_score, f_score, m_score,
       CASE WHEN least(r_score, f_score, m_score) >= 4 THEN 'VIP'
            WHEN r_score >= 4 AND greatest(f_score, m_score) >= 3 THEN 'Loyal'
            WHEN r_score <= 2 AND greatest(f_score, m_score) >= 4 THEN 'At Risk'
            WHEN greatest(r_score, f_score, m_score) <= 2 THEN 'Lost'
            ELSE 'Potential' END AS segment
FROM range(1, 6) r(r_score), range(1, 6) f(f_score), range(1, 6) m(m_score)
