SELECT scores.*, segment
FROM (SELECT * REPLACE (6 - r_score AS r_score, 6 - f_score AS f_score, 6 - m_score AS m_score) FROM $rfm_scores) scores
JOIN $_segment_of_scores USING (r_score, f_score, m_score)
