SELECT scores.*, segment FROM $rfm_scores scores JOIN $_segment_of_scores USING (r_score, f_score, m_score)
