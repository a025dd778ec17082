SELECT * EXCLUDE (facts) FROM $ranked_segments WHERE cost_rank <= 10
