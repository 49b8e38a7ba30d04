SELECT p.*, h.score AS stage_health FROM table_profile p JOIN overall_health h USING (stage)
