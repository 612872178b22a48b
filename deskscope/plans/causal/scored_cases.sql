-- The cases that matching by the given scores uses.
SELECT * FROM outreach_study WHERE treatment IN (0, 1) AND score_ppm IS NOT NULL AND isfinite(csat_score)
