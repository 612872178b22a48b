WITH cases AS {scored_cases}
SELECT treated.case_id AS treated_id, count(control.case_id) AS n_controls, avg(control.csat_score) AS control_mean,
    treated.csat_score - control_mean AS outcome_difference
FROM (FROM cases WHERE treatment = 1) AS treated
LEFT JOIN (FROM cases WHERE treatment = 0) AS control
    ON control.score_ppm BETWEEN treated.score_ppm::BIGINT - 10000 AND treated.score_ppm::BIGINT + 10000
GROUP BY treated.case_id, treated.csat_score
