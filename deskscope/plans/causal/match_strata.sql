WITH cases AS {scored_cases},
edges AS (SELECT round(unnest(quantile_cont(score_ppm::DOUBLE, [0.2, 0.4, 0.6, 0.8])), 3) AS edge FROM cases),
strata AS (
    SELECT stratum,
        count(*) FILTER (treatment = 1) AS n_treated, count(*) FILTER (treatment = 0) AS n_control,
        avg(csat_score) FILTER (treatment = 1) AS mean_treated, avg(csat_score) FILTER (treatment = 0) AS mean_control,
        mean_treated - mean_control AS effect
    FROM (SELECT *, (SELECT 1 + count(*) FROM edges WHERE edge <= score_ppm)::INT AS stratum FROM cases)
    GROUP BY stratum
)
SELECT *, (SELECT sum(n_treated * effect) / sum(n_treated) FROM strata WHERE effect IS NOT NULL) AS overall_effect
FROM strata
