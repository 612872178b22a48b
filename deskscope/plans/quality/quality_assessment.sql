WITH scores (dimension, weight, pass_mark, score) AS (
    SELECT 'completeness', 0.30, 0.90, 1 - avg(null_count) / (SELECT count(*) FROM helpdesk_tickets)
    FROM {quality_completeness}
    UNION ALL SELECT 'consistency', 0.25, 0.95,
        1 - 0.5 * (1 - count(DISTINCT [ticket_id]) / count(*))
          - 0.5 * (SELECT avg(outlier_rate) FROM {quality_outlier_profile})
    FROM helpdesk_tickets
    UNION ALL SELECT 'accuracy', 0.30, 0.95, avg(accuracy)
    FROM {quality_rule_violations} WHERE column_name IN ('priority', 'status', 'csat_score')
    UNION ALL SELECT 'timeliness', 0.15, 0.90,
        greatest(0, 1 - date_diff('microsecond', max(ticket_created_at), TIMESTAMP '2024-07-01 02:00:00') / 3.6e9 / 24)
    FROM helpdesk_tickets
)
SELECT * FROM (
    SELECT dimension, score, score >= pass_mark AS passed FROM scores
    UNION ALL SELECT 'overall', sum(weight * score), bool_and(score >= pass_mark) FROM scores
)
WHERE EXISTS (FROM helpdesk_tickets)
