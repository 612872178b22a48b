SELECT range_name,
    sum(d.total_tickets)::BIGINT AS total_tickets,
    avg(d.solved_rate) AS solved_rate,
    avg(d.avg_csat) AS avg_csat,
    median(median_first_response_minutes) AS median_first_response,
    median(median_resolution_minutes) AS median_resolution,
    avg(d.sla_breach_rate) AS sla_breach_rate,
    avg(d.low_csat_rate) AS low_csat_rate,
    weighted_avg(d.solved_rate, d.total_tickets) AS weighted_solved_rate,
    weighted_avg(d.sla_breach_rate, d.total_tickets) AS weighted_sla_breach_rate
FROM (SELECT *, unnest([strftime(created_date, '%Y-%m'), 'all']) AS range_name FROM {view_daily_metrics}) d
GROUP BY range_name
