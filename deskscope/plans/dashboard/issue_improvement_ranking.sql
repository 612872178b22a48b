SELECT issue_type, total_tickets, avg_csat, share_pct, volume_rank, csat_rank,
    (0.4 * volume_rank + 0.6 * csat_rank)::DOUBLE AS priority_score, by_csat = 1 AS is_worst_csat
FROM (
    SELECT *, floor(avg(by_volume) OVER (PARTITION BY total_tickets))::INT AS volume_rank,
        floor(avg(by_csat) OVER (PARTITION BY avg_csat))::INT AS csat_rank
    FROM (
        SELECT *, 100 * total_tickets / nullif(sum(total_tickets) OVER (), 0) AS share_pct,
            row_number() OVER (ORDER BY total_tickets DESC) AS by_volume,
            row_number() OVER (ORDER BY avg_csat, issue_type) AS by_csat
        FROM {mart_issue_types}
    )
)
