SELECT agent_id, agent_name, tickets_handled, avg_csat,
    if(by_csat <= 10, by_csat, NULL)::INT AS csat_place,
    if(by_volume <= 10, by_volume, NULL)::INT AS volume_place,
    CASE WHEN avg_csat <= 3.5 THEN 'Needs Improvement' WHEN avg_csat <= 4.2 THEN 'Solid Performer'
        ELSE 'Top Performer' END AS performance_tier,
    avg(avg_csat) OVER () AS team_avg_csat,
    avg(avg_resolution_min) OVER () AS team_avg_resolution_min
FROM (
    SELECT *, row_number() OVER (ORDER BY avg_csat DESC, agent_id, agent_name) AS by_csat,
        row_number() OVER (ORDER BY tickets_handled DESC, agent_id, agent_name) AS by_volume
    FROM {mart_agents}
)
