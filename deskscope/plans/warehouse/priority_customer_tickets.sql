SELECT ticket_id, created_at, priority_standardized, status, csat
FROM {warehouse_cleaned_tickets}
WHERE ticket_id IN (SELECT ticket_id FROM priority_customers)
