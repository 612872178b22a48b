SELECT ticket_id, created_at, priority_standardized, issue_group_standardized,
    issue_category, risk_level, requires_human_review
FROM {warehouse_cleaned_tickets}
LEFT JOIN (VALUES
    -- Standard issue groups with their category, their risk level and whether a person has to look at them.
    ('Shipping / Delivery', 'Operations', 'Medium', false),
    ('Payment / Refund', 'Financial', 'High', true),
    ('Account Access', 'Security', 'High', true),
    ('Returns / Disputes', 'Operations', 'Medium', false),
    ('Technical Issues', 'Technical', 'Medium', false),
    ('Product Questions', 'Information', 'Low', false),
    ('Fraud / Safety', 'Security', 'Critical', true),
    ('Verification', 'Security', 'High', true)
) AS taxonomy (issue_group_standardized, issue_category, risk_level, requires_human_review)
USING (issue_group_standardized)
