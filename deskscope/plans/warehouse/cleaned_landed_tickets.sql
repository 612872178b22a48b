SELECT * REPLACE (trim(subject, ' ') AS subject, trim(body, ' ') AS body),
    length(raw_tickets.body)::INT AS text_length,
    (isodow(created_at) >= 6)::INT AS is_weekend,
    if(priority IN ('Critical', 'High', 'Medium', 'Low'), priority, 'Unknown') AS priority_standardized,
    coalesce(
        map(['Shipping', 'Delivery', 'Payment', 'Refund', 'Account',
             'Returns', 'Dispute', 'Technical', 'Product', 'Fraud'],
            ['Shipping / Delivery', 'Shipping / Delivery', 'Payment / Refund', 'Payment / Refund', 'Account Access',
             'Returns / Disputes', 'Returns / Disputes', 'Technical Issues', 'Product Questions', 'Fraud / Safety']
        )[issue_group],
        issue_group) AS issue_group_standardized
FROM raw_tickets
WHERE ticket_id IS NOT NULL AND created_at IS NOT NULL
