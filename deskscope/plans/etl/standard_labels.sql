-- Lower-case spellings whose standard label differs from the field's fallback.
SELECT field_name, unnest(spellings) AS spelling, label
FROM (VALUES
    ('priority', 'Low', ['low']),
    ('priority', 'High', ['high']),
    ('priority', 'Critical', ['critical', 'urgent']),
    ('status', 'Pending', ['pending', 'pending customer response']),
    ('status', 'Solved', ['resolved', 'solved']),
    ('status', 'Closed', ['closed']),
    ('issue_type', 'Shipping', ['shipping', 'delivery']),
    ('issue_type', 'Payment', ['refund', 'payment', 'billing question']),
    ('issue_type', 'Account', ['account', 'login']),
    ('issue_type', 'Returns', ['returns', 'exchange', 'cancellation request']),
    ('issue_type', 'Technical', ['technical', 'technical issue']),
    ('issue_type', 'Product', ['product', 'pricing'])
) AS labels (field_name, label, spellings)
