SELECT ticket_id, column_name, x AS outlier_value, if(x < lower_fence, 'low', 'high') AS side
FROM {raw_ticket_measures} JOIN {quality_outlier_profile} USING (column_name)
WHERE x NOT BETWEEN lower_fence AND upper_fence
