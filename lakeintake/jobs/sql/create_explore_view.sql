SELECT solicitation_id, nullif(contact_name, '') AS my_name, last_update_ts AS created_date,
    nullif(close_day, '') AS delivery_date
FROM solicitations
