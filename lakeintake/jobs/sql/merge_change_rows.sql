SELECT customer_id, solicitation_id, last_update_ts, contact_channel, amount
FROM solicitations WHERE customer_id IS NOT NULL AND last_update_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update_ts DESC, solicitation_id DESC) = 1
