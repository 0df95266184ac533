SELECT * FROM subscribed WHERE is_routed
