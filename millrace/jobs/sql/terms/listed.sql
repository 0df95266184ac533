SELECT * FROM (SELECT *, unnest(string_split(topics, ',')) AS topic FROM subscriptions) WHERE topic <> ''
