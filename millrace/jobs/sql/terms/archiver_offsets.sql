SELECT * EXCLUDE (client_id) FROM stored WHERE client_id = 'archiver'
