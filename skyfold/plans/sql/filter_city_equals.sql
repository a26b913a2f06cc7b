SELECT * FROM obs_snapshot WHERE city = 'Santa Lucia'
