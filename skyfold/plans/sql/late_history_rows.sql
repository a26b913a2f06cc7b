SELECT record_id, obs_id, city, observed_at, inserted_at,
       (epoch_us(inserted_at) - epoch_us(observed_at)) / 3.6e9 AS delay_hours
FROM obs_history
WHERE observed_at IS NOT NULL AND (epoch_us(inserted_at) - epoch_us(observed_at)) / 3.6e9 > 24
