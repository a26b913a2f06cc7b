SELECT city, humidity FROM obs_snapshot WHERE humidity > 75 AND NOT lower(CAST(humidity AS VARCHAR)) IN ('nan', '-nan')
