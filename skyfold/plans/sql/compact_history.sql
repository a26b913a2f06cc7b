SELECT h.* REPLACE ((SELECT arg_min(n.note, n.record_id) FROM obs_history n
                     WHERE n.obs_id = h.obs_id AND n.note IS NOT NULL) AS note)
FROM obs_history h
WHERE h.record_id = (SELECT min(o.record_id) FROM obs_history o WHERE o.obs_id = h.obs_id)
