SELECT event_id, count(*) AS n_records FROM web_events WHERE event_id IS NOT NULL GROUP BY ALL HAVING n_records > 1
