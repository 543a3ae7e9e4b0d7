WITH RECURSIVE links AS (
    SELECT 'email ' || trim(email, ' ') AS link, customer_id FROM stg_customers WHERE trim(email, ' ') <> ''
    UNION
    SELECT 'session ' || session_id, customer_id
    FROM web_events SEMI JOIN shop_customers USING (customer_id)
    WHERE session_id <> ''
),
labels(customer_id, group_id) USING KEY (customer_id) AS (
    SELECT customer_id, customer_id FROM shop_customers
    UNION ALL
    SELECT b.customer_id, min(changed.group_id)
    FROM labels changed
    JOIN links a ON a.customer_id = changed.customer_id
    JOIN links b ON b.link = a.link
    JOIN recurring.labels known ON known.customer_id = b.customer_id AND known.group_id > changed.group_id
    GROUP BY b.customer_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
