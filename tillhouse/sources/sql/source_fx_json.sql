WITH members AS (
    SELECT
        payload_id, coalesce(doc ->> 'base', 'USD') AS base_currency, doc ->> 'date' AS day,
        unnest(map_entries((doc -> 'rates')::MAP(VARCHAR, JSON))) AS member
    FROM (SELECT payload_id, try_cast(body AS JSON) AS doc FROM fx_payloads)
    WHERE json_type(doc -> 'rates') = 'OBJECT'
)
SELECT payload_id, day AS rate_date, base_currency, member.key AS currency, member.value::DOUBLE AS rate_to_usd
FROM (
    SELECT * FROM members WHERE day IS NOT NULL AND json_type(member.value) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT payload_id, base_currency, member.key, unnest(map_entries(member.value::MAP(VARCHAR, JSON)))
    FROM members
    WHERE json_type(member.value) = 'OBJECT'
)
