WITH on_file AS (
    SELECT *, count(*) OVER (PARTITION BY lower(trim(recipient, ' '))) AS sharers FROM recipients
)
SELECT listener_id, recipient,
       CASE WHEN recipient IS NULL THEN 'no_address'
            WHEN regexp_matches(recipient, '^ *$|[\r\n]') THEN 'unusable_address'
            WHEN sharers > 1 THEN 'shared_address' END AS problem
FROM (SELECT DISTINCT listener_id FROM play_history) LEFT JOIN on_file USING (listener_id)
WHERE problem IS NOT NULL
