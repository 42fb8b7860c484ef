WITH RECURSIVE reached AS (
    SELECT s.user_id, s.user_id AS root_id, 0 AS depth, s.channel AS root_channel
    FROM signups s
    ANTI JOIN signups inviter ON inviter.user_id = s.referrer_id
    UNION ALL
    SELECT s.user_id, r.root_id, r.depth + 1, r.root_channel
    FROM signups s
    JOIN reached r ON r.user_id = s.referrer_id
)
SELECT user_id, root_id, depth, root_channel, root_id IS NULL AS in_loop
FROM signups
LEFT JOIN reached USING (user_id)
