WITH RECURSIVE links AS (
    SELECT DISTINCT account_id, application_id FROM {{clean_accounts}}
    WHERE account_id IS NOT NULL AND application_id IS NOT NULL
), neighbours AS (
    SELECT DISTINCT a.application_id AS here, b.application_id AS there
    FROM links a JOIN links b USING (account_id) WHERE here <> there
), reachable(here, there) AS (
    FROM neighbours
    UNION
    SELECT r.here, n.there FROM reachable r JOIN neighbours n ON n.here = r.there
), members AS (
    SELECT here AS application_id, min(there) AS group_id FROM reachable GROUP BY here
), described AS (
    SELECT group_id, count(DISTINCT application_id) AS group_applications,
           count(DISTINCT account_id) AS group_accounts,
           list_has_all(list(scorecard_version), ['existing', 'pilot']) AS mixed_scorecards
    FROM members
    JOIN links USING (application_id)
    LEFT JOIN {{current_applications}} USING (application_id)
    GROUP BY group_id
)
FROM members JOIN described USING (group_id)
