"""DuckDB SQL reference queries for the entitlement jobs."""

from deedflow.model import PERMISSIONS
from deedflow.plans.common_sql import EFFECTIVE_GROUPS_CTE, NOT_MANAGER, lacks

EFFECTIVE_GROUPS = f"""
WITH {EFFECTIVE_GROUPS_CTE}
SELECT user_id, group_name, u.partner_id IS NOT NULL AS direct
FROM held LEFT JOIN user_groups u USING (user_id, group_name)"""

EFFECTIVE_PERMISSIONS = f"""
WITH {EFFECTIVE_GROUPS_CTE},
c AS (SELECT DISTINCT user_id, unnest((SELECT list(model) FROM access_rights)) AS model FROM user_groups)
SELECT user_id, model, {", ".join(f"NOT {lacks(permission)} AS {permission}" for permission in PERMISSIONS)} FROM c"""

AUTHORIZE_COMMANDS = f"""
WITH {EFFECTIVE_GROUPS_CTE}, c AS (SELECT DISTINCT cmd_id, user_id, model, verb FROM commands)
SELECT *, CASE WHEN model = 'offer' AND verb IN ('accept', 'refuse') THEN if({NOT_MANAGER}, 'not_manager', NULL)
               WHEN verb IN ('create', 'copy') THEN if({lacks("perm_create")}, 'access_denied', NULL)
               WHEN verb = 'write' OR model = 'property' AND verb IN ('sell', 'cancel')
                   THEN if({lacks("perm_write")}, 'access_denied', NULL)
               WHEN verb = 'unlink' THEN if({lacks("perm_unlink")}, 'access_denied', NULL)
               ELSE 'unknown_action' END AS reason
FROM c"""

_READERS_CTES = f"""{EFFECTIVE_GROUPS_CTE},
readers AS (
    SELECT user_id, NOT {lacks("perm_read")} AS can_read,
           (SELECT list(coalesce(predicate, 'true')) FROM held h JOIN record_rules r USING (group_name)
            WHERE h.user_id = c.user_id AND r.model = 'property' AND r.perm_read) AS predicates
    FROM (SELECT DISTINCT user_id, 'property' AS model FROM user_groups) c)"""

_VISIBILITY_PREDICATE = "can_read AND (predicates IS NULL OR list_has_any(predicates, ['true', 'state = ''' || l.state || '''']))"

VISIBLE_ROWS = f"""
WITH {_READERS_CTES}
SELECT id, name, state, expected_price, selling_price FROM listings l
WHERE EXISTS (SELECT 1 FROM readers
              WHERE user_id = (SELECT min(user_id) FROM user_groups WHERE group_name = 'accountant') AND {_VISIBILITY_PREDICATE})"""

VISIBLE_ROW_COUNTS = f"""
WITH {_READERS_CTES}, states AS (SELECT state, count(*) AS n FROM listings GROUP BY state)
SELECT user_id, can_read, (SELECT coalesce(sum(n), 0)::BIGINT FROM states l WHERE {_VISIBILITY_PREDICATE}) AS visible_listings
FROM readers"""

ENFORCE_ROW_RULES = f"""
WITH {EFFECTIVE_GROUPS_CTE},
targets AS (
    SELECT 'property' AS model, id, state FROM listings
    UNION ALL SELECT 'offer', id, NULL FROM offers
    UNION ALL SELECT 'property_type', id, NULL FROM property_types),
c AS (
    SELECT DISTINCT cmd_id, user_id, c.model, verb, t.id IS NOT NULL AS found, t.state AS stored_state,
           CASE WHEN c.model <> 'property' THEN NULL WHEN verb = 'create' THEN coalesce(c.state, 'new')
                WHEN verb = 'copy' THEN 'new' ELSE t.state END AS tested_state
    FROM commands c LEFT JOIN targets t ON t.model = c.model AND t.id = CASE WHEN verb <> 'create' THEN
        CASE c.model WHEN 'property' THEN property_id WHEN 'offer' THEN offer_id ELSE property_type_id END END),
held_rules AS (
    SELECT cmd_id, group_name, perm_read, coalesce(predicate, 'true') AS condition,
           CASE WHEN verb IN ('create', 'copy') THEN perm_create WHEN verb = 'unlink' THEN perm_unlink
                ELSE perm_write END AS tested,
           condition IN ('true', 'state = ''' || tested_state || '''') IS TRUE AS admits,
           condition IN ('true', 'state = ''' || stored_state || '''') IS TRUE AS shows
    FROM c JOIN held USING (user_id) JOIN record_rules USING (group_name, model)),
ruled AS (
    SELECT cmd_id, bool_or(admits) FILTER (tested) AS passes, min(group_name) FILTER (tested AND admits) AS admitting,
           bool_or(shows) FILTER (perm_read) AS shown
    FROM held_rules GROUP BY cmd_id),
judged AS (
    SELECT cmd_id, admitting, if(found, NOT {lacks("perm_read")} AND shown IS NOT FALSE, NULL) AS readable,
           coalesce(denial, CASE WHEN NOT found AND verb <> 'create' THEN 'not_found'
                                 WHEN NOT passes THEN 'rule_denied' END) AS reason
    FROM c JOIN (SELECT cmd_id, reason AS denial FROM ({AUTHORIZE_COMMANDS})) USING (cmd_id)
    LEFT JOIN ruled USING (cmd_id))
SELECT cmd_id, reason, if(reason IS NULL, admitting, NULL) AS admitted_by, readable FROM judged"""
