"""Reference SQL (DuckDB dialect) for campaign results, wear and contact lists,
used by the tests to check the DataFrame plans."""

from treatlift.plans.loads_sql import USERS_PROFILE_MERGE_SQL
from treatlift.plans.reports_sql import with_ce

CAMPAIGN_RESULTS_REPORT_SQL = with_ce("""
SELECT campaign_id, campaign_name, n_treated, n_control, effect,
  effect - 1.959964 * se AS ci_low, effect + 1.959964 * se AS ci_high, effect * n_treated AS extra_conversions, spend,
  CASE WHEN effect * n_treated > 0 THEN spend / (effect * n_treated) END AS cost_per_extra,
  effect * n_treated * (SELECT avg(revenue_usd) FROM ce WHERE conversion = 1) - spend AS profit,
  spend / NULLIF(budget_usd, 0) AS budget_share
FROM (
  SELECT campaign_id, campaign_name, budget_usd, coalesce(n1, 0) AS n_treated, coalesce(n0, 0) AS n_control,
    coalesce(cost, 0) AS spend, p1 - p0 AS effect, sqrt(p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0) AS se
  FROM campaigns FULL JOIN arms USING (campaign_id))
ORDER BY campaign_id""", """
arms AS (
  SELECT campaign_id, count(*) FILTER (WHERE treatment_exposed = 1) AS n1, count(*) FILTER (WHERE treatment_exposed = 0) AS n0,
    avg(conversion) FILTER (WHERE treatment_exposed = 1) AS p1, avg(conversion) FILTER (WHERE treatment_exposed = 0) AS p0,
    sum(spend_usd) AS cost
  FROM ce WHERE campaign_id IS NOT NULL GROUP BY campaign_id
)""")

CAMPAIGN_CONTACT_LIST_SQL = with_ce(f"""
SELECT campaign_id, k, prospect_id, user_id, expected_profit FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY expected_profit DESC, prospect_id) AS k
  FROM (
    SELECT p.*, row_number() OVER (PARTITION BY campaign_id, user_id ORDER BY expected_profit DESC, prospect_id) AS place
    FROM valued p JOIN ({USERS_PROFILE_MERGE_SQL}) u USING (user_id)
    WHERE u_score >= -0.02 AND expected_profit > 0 AND email_opt_out IS DISTINCT FROM true AND u.is_test IS DISTINCT FROM true)
  WHERE place = 1)
WHERE k * unit_cost_usd <= budget_usd""", """
cells AS (
  SELECT channel, device, avg(conversion) FILTER (WHERE treatment_exposed = 1)
    - avg(conversion) FILTER (WHERE treatment_exposed = 0) AS u_score
  FROM ce WHERE channel IS NOT NULL AND device IS NOT NULL GROUP BY channel, device
),
valued AS (
  SELECT prospect_id, user_id, campaign_id, u_score, unit_cost_usd, budget_usd,
    u_score * (SELECT avg(revenue_usd) FROM ce WHERE conversion = 1) - unit_cost_usd AS expected_profit
  FROM (SELECT *, LOWER(TRIM(channel)) AS ch, LOWER(TRIM(device)) AS dev FROM prospects) p
  JOIN cells ON cells.channel = p.ch AND cells.device = p.dev JOIN campaigns USING (campaign_id)
)""")

EFFECT_BY_EARLIER_CONTACTS_SQL = with_ce("""
SELECT earlier_contacts, n1 AS n_treated, n0 AS n_control, p1 AS rate_treated, p0 AS rate_control, p1 - p0 AS effect,
  p1 - p0 - 1.959964 * sqrt(p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0) AS ci_low,
  p1 - p0 + 1.959964 * sqrt(p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0) AS ci_high
FROM (
  SELECT g.n AS earlier_contacts, count(*) FILTER (WHERE treatment_exposed = 1) AS n1,
    count(*) FILTER (WHERE treatment_exposed = 0) AS n0, avg(conversion) FILTER (WHERE treatment_exposed = 1) AS p1,
    avg(conversion) FILTER (WHERE treatment_exposed = 0) AS p0
  FROM (VALUES (0), (1), (2), (3), (4), (5)) g(n) LEFT JOIN counted ON least(counted.earlier, 5) = g.n GROUP BY g.n)
ORDER BY earlier_contacts""", """
known AS (SELECT * FROM ce WHERE user_id IS NOT NULL AND user_id <> 4200000017),
counted AS (
  SELECT a.exposure_id, any_value(a.treatment_exposed) AS treatment_exposed, any_value(a.conversion) AS conversion, count(b.exposure_id) AS earlier
  FROM known a LEFT JOIN known b ON a.user_id = b.user_id AND b.treatment_exposed = 1
    AND b.event_time < a.event_time AND b.event_time >= a.event_time - INTERVAL 720 HOUR
  GROUP BY a.exposure_id
)""")
