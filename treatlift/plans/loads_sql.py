"""Reference SQL (DuckDB dialect) for the load jobs and validation reports,
used by the tests to check the DataFrame plans."""

from treatlift.plans.reports_sql import with_ce

_NORMALISED = """exposure_id, user_id, NULLIF(UPPER(TRIM(campaign_id)), '') AS campaign_id, event_time, ingested_at,
    NULLIF(LOWER(TRIM(segment)), '') AS segment, NULLIF(UPPER(TRIM(country)), '') AS country,
    NULLIF(LOWER(TRIM(device)), '') AS device, NULLIF(LOWER(TRIM(channel)), '') AS channel,
    prior_visits_30d, prior_spend_180d, treatment_exposed, conversion, impressions, clicks,
    spend_usd, revenue_usd, landing_url"""

EXPOSURES_CLEAN_LOAD_SQL = with_ce("SELECT * FROM ce")

EXPOSURES_QUARANTINE_SQL = """
SELECT exposure_id, ingested_at, CASE
    WHEN treatment_exposed IS NULL OR treatment_exposed NOT IN (0, 1) THEN 'bad_treatment'
    WHEN conversion IS NULL OR conversion NOT IN (0, 1) THEN 'bad_outcome'
    ELSE 'bad_covariate' END AS reason
FROM (
  SELECT * FROM exposures
  QUALIFY row_number() OVER (PARTITION BY exposure_id ORDER BY ingested_at DESC) = 1)
WHERE NOT (coalesce(treatment_exposed IN (0, 1), false) AND coalesce(conversion IN (0, 1), false)
  AND (prior_visits_30d IS NULL OR prior_visits_30d >= 0) AND (prior_spend_180d IS NULL OR prior_spend_180d >= 0))"""

EXPOSURE_CAMPAIGN_CHECK_SQL = """
SELECT exposure_id, campaign_id, event_time, issue FROM (
  SELECT l.exposure_id, l.campaign_id, l.event_time, CASE
      WHEN c.campaign_id IS NULL THEN 'unknown_campaign'
      WHEN l.event_time < c.start_at THEN 'before_start'
      WHEN c.end_at IS NOT NULL AND l.event_time > c.end_at THEN 'after_end' END AS issue
  FROM (
    SELECT exposure_id, NULLIF(UPPER(TRIM(campaign_id)), '') AS campaign_id, event_time FROM exposures
    QUALIFY row_number() OVER (PARTITION BY exposure_id ORDER BY ingested_at DESC) = 1) l
  LEFT JOIN campaigns c ON l.campaign_id = c.campaign_id)
WHERE issue IS NOT NULL"""

EXPOSURES_WITH_PROFILE_SQL = with_ce("""
SELECT ce.exposure_id, ce.user_id, ce.segment, NULLIF(LOWER(TRIM(u.segment)), '') AS user_segment,
  NULLIF(UPPER(TRIM(u.home_country)), '') AS home_country, u.email_opt_out, u.is_test
FROM ce LEFT JOIN users u ON ce.user_id = u.user_id""")

LATE_ARRIVALS_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, NULLIF(UPPER(TRIM(campaign_id)), '') AS campaign_id,
  count(*) AS n_exposures,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_time) > 24 * 3600000000) AS n_late,
  max((epoch_us(ingested_at) - epoch_us(event_time)) / 3600000000.0) AS max_delay_hours
FROM (
  SELECT * FROM exposures
  QUALIFY row_number() OVER (PARTITION BY exposure_id ORDER BY ingested_at ASC) = 1)
GROUP BY ALL ORDER BY event_date, campaign_id"""

# Applies the feed by replaying it: each field takes the last non-null value
# set after the user's last delete.
USERS_PROFILE_MERGE_SQL = """
WITH ch AS (
  SELECT DISTINCT update_id, user_id, LOWER(TRIM(op)) AS op, NULLIF(LOWER(TRIM(segment)), '') AS segment,
    NULLIF(UPPER(TRIM(home_country)), '') AS home_country, email_opt_out, updated_at FROM profile_updates
),
last_del AS (
  SELECT user_id, max(struct_pack(t := updated_at, i := update_id)) AS d FROM ch WHERE op = 'delete' GROUP BY user_id
),
ups AS (
  SELECT ch.* FROM ch LEFT JOIN last_del USING (user_id)
  WHERE op = 'upsert' AND (d IS NULL OR struct_pack(t := updated_at, i := update_id) > d)
),
agg AS (
  SELECT user_id,
    arg_min(updated_at, struct_pack(t := updated_at, i := update_id)) AS first_t,
    arg_max(updated_at, struct_pack(t := updated_at, i := update_id)) AS last_t,
    arg_max(segment, struct_pack(t := updated_at, i := update_id)) FILTER (WHERE segment IS NOT NULL) AS seg,
    arg_max(home_country, struct_pack(t := updated_at, i := update_id)) FILTER (WHERE home_country IS NOT NULL) AS hc,
    arg_max(email_opt_out, struct_pack(t := updated_at, i := update_id)) FILTER (WHERE email_opt_out IS NOT NULL) AS eo
  FROM ups GROUP BY user_id
),
base AS (
  SELECT user_id, created_at, NULLIF(LOWER(TRIM(segment)), '') AS segment,
    NULLIF(UPPER(TRIM(home_country)), '') AS home_country, email_opt_out, is_test, updated_at FROM users
),
j AS (
  SELECT coalesce(b.user_id, s.user_id) AS user_id, b.created_at AS b_created, b.segment AS b_seg,
    b.home_country AS b_hc, b.email_opt_out AS b_eo, b.is_test AS b_test, b.updated_at AS b_upd,
    s.d, a.first_t, a.last_t, a.seg, a.hc, a.eo,
    (s.d IS NULL AND b.user_id IS NOT NULL) AS from_base
  FROM base b
  FULL JOIN (SELECT user_id, d FROM last_del UNION SELECT user_id, NULL FROM agg
             WHERE user_id NOT IN (SELECT user_id FROM last_del)) s ON b.user_id = s.user_id
  LEFT JOIN agg a ON a.user_id = coalesce(b.user_id, s.user_id)
)
SELECT user_id,
  CASE WHEN from_base THEN b_created ELSE first_t END AS created_at,
  CASE WHEN from_base THEN coalesce(seg, b_seg) ELSE seg END AS segment,
  CASE WHEN from_base THEN coalesce(hc, b_hc) ELSE hc END AS home_country,
  CASE WHEN from_base THEN coalesce(eo, b_eo) ELSE eo END AS email_opt_out,
  CASE WHEN from_base THEN b_test ELSE false END AS is_test,
  coalesce(last_t, b_upd) AS updated_at
FROM j WHERE from_base OR last_t IS NOT NULL"""
