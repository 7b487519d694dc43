"""Reference SQL (DuckDB dialect) for the batch reports, used by the tests to
check the DataFrame plans. Tables are views named after the inputs
(``exposures``, ``campaigns``, ``users``, ``profile_updates``, ``prospects``).
"""

# Current exposures: latest record per id, valid, text normalised.
CURRENT_EXPOSURES_CTE = """
latest AS (
  SELECT * FROM exposures
  QUALIFY row_number() OVER (PARTITION BY exposure_id ORDER BY ingested_at DESC) = 1
),
ce AS (
  SELECT exposure_id, user_id,
    NULLIF(UPPER(TRIM(campaign_id)), '') AS campaign_id,
    event_time, ingested_at,
    NULLIF(LOWER(TRIM(segment)), '') AS segment,
    NULLIF(UPPER(TRIM(country)), '') AS country,
    NULLIF(LOWER(TRIM(device)), '') AS device,
    NULLIF(LOWER(TRIM(channel)), '') AS channel,
    prior_visits_30d, prior_spend_180d, treatment_exposed, conversion,
    impressions, clicks, spend_usd, revenue_usd, landing_url
  FROM latest
  WHERE treatment_exposed IN (0, 1) AND conversion IN (0, 1)
    AND (prior_visits_30d IS NULL OR prior_visits_30d >= 0)
    AND (prior_spend_180d IS NULL OR prior_spend_180d >= 0)
)"""


def with_ce(body: str, *ctes: str) -> str:
    extra = "".join(f",\n{c}" for c in ctes)
    return f"WITH {CURRENT_EXPOSURES_CTE}{extra}\n{body}"


BALANCE_BY_ARM_SQL = with_ce("""
SELECT treatment_exposed, count(*) AS n_rows, avg(prior_visits_30d) AS mean_visits,
  avg(prior_spend_180d) AS mean_spend
FROM ce GROUP BY treatment_exposed ORDER BY treatment_exposed""")

MEDIATORS_BY_ARM_SQL = with_ce("""
SELECT treatment_exposed, avg(impressions) AS mean_impressions, avg(clicks) AS mean_clicks,
  avg(spend_usd) AS mean_spend_usd
FROM ce GROUP BY treatment_exposed ORDER BY treatment_exposed""")

CONFOUNDER_BY_OUTCOME_SQL = with_ce("""
SELECT conversion, count(*) AS n_rows, avg(prior_visits_30d) AS mean_visits,
  avg(prior_spend_180d) AS mean_spend
FROM ce GROUP BY conversion ORDER BY conversion""")

CONVERSION_BY_ARM_SQL = with_ce("""
SELECT treatment_exposed, count(*) AS n_rows, CAST(sum(conversion) AS BIGINT) AS conversions,
  avg(conversion) AS conversion_rate
FROM ce GROUP BY treatment_exposed ORDER BY treatment_exposed""")

NAIVE_ATE_SQL = with_ce("""
SELECT rt AS rate_treated, rc AS rate_control, rt - rc AS ate, round(rt - rc, 3) AS ate_rounded
FROM (SELECT avg(conversion) FILTER (WHERE treatment_exposed = 1) AS rt,
             avg(conversion) FILTER (WHERE treatment_exposed = 0) AS rc FROM ce)""")


def _long(dims, measures: str, where: str = "") -> str:
    parts = []
    for d in dims:
        parts.append(
            f"SELECT '{d}' AS dim, CAST({d} AS VARCHAR) AS dim_value, {measures} FROM ce "
            f"WHERE {d} IS NOT NULL {where} GROUP BY ALL"
        )
    return "\nUNION ALL\n".join(parts)


RATE_BY_DIM_ARM_SQL = with_ce(
    "SELECT * FROM (\n"
    + _long(("country", "segment", "channel", "device"),
            "treatment_exposed, count(*) AS n_rows, avg(conversion) AS conversion_rate")
    + "\n) ORDER BY dim, dim_value, treatment_exposed")

RATE_PIVOT_CAMPAIGN_SQL = with_ce("""
SELECT campaign_id,
  avg(conversion) FILTER (WHERE treatment_exposed = 0) AS rate_control,
  avg(conversion) FILTER (WHERE treatment_exposed = 1) AS rate_treated
FROM ce WHERE campaign_id IS NOT NULL GROUP BY campaign_id ORDER BY campaign_id""")

EFFECT_BY_COUNTRY_SQL = with_ce("""
SELECT country, rc AS rate_control, rt AS rate_treated, rt - rc AS effect FROM (
  SELECT country,
    avg(conversion) FILTER (WHERE treatment_exposed = 0) AS rc,
    avg(conversion) FILTER (WHERE treatment_exposed = 1) AS rt
  FROM ce WHERE country IS NOT NULL GROUP BY country)
ORDER BY effect DESC NULLS LAST, country""")

_ARMS = """count(*) FILTER (WHERE treatment_exposed = 0) AS n_control,
  count(*) FILTER (WHERE treatment_exposed = 1) AS n_treated,
  avg(conversion) FILTER (WHERE treatment_exposed = 0) AS rate_control,
  avg(conversion) FILTER (WHERE treatment_exposed = 1) AS rate_treated"""

EFFECT_BY_ALL_DIMS_SQL = with_ce(
    "SELECT dim, dim_value, n_control, n_treated, rate_control, rate_treated, "
    "rate_treated - rate_control AS effect FROM (\n"
    + _long(("campaign_id", "segment", "country", "device", "channel"), _ARMS)
    + "\n) ORDER BY dim, dim_value")

TREATMENT_RATE_BY_DIM_SQL = with_ce(
    "SELECT * FROM (\n"
    + _long(("segment", "country", "device", "channel"),
            "count(*) AS n_rows, avg(treatment_exposed) AS treatment_rate")
    + "\n) ORDER BY dim, dim_value")

VALUE_SHARES_SQL = with_ce(
    "SELECT dim, dim_value, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY dim) AS share FROM (\n"
    + _long(("segment", "channel", "device", "country"), "count(*) AS n_rows")
    + "\n) ORDER BY dim, share DESC, dim_value")

DISTINCT_USERS_BY_CAMPAIGN_SQL = with_ce("""
SELECT campaign_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM ce WHERE campaign_id IS NOT NULL GROUP BY campaign_id ORDER BY campaign_id""")

USER_EXPOSURE_COUNTS_SQL = with_ce("""
SELECT user_id, count(*) AS n_rows, count(*) FILTER (WHERE treatment_exposed = 1) AS n_treated,
  CAST(sum(conversion) AS BIGINT) AS conversions, min(event_time) AS first_event, max(event_time) AS last_event
FROM ce WHERE user_id IS NOT NULL GROUP BY user_id""")

QUANTILE_PRIOR_SPEND_SQL = with_ce(
    "\nUNION ALL\n".join(
        f"SELECT CAST({q} AS DOUBLE) AS q, quantile_cont(prior_spend_180d, {q}) AS value FROM ce "
        "WHERE prior_spend_180d IS NOT NULL"
        for q in (0.25, 0.5, 0.75, 0.9, 0.99))
    + "\nORDER BY q")

_DESCRIBED = ("prior_visits_30d", "prior_spend_180d", "impressions", "clicks", "spend_usd", "revenue_usd")

DESCRIBE_COVARIATES_SQL = with_ce(
    "SELECT column_name, n, mean, std, min, p25, p50, p75, max FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std, "
        f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
        f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max, {i} AS o FROM ce"
        for i, c in enumerate(_DESCRIBED))
    + "\n) ORDER BY o")

_CORRELATED = ("prior_visits_30d", "prior_spend_180d", "treatment_exposed", "conversion", "impressions", "clicks", "spend_usd")

CORR_COVARIATES_SQL = with_ce(
    "\nUNION ALL\n".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
        f"CASE WHEN var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
        f"THEN corr({a}, {b}) END AS corr FROM ce"
        for a in _CORRELATED for b in _CORRELATED))

SPEND_GROUP_CTE = """
edges AS (
  SELECT quantile_cont(prior_spend_180d, 1/3) AS e1, quantile_cont(prior_spend_180d, 2/3) AS e2
  FROM ce WHERE prior_spend_180d IS NOT NULL
),
binned AS (
  SELECT ce.*, CASE WHEN prior_spend_180d IS NULL THEN NULL WHEN prior_spend_180d <= e1 THEN 1
    WHEN prior_spend_180d <= e2 THEN 2 ELSE 3 END AS bin, e1, e2
  FROM ce, edges
),
grouped AS (
  SELECT *, CASE bin WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' WHEN 3 THEN 'High' END AS spend_group FROM binned
)"""

SPEND_GROUP_BINS_SQL = with_ce("""
SELECT CAST(bin AS INTEGER) AS bin, spend_group, min(prior_spend_180d) AS lo, max(prior_spend_180d) AS hi,
  CASE bin WHEN 1 THEN any_value(e1) WHEN 2 THEN any_value(e2) ELSE max(prior_spend_180d) END AS edge_hi,
  count(*) AS n_rows
FROM grouped WHERE bin IS NOT NULL GROUP BY bin, spend_group ORDER BY bin""", SPEND_GROUP_CTE)

EFFECT_BY_SPEND_GROUP_SQL = with_ce("""
SELECT spend_group, rc AS rate_control, rt AS rate_treated, rt - rc AS effect FROM (
  SELECT bin, spend_group, avg(conversion) FILTER (WHERE treatment_exposed = 0) AS rc,
    avg(conversion) FILTER (WHERE treatment_exposed = 1) AS rt
  FROM grouped WHERE bin IS NOT NULL GROUP BY bin, spend_group) ORDER BY bin""", SPEND_GROUP_CTE)

TREATMENT_RATE_BY_SPEND_GROUP_SQL = with_ce("""
SELECT spend_group, n_rows, treatment_rate FROM (
  SELECT bin, spend_group, count(*) AS n_rows, avg(treatment_exposed) AS treatment_rate
  FROM grouped WHERE bin IS NOT NULL GROUP BY bin, spend_group) ORDER BY bin""", SPEND_GROUP_CTE)

ROI_BY_DIM_SQL = with_ce("""
SELECT dim, dim_value, revenue, spend, CASE WHEN spend <> 0 THEN (revenue - spend) / spend END AS roi FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dim, {d} AS dim_value, sum(revenue_usd) AS revenue, sum(spend_usd) AS spend "
    f"FROM grouped WHERE {d} IS NOT NULL GROUP BY ALL"
    for d in ("segment", "channel", "device", "country", "spend_group"))
    + "\n) ORDER BY dim, dim_value", SPEND_GROUP_CTE)
