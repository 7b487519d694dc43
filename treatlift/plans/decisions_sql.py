"""Reference SQL (DuckDB dialect) for the cell-score decisions and curves,
used by the tests to check the DataFrame plans."""

from treatlift.plans.reports_sql import with_ce

# Cell scores and expected profit per current exposure.
SCORED_CTE = """
ucell AS (
  SELECT channel, device,
    avg(conversion) FILTER (WHERE treatment_exposed = 1) - avg(conversion) FILTER (WHERE treatment_exposed = 0) AS u
  FROM ce WHERE channel IS NOT NULL AND device IS NOT NULL GROUP BY ALL
),
scell AS (
  SELECT segment, device,
    avg(conversion) FILTER (WHERE treatment_exposed = 1) - avg(conversion) FILTER (WHERE treatment_exposed = 0) AS s
  FROM ce WHERE segment IS NOT NULL AND device IS NOT NULL GROUP BY ALL
),
rev AS (SELECT avg(revenue_usd) FILTER (WHERE conversion = 1) AS r FROM ce),
scored AS (
  SELECT ce.*, ucell.u AS u_score, scell.s AS s_score, ucell.u * rev.r AS expected_revenue,
    ucell.u * rev.r - ce.spend_usd AS expected_profit
  FROM ce
  LEFT JOIN ucell ON ce.channel = ucell.channel AND ce.device = ucell.device
  LEFT JOIN scell ON ce.segment = scell.segment AND ce.device = scell.device
  CROSS JOIN rev
)"""

LABELS_CTE = """
q AS (SELECT quantile_cont(u_score, 0.75) AS q75 FROM scored WHERE u_score IS NOT NULL),
labelled AS (
  SELECT scored.*, CASE WHEN u_score < -0.02 THEN 'exclude'
    WHEN expected_profit > 0 AND u_score > q75 THEN 'target' ELSE 'do_not_target' END AS decision
  FROM scored, q
)"""


def with_scored(body: str, *ctes: str) -> str:
    return with_ce(body, SCORED_CTE, *ctes)


UPLIFT_CELLS_SQL = with_ce("""
SELECT channel, device, count(*) FILTER (WHERE treatment_exposed = 0) AS n_control,
  count(*) FILTER (WHERE treatment_exposed = 1) AS n_treated,
  avg(conversion) FILTER (WHERE treatment_exposed = 0) AS rate_control,
  avg(conversion) FILTER (WHERE treatment_exposed = 1) AS rate_treated,
  avg(conversion) FILTER (WHERE treatment_exposed = 1) - avg(conversion) FILTER (WHERE treatment_exposed = 0) AS uplift
FROM ce WHERE channel IS NOT NULL AND device IS NOT NULL GROUP BY ALL ORDER BY channel, device""")

CELL_UPLIFT_SCORES_SQL = with_scored("SELECT exposure_id, u_score, s_score FROM scored")

SCALAR_RATES_SQL = with_ce("""
SELECT count(*) AS n_rows, avg(conversion) FILTER (WHERE treatment_exposed = 0) AS control_rate,
  avg(revenue_usd) FILTER (WHERE conversion = 1) AS revenue_per_conversion FROM ce""")

EXPECTED_PROFIT_SQL = with_scored("SELECT exposure_id, u_score, expected_revenue, expected_profit FROM scored")

UPLIFT_BY_DIM_SQL = with_scored(
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{d}' AS dim, {d} AS dim_value, avg(u_score) AS avg_uplift FROM scored WHERE {d} IS NOT NULL GROUP BY ALL"
        for d in ("segment", "channel", "device", "country"))
    + "\n) ORDER BY dim, avg_uplift NULLS LAST, dim_value")


def _decision_sql(dim: str, extra: str = "") -> str:
    return with_scored(f"""
SELECT {dim}, avg(u_score) AS avg_uplift, avg(expected_profit) AS avg_profit, avg(spend_usd) AS avg_cost,{extra}
  count(user_id) AS n_users
FROM scored WHERE {dim} IS NOT NULL GROUP BY {dim} ORDER BY avg_profit DESC NULLS LAST, {dim}""")


DECISION_BY_SEGMENT_SQL = _decision_sql("segment")
DECISION_BY_DEVICE_SQL = _decision_sql("device")
DECISION_BY_COUNTRY_SQL = _decision_sql("country")
DECISION_BY_CHANNEL_SQL = _decision_sql("channel", " avg(impressions) AS avg_impressions, avg(clicks) AS avg_clicks,")

EXCLUSIONS_BY_SEGMENT_CHANNEL_SQL = with_scored("""
SELECT segment, channel, count(*) AS n_rows FROM scored
WHERE expected_profit < 0 AND segment IS NOT NULL AND channel IS NOT NULL
GROUP BY ALL ORDER BY n_rows DESC, segment, channel""")

TARGET_CANDIDATES_SQL = with_scored("""
SELECT exposure_id, CAST(row_number() OVER (ORDER BY expected_profit DESC, exposure_id) AS INTEGER) AS k,
  u_score, expected_profit
FROM scored, q WHERE expected_profit > 0 AND u_score > q75
ORDER BY expected_profit DESC, exposure_id LIMIT 100""", LABELS_CTE)

DECISION_LABELS_SQL = with_scored("SELECT exposure_id, u_score, expected_profit, decision FROM labelled", LABELS_CTE)

DECISION_LABEL_COUNTS_SQL = with_scored("""
SELECT decision, count(*) AS n_rows, avg(expected_profit) AS avg_profit FROM labelled
GROUP BY decision ORDER BY decision""", LABELS_CTE)

PRIORITY_DIMS_SQL = with_scored("""
SELECT dim, dim_value, avg_profit, CASE WHEN avg_profit > 0 THEN 'prioritise' ELSE 'avoid' END AS action,
  CAST(row_number() OVER (PARTITION BY dim ORDER BY avg_profit DESC NULLS LAST, dim_value) AS INTEGER) AS rank
FROM (
  SELECT 'segment' AS dim, segment AS dim_value, avg(expected_profit) AS avg_profit FROM scored WHERE segment IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'channel', channel, avg(expected_profit) FROM scored WHERE channel IS NOT NULL GROUP BY ALL
) ORDER BY dim, rank""")

RANKED_CTE = """
ranked AS (
  SELECT exposure_id, treatment_exposed AS t, conversion AS y,
    row_number() OVER (ORDER BY u_score DESC, exposure_id) AS k, count(*) OVER () AS n
  FROM scored WHERE u_score IS NOT NULL
),
cum AS (
  SELECT exposure_id, k, n,
    sum(t) OVER w AS cum_treated, sum(1 - t) OVER w AS cum_control,
    sum(t * y) OVER w AS cum_conv_treated, sum((1 - t) * y) OVER w AS cum_conv_control
  FROM ranked WINDOW w AS (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

UPLIFT_CURVE_SQL = with_scored("""
SELECT exposure_id, k, k / n AS percentile, CAST(cum_treated AS BIGINT) AS cum_treated,
  CAST(cum_control AS BIGINT) AS cum_control, CAST(cum_conv_treated AS BIGINT) AS cum_conv_treated,
  CAST(cum_conv_control AS BIGINT) AS cum_conv_control,
  CASE WHEN cum_treated > 0 THEN cum_conv_treated / cum_treated END AS rate_treated,
  CASE WHEN cum_control > 0 THEN cum_conv_control / cum_control END AS rate_control,
  CASE WHEN cum_treated > 0 THEN cum_conv_treated / cum_treated END
    - CASE WHEN cum_control > 0 THEN cum_conv_control / cum_control END AS uplift
FROM cum ORDER BY k""", RANKED_CTE)

QINI_CURVE_SQL = with_scored("""
SELECT exposure_id, k, k / n AS percentile, CAST(cum_treated AS BIGINT) AS cum_treated,
  CAST(cum_conv_treated AS BIGINT) AS cum_conv_treated, cum_treated * p0 AS expected_conv_if_control,
  cum_conv_treated - cum_treated * p0 AS qini
FROM cum, (SELECT avg(y) FILTER (WHERE t = 0) AS p0 FROM ranked) p ORDER BY k""", RANKED_CTE)

TOP_FRACTION_UPLIFT_SQL = with_scored("""
SELECT exposure_id, k, u_score FROM (
  SELECT exposure_id, u_score, row_number() OVER (ORDER BY u_score DESC, exposure_id) AS k, count(*) OVER () AS n
  FROM scored WHERE u_score IS NOT NULL) WHERE k <= floor(0.1 * n) ORDER BY k""")

CONSENSUS_CTE = """
top_s AS (
  SELECT exposure_id FROM (
    SELECT exposure_id, row_number() OVER (ORDER BY s_score DESC, exposure_id) AS k, count(*) OVER () AS n
    FROM scored WHERE s_score IS NOT NULL) WHERE k <= floor(0.1 * n)
),
top_u AS (
  SELECT exposure_id FROM (
    SELECT exposure_id, row_number() OVER (ORDER BY u_score DESC, exposure_id) AS k, count(*) OVER () AS n
    FROM scored WHERE u_score IS NOT NULL) WHERE k <= floor(0.1 * n)
),
consensus AS (
  SELECT scored.* FROM scored JOIN top_s USING (exposure_id) JOIN top_u USING (exposure_id)
)"""


def _shares_sql(rows: str) -> str:
    return (
        "SELECT dim, dim_value, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY dim) AS share FROM (\n"
        + "\nUNION ALL\n".join(
            f"SELECT '{d}' AS dim, {d} AS dim_value, count(*) AS n_rows FROM {rows} WHERE {d} IS NOT NULL GROUP BY ALL"
            for d in ("segment", "channel", "device", "country"))
        + "\n) ORDER BY dim, share DESC, dim_value")


CONSENSUS_TOP_SQL = with_scored("SELECT exposure_id, s_score, u_score FROM consensus", CONSENSUS_CTE)

CONSENSUS_SHARES_SQL = with_scored(_shares_sql("consensus"), CONSENSUS_CTE)

HIGH_EFFECT_ROWS_SQL = with_scored(
    "SELECT exposure_id, s_score FROM scored WHERE s_score > 0.1 ORDER BY s_score DESC, exposure_id")

FUTURE_TARGETS_SQL = with_scored("""
SELECT exposure_id, CAST(row_number() OVER (ORDER BY s_score DESC, exposure_id) AS INTEGER) AS k, s_score, u_score
FROM scored WHERE treatment_exposed = 0 AND conversion = 0 AND s_score > 0.1 AND u_score > 0.1
ORDER BY s_score DESC, exposure_id LIMIT 20""")

HARMED_ROWS_SQL = with_scored("SELECT exposure_id, u_score FROM scored WHERE u_score < -0.02")

HARMED_SHARES_SQL = with_scored(
    _shares_sql("harmed"), "harmed AS (SELECT * FROM scored WHERE u_score < -0.02)")

EXAMPLE_PROFILES_SQL = with_scored("""
SELECT profile, exposure_id, prior_spend_180d, prior_visits_30d, segment, channel, device, country, s_score FROM (
  SELECT *, CASE WHEN treatment_exposed = 0 AND conversion = 0 THEN 'untreated_nonconverter'
    WHEN treatment_exposed = 1 AND conversion = 1 THEN 'treated_converter' END AS profile
  FROM scored WHERE s_score > 0.5)
WHERE profile IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY profile ORDER BY exposure_id) = 1
ORDER BY profile""")
