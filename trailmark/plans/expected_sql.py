"""Expected results of the batch jobs, stated as plain SQL over the raw tables.

These are written for DuckDB with the tables registered as views under their
own names, and they take a deliberately different route from the Spark jobs:
sessions come from ``lag`` and a running sum over each key's ordered events,
"earliest" from ``row_number``, and message validation from DuckDB's own JSON
functions.  Tests run both and compare.
"""

from __future__ import annotations


def _valid_events_cte(feed: str) -> str:
    """CTE text defining ``{feed}_all`` (one row per message, with reason) and ``{feed}s`` (valid)."""
    if feed == "click":
        id_f, required = "click_id", ("click_id", "user_id", "product_id", "datetime_occured")
        texts, number = ("product", "url", "user_agent", "ip_address"), "price"
        fields = ("click_id", "user_id", "product_id", "product", "price", "url", "user_agent",
                  "ip_address", "datetime_occured")
    else:
        id_f, required = "checkout_id", ("checkout_id", "user_id", "product_id", "datetime_occured")
        texts, number = ("payment_method", "shipping_address", "billing_address", "user_agent",
                         "ip_address"), "total_amount"
        fields = ("checkout_id", "user_id", "product_id", "payment_method", "total_amount",
                  "shipping_address", "billing_address", "user_agent", "ip_address", "datetime_occured")

    def jt(f: str) -> str:
        return f"coalesce(json_type(txt, '$.{f}'), 'NULL')"

    missing = " OR ".join(f"{jt(f)} = 'NULL'" for f in required)
    bad = " OR ".join(
        [f"{jt(f)} NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT')" for f in required]
        + [f"{jt(f)} NOT IN ('NULL', 'VARCHAR')" for f in texts]
        + [f"{jt(number)} NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')"])
    cols = ", ".join(
        f"CAST(json_extract(txt, '$.{f}') AS DOUBLE) AS {f}" if f == number
        else f"json_extract_string(txt, '$.{f}') AS {f}" for f in fields)
    return f"""
{feed}_msgs AS (
  SELECT message_id, any_value(publish_time) AS publish_time, any_value(value) AS value
  FROM {feed}_feed GROUP BY message_id
), {feed}_text AS (
  SELECT message_id, publish_time, value, try(decode(value)) AS txt FROM {feed}_msgs
), {feed}_all AS (
  SELECT *, CASE
      WHEN txt IS NULL THEN 'invalid_utf8'
      WHEN NOT json_valid(txt) THEN 'invalid_json'
      WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
      WHEN {missing} THEN 'missing_field'
      WHEN {bad} THEN 'bad_type'
    END AS reason
  FROM {feed}_text
), {feed}s AS (
  SELECT message_id, publish_time, {cols} FROM {feed}_all WHERE reason IS NULL
)"""


VALID_EVENTS = "WITH " + _valid_events_cte("click") + "," + _valid_events_cte("checkout")

EVENTS = VALID_EVENTS + """,
events AS (
  SELECT 'click' AS event_type, message_id, click_id AS event_id, user_id, product_id, publish_time,
         datetime_occured, CAST(NULL AS DOUBLE) AS amount, url, user_agent
  FROM clicks
  UNION ALL
  SELECT 'checkout', message_id, checkout_id, user_id, product_id, publish_time, datetime_occured,
         total_amount, NULL, user_agent
  FROM checkouts
), flagged AS (
  SELECT *, CASE WHEN publish_time < lag(publish_time) OVER w + INTERVAL 3600 SECOND THEN 0 ELSE 1 END AS is_new
  FROM events WINDOW w AS (PARTITION BY user_id, product_id ORDER BY publish_time, event_type, message_id)
), numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY user_id, product_id ORDER BY publish_time, event_type, message_id
                              ROWS UNBOUNDED PRECEDING) AS session_no
  FROM flagged
), members AS (
  SELECT *, min(publish_time) OVER s AS session_start,
         max(publish_time) OVER s + INTERVAL 3600 SECOND AS session_end
  FROM numbered WINDOW s AS (PARTITION BY user_id, product_id, session_no)
), firsts AS (
  SELECT * FROM members
  QUALIFY row_number() OVER (PARTITION BY user_id, product_id, session_no, event_type
                             ORDER BY datetime_occured, event_id, publish_time) = 1
), attributed AS (
  SELECT k.event_id AS checkout_id, c.event_id AS click_id, k.user_id, k.product_id,
         k.datetime_occured AS checkout_time, c.datetime_occured AS click_time,
         k.session_no, k.session_start, k.amount, c.url, c.user_agent, k.publish_time AS checkout_pt
  FROM firsts k JOIN firsts c USING (user_id, product_id, session_no)
  WHERE k.event_type = 'checkout' AND c.event_type = 'click'
), checkout_first_copy AS (
  SELECT * FROM members WHERE event_type = 'checkout'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY publish_time, message_id) = 1
), session_clicks AS (
  SELECT DISTINCT user_id, product_id, session_no, event_id AS click_id, datetime_occured AS click_t
  FROM members WHERE event_type = 'click'
), touches AS (
  SELECT k.event_id AS checkout_id, c.click_id, k.user_id, k.product_id, k.amount,
         k.datetime_occured AS checkout_t, c.click_t,
         count(*) OVER (PARTITION BY k.event_id) AS touches,
         row_number() OVER (PARTITION BY k.event_id ORDER BY c.click_t, c.click_id) AS touch_rank
  FROM checkout_first_copy k JOIN session_clicks c USING (user_id, product_id, session_no)
  WHERE c.click_t <= k.datetime_occured
)"""

PARSE_CLICK_EVENTS = VALID_EVENTS + "\nSELECT * FROM clicks"

PARSE_CHECKOUT_EVENTS = VALID_EVENTS + "\nSELECT * FROM checkouts"

MESSAGE_REJECTS = VALID_EVENTS + """
SELECT 'click' AS feed, message_id, publish_time, value, reason FROM click_all WHERE reason IS NOT NULL
UNION ALL
SELECT 'checkout', message_id, publish_time, value, reason FROM checkout_all WHERE reason IS NOT NULL"""

SESSIONIZE_EVENTS = EVENTS + """
SELECT event_type, message_id, event_id, user_id, product_id, publish_time, datetime_occured,
       session_start, session_end
FROM members"""

USER_PRODUCT_SESSIONS = EVENTS + """
SELECT user_id, product_id, session_start, any_value(session_end) AS session_end,
       count(*) FILTER (WHERE event_type = 'click') AS click_count,
       count(*) FILTER (WHERE event_type = 'checkout') AS checkout_count,
       coalesce(list_sort(list_distinct(list(event_id) FILTER (WHERE event_type = 'click'))), []) AS click_ids,
       coalesce(list_sort(list_distinct(list(event_id) FILTER (WHERE event_type = 'checkout'))), []) AS checkout_ids
FROM members GROUP BY user_id, product_id, session_start"""

SESSION_FIRST_EVENTS = EVENTS + """
SELECT s.user_id, s.product_id, s.session_start,
       c.event_id AS first_click_id, c.datetime_occured AS first_click_time,
       k.event_id AS first_checkout_id, k.datetime_occured AS first_checkout_time
FROM (SELECT DISTINCT user_id, product_id, session_no, session_start FROM members) s
LEFT JOIN firsts c ON c.user_id = s.user_id AND c.product_id = s.product_id AND c.session_no = s.session_no
                  AND c.event_type = 'click'
LEFT JOIN firsts k ON k.user_id = s.user_id AND k.product_id = s.product_id AND k.session_no = s.session_no
                  AND k.event_type = 'checkout'"""

CLICK_ONLY_SESSIONS = EVENTS + """
SELECT m.user_id, m.product_id, m.session_start, any_value(m.session_end) AS session_end,
       count(*) AS click_count,
       arg_min(m.event_id, (m.datetime_occured, m.event_id)) AS first_click_id,
       any_value(u.user_name) AS user_name
FROM members m LEFT JOIN user_profiles u ON u.user_id = m.user_id
GROUP BY m.user_id, m.product_id, m.session_start
HAVING count(*) FILTER (WHERE m.event_type = 'checkout') = 0"""

CHECKOUT_ONLY_SESSIONS = EVENTS + """
, per_id AS (
  SELECT user_id, product_id, session_start, event_id, any_value(amount) AS amount
  FROM members WHERE event_type = 'checkout' GROUP BY ALL
), amounts AS (
  SELECT user_id, product_id, session_start, sum(amount) AS amount FROM per_id GROUP BY ALL
)
SELECT m.user_id, m.product_id, m.session_start, count(*) AS checkout_count,
       arg_min(m.event_id, (m.datetime_occured, m.event_id)) AS first_checkout_id,
       min(m.datetime_occured) AS first_checkout_time, any_value(a.amount) AS amount
FROM members m JOIN amounts a USING (user_id, product_id, session_start)
GROUP BY m.user_id, m.product_id, m.session_start
HAVING count(*) FILTER (WHERE m.event_type = 'click') = 0"""

FIRST_CLICK_ATTRIBUTION = EVENTS + """
SELECT a.checkout_id, a.click_id, a.user_id, a.checkout_time, a.click_time, u.user_name
FROM attributed a LEFT JOIN user_profiles u ON u.user_id = a.user_id"""

APPEND_ATTRIBUTIONS = EVENTS + """
SELECT a.checkout_id, a.click_id, a.user_id, a.checkout_time, a.click_time, u.user_name,
       CAST(0 AS BIGINT) AS batch_id
FROM attributed a LEFT JOIN user_profiles u ON u.user_id = a.user_id"""

_PRECEDING = EVENTS + """
, first_k AS (SELECT * FROM firsts WHERE event_type = 'checkout'),
chosen AS (
  SELECT k.event_id AS checkout_id, c.click_id, k.user_id, k.datetime_occured AS checkout_time,
         c.click_t AS click_time
  FROM first_k k JOIN session_clicks c USING (user_id, product_id, session_no)
  WHERE c.click_t <= k.datetime_occured
  QUALIFY row_number() OVER (PARTITION BY k.user_id, k.product_id, k.session_no
                             ORDER BY {order}) = 1
)
SELECT ch.*, u.user_name FROM chosen ch LEFT JOIN user_profiles u ON u.user_id = ch.user_id"""

LAST_CLICK_ATTRIBUTION = _PRECEDING.replace("{order}", "c.click_t DESC, c.click_id DESC")

PRECEDING_CLICK_ATTRIBUTION = _PRECEDING.replace("{order}", "c.click_t, c.click_id")

ALL_CHECKOUTS_FIRST_CLICK = EVENTS + """
SELECT k.event_id AS checkout_id, c.event_id AS click_id, k.user_id,
       k.datetime_occured AS checkout_time, c.datetime_occured AS click_time, u.user_name
FROM checkout_first_copy k
JOIN firsts c ON c.user_id = k.user_id AND c.product_id = k.product_id AND c.session_no = k.session_no
             AND c.event_type = 'click'
LEFT JOIN user_profiles u ON u.user_id = k.user_id"""

LINEAR_ATTRIBUTION = EVENTS + """
SELECT checkout_id, click_id, user_id, product_id, CAST(touches AS INTEGER) AS touches,
       1.0 / touches AS weight, amount / touches AS credit
FROM touches"""

POSITION_BASED_ATTRIBUTION = EVENTS + """
, w AS (
  SELECT *, CASE WHEN touches = 1 THEN 1.0 WHEN touches = 2 THEN 0.5
                 WHEN touch_rank = 1 OR touch_rank = touches THEN 0.4
                 ELSE 0.2 / (touches - 2) END AS weight
  FROM touches
)
SELECT checkout_id, click_id, user_id, product_id, CAST(touches AS INTEGER) AS touches, weight,
       weight * amount AS credit
FROM w"""

TIME_DECAY_ATTRIBUTION = EVENTS + """
, raw AS (
  SELECT *, pow(2.0, -(epoch(strptime(checkout_t, '%Y-%m-%d %H:%M:%S.%g'))
                        - epoch(strptime(click_t, '%Y-%m-%d %H:%M:%S.%g'))) / 1800.0) AS r
  FROM touches
), w AS (SELECT *, r / sum(r) OVER (PARTITION BY checkout_id) AS weight FROM raw)
SELECT checkout_id, click_id, user_id, product_id, CAST(touches AS INTEGER) AS touches, weight,
       weight * amount AS credit
FROM w"""

LOOKBACK_INTERVAL_ATTRIBUTION = VALID_EVENTS + """
, k AS (
  SELECT * FROM checkouts
  QUALIFY row_number() OVER (PARTITION BY checkout_id ORDER BY publish_time, message_id) = 1
), cand AS (
  SELECT k.checkout_id, c.click_id, k.user_id, k.product_id, k.datetime_occured AS checkout_time,
         c.datetime_occured AS click_time,
         CAST(trunc((epoch_us(k.publish_time) - epoch_us(c.publish_time)) / 1000) AS BIGINT) AS lag_ms
  FROM k JOIN clicks c ON c.user_id = k.user_id AND c.product_id = k.product_id
   AND c.publish_time BETWEEN k.publish_time - INTERVAL 3600 SECOND AND k.publish_time
  QUALIFY row_number() OVER (PARTITION BY k.checkout_id ORDER BY c.datetime_occured, c.click_id, c.publish_time) = 1
)
SELECT * FROM cand"""

INGEST_CLICK_FEED = VALID_EVENTS + "\nSELECT *, CAST(publish_time AS DATE) AS event_date FROM clicks"

INGEST_CHECKOUT_FEED = VALID_EVENTS + "\nSELECT *, CAST(publish_time AS DATE) AS event_date FROM checkouts"

UPSERT_USER_DIMENSION = """
WITH ch AS (SELECT DISTINCT change_id, user_id, user_name, changed_at FROM user_changes),
latest AS (
  SELECT user_id, arg_max(user_name, (changed_at, change_id)) FILTER (WHERE user_name IS NOT NULL) AS name,
         max(changed_at) AS last_changed_at
  FROM ch GROUP BY user_id
)
SELECT coalesce(p.user_id, l.user_id) AS user_id, coalesce(l.name, p.user_name) AS user_name, l.last_changed_at
FROM user_profiles p FULL OUTER JOIN latest l ON p.user_id = l.user_id"""

UPSERT_PRODUCT_DIMENSION = """
WITH ch AS (SELECT DISTINCT * FROM product_changes),
latest AS (
  SELECT product_id,
         arg_max(name, (changed_at, change_id)) FILTER (WHERE name IS NOT NULL) AS name,
         arg_max(description, (changed_at, change_id)) FILTER (WHERE description IS NOT NULL) AS description,
         arg_max(price, (changed_at, change_id)) FILTER (WHERE price IS NOT NULL) AS price,
         max(changed_at) AS last_changed_at
  FROM ch GROUP BY product_id
)
SELECT coalesce(p.product_id, l.product_id) AS product_id, coalesce(l.name, p.name) AS name,
       coalesce(l.description, p.description) AS description, coalesce(l.price, p.price) AS price,
       l.last_changed_at
FROM product_catalog p FULL OUTER JOIN latest l ON p.product_id = l.product_id"""

USER_NAME_HISTORY = """
WITH v AS (
  SELECT user_id, CAST(NULL AS TIMESTAMPTZ) AS valid_from, CAST(NULL AS BIGINT) AS ord, user_name
  FROM user_profiles
  UNION ALL
  SELECT DISTINCT user_id, changed_at, change_id, user_name FROM user_changes WHERE user_name IS NOT NULL
), f AS (
  SELECT *, lag(user_name) OVER w AS prev, row_number() OVER w AS rn
  FROM v WINDOW w AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST, ord NULLS FIRST)
), k AS (SELECT * FROM f WHERE rn = 1 OR prev IS DISTINCT FROM user_name)
SELECT user_id, valid_from, user_name, lead(valid_from) OVER w AS valid_to,
       (lead(1) OVER w) IS NULL AS is_current
FROM k WINDOW w AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST, ord NULLS FIRST)"""

ATTRIBUTION_USER_NAME_AS_OF = EVENTS + """
, named AS (
  SELECT a.*, (SELECT arg_max(c.user_name, (c.changed_at, c.change_id)) FROM user_changes c
               WHERE c.user_id = a.user_id AND c.user_name IS NOT NULL AND c.changed_at <= a.checkout_pt) AS asof
  FROM attributed a
)
SELECT n.checkout_id, n.click_id, n.user_id, n.checkout_time, n.click_time,
       coalesce(n.asof, u.user_name) AS user_name
FROM named n LEFT JOIN user_profiles u ON u.user_id = n.user_id"""

_SESSIONS = EVENTS + """
, sessions AS (
  SELECT user_id, product_id, session_no, min(session_start) AS session_start,
         count(*) FILTER (WHERE event_type = 'click') AS click_count,
         count(*) FILTER (WHERE event_type = 'checkout') AS checkout_count,
         min(publish_time) AS first_pt, max(publish_time) AS last_pt,
         arg_min(user_agent, (datetime_occured, event_id)) FILTER (WHERE event_type = 'click') AS first_ua
  FROM members GROUP BY user_id, product_id, session_no
)"""

_FIRST_CLICKS = VALID_EVENTS + """
, first_clicks AS (
  SELECT * FROM clicks QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY publish_time, message_id) = 1
), first_checkouts AS (
  SELECT * FROM checkouts
  QUALIFY row_number() OVER (PARTITION BY checkout_id ORDER BY publish_time, message_id) = 1
)"""

ATTRIBUTION_WITH_PRODUCT = EVENTS + """
SELECT a.checkout_id, a.click_id, a.user_id, a.checkout_time, a.click_time, u.user_name, a.product_id,
       p.name AS product_name, p.price AS list_price
FROM attributed a LEFT JOIN user_profiles u ON u.user_id = a.user_id
LEFT JOIN product_catalog p ON p.product_id = a.product_id"""

_LATENCY = """CAST(trunc((epoch_us(strptime(checkout_time, '%Y-%m-%d %H:%M:%S.%g'))
                    - epoch_us(strptime(click_time, '%Y-%m-%d %H:%M:%S.%g'))) / 1000) AS BIGINT)"""

CLICK_TO_CHECKOUT_LATENCY = EVENTS + f"""
SELECT checkout_id, click_id, user_id, product_id, {_LATENCY} AS latency_ms, {_LATENCY} < 0 AS click_after_checkout
FROM attributed"""

ATTRIBUTED_REVENUE_BY_PRODUCT = EVENTS + """
SELECT a.product_id, any_value(p.name) AS product_name, count(*) AS attributed_checkouts, sum(a.amount) AS revenue
FROM attributed a LEFT JOIN product_catalog p ON p.product_id = a.product_id GROUP BY a.product_id"""

REVENUE_BY_TRAFFIC_SOURCE = EVENTS + """
, s AS (
  SELECT CASE WHEN url IS NULL THEN 'unknown'
              WHEN regexp_matches(url, '^[^?#]*\\?(?:[^#]*?&)?utm_source=([^&#]*)')
              THEN regexp_extract(url, '^[^?#]*\\?(?:[^#]*?&)?utm_source=([^&#]*)', 1)
              ELSE 'direct' END AS source, amount
  FROM attributed
)
SELECT source, count(*) AS attributed_checkouts, sum(amount) AS revenue,
       count(*) / (SELECT count(*) FROM attributed) AS share
FROM s GROUP BY source"""

CONVERSION_RATE_BY_PRODUCT = _SESSIONS + """
SELECT s.product_id, any_value(p.name) AS product_name, count(*) AS click_sessions,
       count(*) FILTER (WHERE checkout_count > 0) AS converted,
       count(*) FILTER (WHERE checkout_count > 0) / count(*) AS rate
FROM sessions s LEFT JOIN product_catalog p ON p.product_id = s.product_id
WHERE click_count > 0 GROUP BY s.product_id"""

DAILY_CONVERSION_FUNNEL = _SESSIONS + """
SELECT CAST(session_start AS DATE) AS day, count(*) AS sessions,
       count(*) FILTER (WHERE click_count > 0) AS click_sessions,
       count(*) FILTER (WHERE checkout_count > 0) AS checkout_sessions,
       count(*) FILTER (WHERE click_count > 0 AND checkout_count > 0) AS converted,
       count(DISTINCT user_id) AS users, sum(click_count) AS clicks, sum(checkout_count) AS checkouts
FROM sessions GROUP BY 1"""

DEVICE_CONVERSION_BREAKDOWN = _SESSIONS + """
, d AS (
  SELECT CASE WHEN first_ua IS NULL THEN 'unknown' WHEN lower(first_ua) LIKE '%bot%' THEN 'bot'
              WHEN first_ua LIKE '%iPad%' OR first_ua LIKE '%Tab-%' THEN 'tablet'
              WHEN first_ua LIKE '%Mobile%' THEN 'mobile' ELSE 'desktop' END AS device, checkout_count
  FROM sessions WHERE click_count > 0
)
SELECT device, count(*) AS click_sessions, count(*) FILTER (WHERE checkout_count > 0) AS converted,
       count(*) FILTER (WHERE checkout_count > 0) / count(*) AS rate
FROM d GROUP BY device"""

SESSION_LENGTH_STATS = _SESSIONS + """
SELECT CAST(session_start AS DATE) AS day, count(*) AS sessions,
       avg(click_count + checkout_count) AS avg_events,
       avg((epoch_us(last_pt) - epoch_us(first_pt)) / 1e6) AS avg_duration_s,
       max((epoch_us(last_pt) - epoch_us(first_pt)) / 1e6) AS max_duration_s
FROM sessions GROUP BY 1"""

SESSIONS_PER_USER = _SESSIONS + """
SELECT user_id, count(*) AS sessions, count(*) FILTER (WHERE click_count > 0 AND checkout_count > 0) AS converted,
       count(DISTINCT product_id) AS products, min(first_pt) AS first_seen, max(last_pt) AS last_seen
FROM sessions GROUP BY user_id"""

HOURLY_ACTIVITY_PROFILE = EVENTS + """
SELECT CAST(isodow(publish_time) AS INTEGER) AS weekday, CAST(hour(publish_time) AS INTEGER) AS hour,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'checkout') AS checkouts, count(DISTINCT user_id) AS users
FROM events GROUP BY 1, 2"""

REPEAT_BUYERS = _FIRST_CLICKS + """
SELECT user_id, count(DISTINCT CAST(publish_time AS DATE)) AS days, count(*) AS checkouts,
       sum(total_amount) AS spent, min(CAST(publish_time AS DATE)) AS first_day,
       max(CAST(publish_time AS DATE)) AS last_day
FROM first_checkouts GROUP BY user_id HAVING count(DISTINCT CAST(publish_time AS DATE)) >= 2"""

RFM_USER_SCORES = _FIRST_CLICKS + """
SELECT user_id,
       CAST((SELECT max(CAST(publish_time AS DATE)) FROM first_checkouts) - max(CAST(publish_time AS DATE))
            AS INTEGER) AS recency_days,
       count(*) AS frequency, coalesce(sum(total_amount), 0.0) AS monetary
FROM first_checkouts GROUP BY user_id"""

WEEKLY_COHORT_RETENTION = VALID_EVENTS + """
, w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', publish_time) AS DATE) AS week FROM clicks),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, any_value(sz.cohort_size) AS cohort_size,
       count(*) AS active, count(*) / any_value(sz.cohort_size) AS retention
FROM w JOIN c USING (user_id) JOIN sz USING (cohort_week) GROUP BY 1, 2"""

TOP_PRODUCTS_DAILY = _FIRST_CLICKS + """
, counts AS (
  SELECT CAST(publish_time AS DATE) AS day, product_id, count(*) AS clicks FROM first_clicks GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY clicks DESC, product_id) AS INTEGER) AS rank
  FROM counts
)
SELECT r.day, r.rank, r.product_id, r.clicks, p.name AS product_name
FROM ranked r LEFT JOIN product_catalog p ON p.product_id = r.product_id WHERE r.rank <= 10"""

PRICE_DISCREPANCY_REPORT = _FIRST_CLICKS + """
SELECT c.product_id, p.price AS list_price, count(*) AS clicks,
       count(*) FILTER (WHERE abs(c.price - p.price) > 0.2 * p.price) AS off_clicks,
       min(c.price) AS min_price, max(c.price) AS max_price
FROM first_clicks c JOIN product_catalog p ON p.product_id = c.product_id
WHERE c.price IS NOT NULL AND p.price IS NOT NULL GROUP BY c.product_id, p.price"""

UNKNOWN_USER_EVENTS = EVENTS + """
SELECT user_id, count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'checkout') AS checkouts, min(publish_time) AS first_seen
FROM events WHERE user_id NOT IN (SELECT user_id FROM user_profiles) GROUP BY user_id"""

UNKNOWN_PRODUCT_EVENTS = EVENTS + """
SELECT product_id, count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'checkout') AS checkouts, count(DISTINCT user_id) AS users,
       min(publish_time) AS first_seen
FROM events WHERE product_id NOT IN (SELECT product_id FROM product_catalog) GROUP BY product_id"""

HIGH_VELOCITY_USERS = _FIRST_CLICKS + """
SELECT user_id, date_trunc('hour', publish_time) AS hour_start, count(*) AS clicks,
       count(DISTINCT product_id) AS products
FROM first_clicks GROUP BY 1, 2 HAVING count(*) >= 60"""

DUPLICATE_MESSAGE_REPORT = VALID_EVENTS + """
, raw AS (
  SELECT 'click' AS feed, message_id, publish_time FROM click_feed
  UNION ALL SELECT 'checkout', message_id, publish_time FROM checkout_feed
), valid AS (
  SELECT 'click' AS feed, message_id, publish_time, click_id AS event_id FROM clicks
  UNION ALL SELECT 'checkout', message_id, publish_time, checkout_id FROM checkouts
), retried AS (
  SELECT feed, CAST(publish_time AS DATE) AS day, count(*) AS retried FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, event_id ORDER BY publish_time, message_id) AS rn FROM valid
  ) WHERE rn > 1 GROUP BY 1, 2
), r AS (
  SELECT feed, CAST(publish_time AS DATE) AS day, count(*) AS rows, count(DISTINCT message_id) AS messages
  FROM raw GROUP BY 1, 2
)
SELECT r.feed, r.day, r.rows, r.messages, r.rows - r.messages AS redelivered, coalesce(t.retried, 0) AS retried
FROM r LEFT JOIN retried t USING (feed, day)"""

FEED_QUALITY_DAILY = VALID_EVENTS + """
, s AS (
  SELECT 'click' AS feed, message_id, publish_time, coalesce(reason, 'valid') AS status FROM click_all
  UNION ALL SELECT 'checkout', message_id, publish_time, coalesce(reason, 'valid') FROM checkout_all
), c AS (SELECT feed, CAST(publish_time AS DATE) AS day, status, count(*) AS messages FROM s GROUP BY 1, 2, 3)
SELECT *, messages / sum(messages) OVER (PARTITION BY feed, day) AS share FROM c"""

USER_PRODUCT_KEY_COLLISIONS = EVENTS + """
, k AS (SELECT user_id, product_id, user_id || product_id AS legacy_key, count(*) AS n FROM events GROUP BY 1, 2)
SELECT a.legacy_key, a.user_id AS user_a, a.product_id AS product_a, b.user_id AS user_b,
       b.product_id AS product_b, a.n + b.n AS events
FROM k a JOIN k b ON a.legacy_key = b.legacy_key AND a.user_id < b.user_id"""

PRODUCT_PAIR_AFFINITY = _FIRST_CLICKS + """
, b AS (SELECT DISTINCT user_id, CAST(publish_time AS DATE) AS day, product_id FROM first_checkouts)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets,
       count(DISTINCT x.user_id) AS users
FROM b x JOIN b y ON x.user_id = y.user_id AND x.day = y.day AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 2"""

PRODUCT_TRANSITION_COUNTS = _FIRST_CLICKS + """
, t AS (
  SELECT user_id, lag(product_id) OVER (PARTITION BY user_id ORDER BY datetime_occured, click_id) AS from_product,
         product_id AS to_product
  FROM first_clicks
)
SELECT from_product, to_product, count(*) AS transitions, count(DISTINCT user_id) AS users
FROM t WHERE from_product IS NOT NULL AND from_product <> to_product GROUP BY 1, 2"""

PAYLOAD_TIME_LATE_EVENTS = EVENTS + """
, p AS (
  SELECT *, epoch_us(strptime(datetime_occured, '%Y-%m-%d %H:%M:%S.%g')) AS pay FROM events
), m AS (
  SELECT *, max(pay) OVER (ORDER BY publish_time, message_id, CASE WHEN event_type = 'checkout' THEN 0 ELSE 1 END
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
  FROM p
)
SELECT event_type, message_id, event_id, publish_time, datetime_occured,
       CAST(trunc((mx - pay) / 1000) AS BIGINT) AS lateness_ms
FROM m WHERE pay < mx - 3600000000"""

FIRST_CLICK_ATTRIBUTION_STREAM = EVENTS + """
, w AS (SELECT least((SELECT max(publish_time) FROM clicks), (SELECT max(publish_time) FROM checkouts)) AS w)
SELECT a.checkout_id, a.click_id, a.user_id, a.checkout_time, a.click_time, u.user_name
FROM attributed a
JOIN (SELECT DISTINCT user_id, product_id, session_no, session_end FROM members) s USING (user_id, product_id, session_no)
LEFT JOIN user_profiles u ON u.user_id = a.user_id
WHERE s.session_end <= (SELECT w FROM w)"""

_CLICK_WINDOWS = VALID_EVENTS + """
, wm AS (SELECT max(publish_time) AS w FROM clicks)"""

STREAM_PRODUCT_CLICK_COUNTS = _CLICK_WINDOWS + """
, c AS (
  SELECT to_timestamp(floor(epoch(publish_time) / 300) * 300) AS window_start, product_id FROM clicks
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, product_id, count(*) AS clicks
FROM c GROUP BY 1, 2, 3
HAVING window_start + INTERVAL 5 MINUTE <= (SELECT w FROM wm) - INTERVAL 10 MINUTE"""

STREAM_TRENDING_PRODUCTS = _CLICK_WINDOWS + """
, c AS (
  SELECT to_timestamp(floor(epoch(publish_time) / 600) * 600 - k * 600) AS window_start, product_id
  FROM clicks, range(0, 6) t(k)
), n AS (
  SELECT window_start, product_id, count(*) AS clicks FROM c
  WHERE window_start + INTERVAL 1 HOUR <= (SELECT w FROM wm) - INTERVAL 10 MINUTE GROUP BY 1, 2
)
SELECT window_start, CAST(rank AS INTEGER) AS rank, product_id, clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY clicks DESC, product_id) AS rank FROM n
) WHERE rank <= 5"""

STREAM_CLICK_BURST_ALERTS = _CLICK_WINDOWS + """
, c AS (SELECT user_id, to_timestamp(floor(epoch(publish_time) / 60) * 60) AS window_start FROM clicks)
SELECT user_id, window_start, count(*) AS clicks FROM c
WHERE window_start + INTERVAL 1 MINUTE <= (SELECT w FROM wm) - INTERVAL 1 MINUTE
GROUP BY 1, 2 HAVING count(*) >= 20"""

STREAM_ENRICH_CLICKS = VALID_EVENTS + """
SELECT c.message_id, c.click_id, c.user_id, c.product_id, c.datetime_occured, u.user_name, p.name AS product_name
FROM clicks c LEFT JOIN user_profiles u ON u.user_id = c.user_id
LEFT JOIN product_catalog p ON p.product_id = c.product_id"""

STREAM_INTERVAL_JOIN_ATTRIBUTION = VALID_EVENTS + """
SELECT DISTINCT k.checkout_id, c.click_id, k.user_id, k.product_id
FROM checkouts k JOIN clicks c ON c.user_id = k.user_id AND c.product_id = k.product_id
 AND c.publish_time BETWEEN k.publish_time - INTERVAL 3600 SECOND AND k.publish_time"""

STREAM_USER_DIMENSION_UPSERTS = UPSERT_USER_DIMENSION

CLICK_SOURCE = "SELECT message_id, publish_time, value FROM click_feed"

CHECKOUT_SOURCE = "SELECT message_id, publish_time, value FROM checkout_feed"

USER_DIMENSION_SCAN = "SELECT user_id, user_name FROM user_profiles"

DECODE_MESSAGES = """
SELECT DISTINCT 'click' AS feed, message_id, publish_time, try(decode(value)) AS text FROM click_feed
UNION ALL
SELECT DISTINCT 'checkout', message_id, publish_time, try(decode(value)) FROM checkout_feed"""

PARSE_EVENTS = EVENTS + """
SELECT event_type, message_id, event_id, user_id, product_id, publish_time, datetime_occured FROM events"""

KEY_BY_USER_PRODUCT = EVENTS + """
SELECT user_id, product_id, count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'checkout') AS checkouts
FROM events GROUP BY user_id, product_id"""

FILTER_HAS_CHECKOUT = f"SELECT * FROM ({USER_PRODUCT_SESSIONS}) WHERE len(checkout_ids) > 0"

FILTER_HAS_CLICK = f"SELECT * FROM ({USER_PRODUCT_SESSIONS}) WHERE len(click_ids) > 0"

FIRST_CLICK = f"""SELECT user_id, product_id, session_start, first_click_id, first_click_time
FROM ({SESSION_FIRST_EVENTS}) WHERE first_click_id IS NOT NULL"""

FIRST_CHECKOUT = f"""SELECT user_id, product_id, session_start, first_checkout_id, first_checkout_time
FROM ({SESSION_FIRST_EVENTS}) WHERE first_checkout_id IS NOT NULL"""

SELECT_ATTRIBUTION = EVENTS + """
SELECT checkout_id, click_id, user_id, checkout_time, click_time FROM attributed"""


def _gap_row(gap: int) -> str:
    body = EVENTS.replace("INTERVAL 3600 SECOND", f"INTERVAL {gap} SECOND") + """
, s AS (SELECT DISTINCT user_id, product_id, session_no FROM members)
SELECT CAST(%d AS BIGINT) AS gap_seconds, (SELECT count(*) FROM s) AS sessions,
       count(*) AS attributed_sessions, sum(amount) AS attributed_revenue,
       count(*) FILTER (WHERE click_time > checkout_time) AS click_after_checkout
FROM attributed""" % gap
    return f"SELECT * FROM ({body})"


ATTRIBUTION_GAP_SENSITIVITY = "\nUNION ALL\n".join(_gap_row(g) for g in (900, 3600, 14400, 86400))

CHECKOUT_RETRY_LATENCY = VALID_EVENTS + """
, valid AS (
  SELECT 'click' AS feed, message_id, publish_time, click_id AS event_id FROM clicks
  UNION ALL SELECT 'checkout', message_id, publish_time, checkout_id FROM checkouts
), ranked AS (
  SELECT *, first_value(publish_time) OVER w AS first_pt, row_number() OVER w AS rn
  FROM valid WINDOW w AS (PARTITION BY feed, event_id ORDER BY publish_time, message_id)
), per_event AS (
  SELECT feed, event_id, CAST(first_pt AS DATE) AS day,
         count(*) FILTER (WHERE rn > 1) AS retries,
         max(epoch_us(publish_time) - epoch_us(first_pt)) FILTER (WHERE rn > 1) AS max_delay,
         count(*) FILTER (WHERE rn > 1 AND epoch_us(publish_time) - epoch_us(first_pt) <= 1000000) AS w1s,
         count(*) FILTER (WHERE rn > 1 AND epoch_us(publish_time) - epoch_us(first_pt) <= 60000000) AS w1m,
         count(*) FILTER (WHERE rn > 1 AND epoch_us(publish_time) - epoch_us(first_pt) <= 3600000000) AS w1h,
         count(*) FILTER (WHERE rn > 1 AND epoch_us(publish_time) - epoch_us(first_pt) <= 86400000000) AS w1d,
         count(*) FILTER (WHERE rn > 1 AND epoch_us(publish_time) - epoch_us(first_pt) <= 172800000000) AS w2d
  FROM ranked GROUP BY 1, 2, 3
)
SELECT feed, day, count(*) AS events, count(*) FILTER (WHERE retries > 0) AS retried_events,
       sum(retries) AS retries, sum(w1s) AS within_1s, sum(w1m) AS within_1m, sum(w1h) AS within_1h,
       sum(w1d) AS within_1d, sum(w2d) AS within_2d, max(max_delay) / 1000.0 AS max_retry_delay_ms
FROM per_event GROUP BY 1, 2"""

SESSION_STATE_SIZE_FORECAST = EVENTS + """
, sessions AS (
  SELECT DISTINCT user_id, product_id, session_no, session_start, session_end FROM members
), marks AS (
  SELECT d.delay_seconds, date_trunc('hour', s.session_start) AS hour_start, 1 AS opened, 0 AS closed
  FROM sessions s, (VALUES (0), (300), (3600), (86400)) d(delay_seconds)
  UNION ALL
  SELECT d.delay_seconds, date_trunc('hour', s.session_end + to_seconds(d.delay_seconds)), 0, 1
  FROM sessions s, (VALUES (0), (300), (3600), (86400)) d(delay_seconds)
), deltas AS (
  SELECT delay_seconds, hour_start, sum(opened) AS opened, sum(closed) AS closed FROM marks GROUP BY 1, 2
), totals AS (
  SELECT *, sum(opened - closed) OVER (PARTITION BY delay_seconds ORDER BY hour_start
                                       ROWS UNBOUNDED PRECEDING) AS open_at_end
  FROM deltas
)
SELECT delay_seconds, hour_start, opened, closed, open_at_end,
       max(open_at_end) OVER (PARTITION BY delay_seconds) AS peak_open
FROM totals"""

SESSION_EMISSION_DELAY = EVENTS + """
, times AS (
  SELECT publish_time AS t, max(max(publish_time) FILTER (WHERE event_type = 'click')) OVER w AS click_t,
         max(max(publish_time) FILTER (WHERE event_type = 'checkout')) OVER w AS checkout_t
  FROM events GROUP BY publish_time WINDOW w AS (ORDER BY publish_time)
), watermarks AS (
  SELECT least(click_t, checkout_t) AS reached, min(t) AS t FROM times
  WHERE click_t IS NOT NULL AND checkout_t IS NOT NULL GROUP BY 1
), ends AS (
  SELECT session_end, session_end - INTERVAL 3600 SECOND AS last_t, d AS delay_s, session_end + to_seconds(d) AS needed
  FROM (SELECT DISTINCT user_id, product_id, session_start, session_end FROM members), (SELECT unnest([0, 300, 3600, 86400]) AS d)
), waits AS (
  SELECT CAST(last_t AS DATE) AS day, CAST(delay_s AS BIGINT) AS delay_s, (epoch_us(w.t) - epoch_us(last_t)) // 1000 AS ms
  FROM ends ASOF LEFT JOIN watermarks w ON ends.needed <= w.reached
)
SELECT day, delay_s, count(*) AS sessions, count(*) - count(ms) AS still_open, quantile_disc(ms, 0.5) AS p50_ms,
       quantile_disc(ms, 0.95) AS p95_ms, max(ms) AS max_ms
FROM waits GROUP BY day, delay_s"""

ATTRIBUTION_DAILY_LOAD = EVENTS + """
SELECT a.checkout_id, a.click_id, a.user_id, a.checkout_time, a.click_time, u.user_name, CAST(s.session_end AS DATE) AS load_date
FROM attributed a JOIN (SELECT DISTINCT user_id, product_id, session_no, session_end FROM members) s USING (user_id, product_id, session_no)
LEFT JOIN user_profiles u ON u.user_id = a.user_id"""

# A silent feed holds sessions open for ten minutes at most.
FIRST_CLICK_ATTRIBUTION_SILENT_FEED = EVENTS + """
, latest AS (SELECT event_type, max(publish_time) AS t FROM events GROUP BY event_type)
SELECT a.checkout_id, a.click_id, a.user_id, a.checkout_time, a.click_time, u.user_name
FROM attributed a
JOIN (SELECT DISTINCT user_id, product_id, session_no, session_end FROM members) s USING (user_id, product_id, session_no)
LEFT JOIN user_profiles u ON u.user_id = a.user_id
WHERE s.session_end <= (SELECT greatest(min(t), max(t) - INTERVAL 600 SECOND) FROM latest)"""

CONVERSION_PATHS = VALID_EVENTS + """
, steps AS (
  SELECT * FROM (
    SELECT user_id, publish_time, 0 AS place, click_id AS id, CAST(NULL AS DOUBLE) AS amount,
           CASE WHEN url IS NULL THEN 'unknown'
                WHEN regexp_matches(url, '^[^?#]*\\?(?:[^#]*?&)?utm_source=([^&#]*)')
                THEN regexp_extract(url, '^[^?#]*\\?(?:[^#]*?&)?utm_source=([^&#]*)', 1)
                ELSE 'direct' END AS source
    FROM clicks QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY publish_time, message_id) = 1)
  UNION ALL
  SELECT * FROM (
    SELECT user_id, publish_time, 1, checkout_id, total_amount, NULL
    FROM checkouts QUALIFY row_number() OVER (PARTITION BY checkout_id ORDER BY publish_time, message_id) = 1)
), numbered AS (
  -- A checkout belongs to the clicks before it, so it counts from the next row on.
  SELECT *, coalesce(sum(place) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS journey,
         lag(source) OVER w AS before
  FROM steps WINDOW w AS (PARTITION BY user_id ORDER BY publish_time, place, id)
), per_journey AS (
  SELECT string_agg(source, ' > ' ORDER BY publish_time, id) FILTER (WHERE place = 0 AND before IS DISTINCT FROM source) AS path,
         max(place) = 1 AS converted, max(amount) AS amount,
         (epoch_us(max(publish_time) FILTER (WHERE place = 1)) - epoch_us(min(publish_time))) // 1000 AS ms
  FROM numbered GROUP BY user_id, journey HAVING min(place) = 0
)
SELECT path, count(*) AS journeys, count(*) FILTER (WHERE converted) AS converted,
       count(*) FILTER (WHERE converted) / count(*) AS rate, sum(amount) AS revenue,
       quantile_disc(ms, 0.5) AS p50_ms
FROM per_journey GROUP BY path"""

PRICE_CHANGE_EFFECT = _SESSIONS + """
, prices AS (
  SELECT product_id, TIMESTAMPTZ '0001-01-01 00:00:00+00' AS since, price FROM product_catalog WHERE price IS NOT NULL
  UNION ALL
  SELECT product_id, changed_at, arg_max(price, change_id) FROM product_changes WHERE price IS NOT NULL GROUP BY ALL
), starts AS (
  SELECT * FROM prices QUALIFY lag(price) OVER (PARTITION BY product_id ORDER BY since) IS DISTINCT FROM price
), periods AS (
  SELECT *, lead(since) OVER (PARTITION BY product_id ORDER BY since) AS until FROM starts
), counted AS (
  SELECT p.product_id, p.since, p.price, count(s.product_id) AS n, count(s.product_id) FILTER (WHERE s.checkout_count > 0) AS bought
  FROM periods p LEFT JOIN sessions s ON s.product_id = p.product_id AND s.click_count > 0
       AND s.session_start >= p.since AND (p.until IS NULL OR s.session_start < p.until)
  GROUP BY ALL
)
SELECT product_id, since AS changed_at, lag(price) OVER w AS old_price, price AS new_price,
       lag(n) OVER w AS sessions_before, lag(bought) OVER w AS converted_before,
       lag(bought) OVER w / nullif(lag(n) OVER w, 0) AS rate_before,
       n AS sessions_after, bought AS converted_after, bought / nullif(n, 0) AS rate_after
FROM counted WINDOW w AS (PARTITION BY product_id ORDER BY since)
QUALIFY lag(price) OVER w IS NOT NULL"""
