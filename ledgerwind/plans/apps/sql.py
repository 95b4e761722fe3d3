"""DuckDB SQL equivalents of the app store queries."""

from ledgerwind.plans.sql_terms import trim_initcap, try_parse_finite, try_parse_bigint

TYPED_LISTINGS = f"""
SELECT * REPLACE ({try_parse_finite("rating")} AS rating, {try_parse_bigint("reviews")} AS reviews)
FROM (SELECT nullif(COLUMNS(*), '') FROM app_listings)
"""

_APPS_CTES = f"""parsed AS (
    SELECT app, trim(category, ' ') AS category, {trim_initcap("app_type")} AS app_type,
           {try_parse_bigint("regexp_replace(installs, '[+,]', '', 'g')")} AS installs, reviews, rating,
           {try_parse_finite("regexp_replace(price, '^[$]', '')")} AS price
    FROM ({TYPED_LISTINGS})),
apps AS (
    SELECT * FROM parsed
    WHERE app IS NOT NULL AND installs IS NOT NULL AND (rating IS NULL OR rating BETWEEN 0 AND 5))"""

_TOP_TEN_TEMPLATE = f"""
WITH {_APPS_CTES}
SELECT CAST(row_number() OVER (
           ORDER BY {{order}}, app, category, app_type, installs, reviews, rating, price) AS INTEGER) AS place, *
FROM apps WHERE {{competing}} QUALIFY place <= 10
"""

CLEANED_LISTINGS = f"WITH {_APPS_CTES} SELECT * FROM apps"
TOP_BY_REVIEWS = _TOP_TEN_TEMPLATE.format(order="reviews DESC", competing="true")
TOP_BY_INSTALLS = _TOP_TEN_TEMPLATE.format(order="installs DESC", competing="true")
TOP_PAID_BY_INSTALLS = _TOP_TEN_TEMPLATE.format(
    order="installs DESC", competing="app_type = 'Paid'"
)
TOP_PAID_BY_RATING = _TOP_TEN_TEMPLATE.format(
    order="rating DESC, reviews DESC", competing="app_type = 'Paid' AND reviews >= 1000"
)

TYPE_SUMMARY = f"""
WITH {_APPS_CTES}
SELECT app_type, count(*) AS app_count, CAST(sum(installs) AS DOUBLE) AS total_installs,
       count(*) / (SELECT count(*) FROM apps) AS app_share,
       sum(installs) / (SELECT coalesce(nullif(sum(installs), 0), 1) FROM apps) AS install_share,
       avg(rating) AS avg_rating
FROM apps GROUP BY app_type
"""

CATEGORY_SUMMARY = f"""
WITH {_APPS_CTES}
SELECT category, count(*) AS num_apps, CAST(sum(installs) AS DOUBLE) AS total_installs,
       avg(rating) AS avg_rating
FROM apps GROUP BY category ORDER BY sum(installs) DESC, category
"""

LISTING_INSIGHTS = f"""
WITH {_APPS_CTES},
top_category AS (SELECT category, sum(installs) AS n FROM apps GROUP BY 1 ORDER BY n DESC, category LIMIT 1),
best AS (
    SELECT * FROM apps WHERE app_type = 'Paid' AND reviews >= 1000
    ORDER BY rating DESC, reviews DESC, app LIMIT 1),
priced AS (SELECT * FROM apps WHERE app_type = 'Paid' AND price IS NOT NULL AND rating IS NOT NULL)
SELECT count(*) AS total_apps, CAST(sum(installs) AS DOUBLE) AS total_installs,
       count(*) FILTER (app_type = 'Free') / greatest(count(*), 1) AS free_share_apps,
       coalesce(sum(installs) FILTER (app_type = 'Free') / nullif(sum(installs), 0), 0) AS free_share_installs,
       avg(rating) FILTER (app_type = 'Free') AS avg_rating_free,
       avg(rating) FILTER (app_type = 'Paid') AS avg_rating_paid,
       (SELECT coalesce(category, 'Unknown') FROM top_category) AS top_category,
       (SELECT CAST(n AS DOUBLE) FROM top_category) AS top_category_installs,
       (SELECT app FROM best) AS best_paid_app, (SELECT rating FROM best) AS best_paid_rating,
       (SELECT reviews FROM best) AS best_paid_reviews,
       (SELECT CASE WHEN count(*) >= 3 AND isfinite(corr(price, rating)) THEN corr(price, rating) END
        FROM priced) AS corr_price_rating
FROM apps
"""
