"""DuckDB reference queries for the jobs in `verdicts`."""

KEYWORD_PRECISION = """
WITH hits AS (
    SELECT keyword, avg(relevant::INT) AS verdict, count(DISTINCT relevant) AS opinions
    FROM hit_reviews WHERE relevant IS NOT NULL GROUP BY db, object_id, keyword),
shares AS (
    SELECT keyword, count(*) AS n, count(*) FILTER (opinions > 1) AS disputed, avg(verdict) AS p,
           1.96::DOUBLE AS z
    FROM hits GROUP BY keyword)
SELECT keyword, n AS judged_hits, disputed, p AS "precision",
       (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
           AS at_least
FROM shares"""
