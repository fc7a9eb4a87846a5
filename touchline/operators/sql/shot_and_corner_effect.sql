-- Goals against shots on target and corners, from exact integer sums.
WITH observations AS (
    SELECT league, season, gs, unnest(['shots_on_target', 'corners']) AS metric, unnest([st, c]) AS x
    FROM (SELECT DISTINCT * FROM team_games)
), sums AS (
    SELECT league, season, metric, count(*) AS team_rows, avg(x) AS metric_mean,
           sum(gs) / nullif(sum(x), 0) AS goals_per_unit,
           count(*) * sum(x * gs) - sum(x) * sum(gs) AS xy,
           count(*) * sum(x * x) - sum(x) * sum(x) AS xx,
           count(*) * sum(gs * gs) - sum(gs) * sum(gs) AS yy
    FROM observations
    WHERE x >= 0 AND gs >= 0
    GROUP BY league, season, metric
)
SELECT * EXCLUDE (xy, xx, yy), xy / nullif(xx, 0) AS slope, xy / nullif(sqrt(xx * yy), 0) AS correlation
FROM sums
