-- Every league's next ten unplayed games with their labels.
WITH upcoming AS (
    SELECT *, row_number() OVER (
               PARTITION BY league ORDER BY game_date NULLS LAST, home_team, away_team, game_id) AS place
    FROM (SELECT DISTINCT * FROM fixtures WHERE NOT played)
    QUALIFY place <= 10
)
SELECT league, place, game_id, strftime(game_date, '%Y-%m-%d') AS date_text, home_team, away_team,
       date_text || ' : ' || home_team || '  vs ' || away_team AS fixture_label
FROM upcoming
