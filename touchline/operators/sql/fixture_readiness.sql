-- Which unplayed fixtures have the data that the fixture page needs.
WITH listed AS (
    SELECT league, team FROM team_games WHERE season = '2024' AND match_day = 1
), travelled AS (
    SELECT league, home_team AS team FROM game_statistics WHERE season = '2024'
    INTERSECT
    SELECT league, away_team FROM game_statistics WHERE season = '2024'
), met AS (
    SELECT league, unnest([home_team, away_team]) AS team, unnest([away_team, home_team]) AS opponent
    FROM game_statistics
    WHERE home_team <> away_team
), checked AS (
    SELECT game_id, league,
           EXISTS (FROM listed t WHERE t.league = f.league AND team = home_team) AS home_listed,
           EXISTS (FROM listed t WHERE t.league = f.league AND team = away_team) AS away_listed,
           EXISTS (FROM travelled t WHERE t.league = f.league AND team = home_team) AS home_has_venues,
           EXISTS (FROM travelled t WHERE t.league = f.league AND team = away_team) AS away_has_venues,
           EXISTS (FROM met m WHERE m.league = f.league AND team = home_team AND opponent = away_team)
               AS have_met,
           (SELECT count(*)
            FROM poisson_probabilities p
            WHERE p.league = f.league AND p.home_team = f.home_team AND p.away_team = f.away_team)
               AS forecasts
    FROM (SELECT DISTINCT * FROM fixtures WHERE NOT played) f
)
SELECT *, home_listed AND away_listed AND home_has_venues AND away_has_venues AND forecasts > 0 AS ready
FROM checked
