"""Generate small synthetic tables that satisfy the datasets' key constraints but are otherwise dirty.

Values come from narrow ranges, so ties, same-day games, duplicate game numbers and repeated
pairings are common. Nulls, NaN, negative counts and near-duplicate names are injected throughout.
"""

import random
from itertools import product

from tests.support import NAN, day
from touchline.operators.teams import AVERAGE_LABELS, SERIES_LABELS
from touchline.sources.schemas import (
    FORECAST_MARKETS,
    PREVIOUS_FOUR_COLUMNS,
    STRENGTH_COLUMNS,
    VENUE_AVERAGE_COLUMNS,
)

LEAGUES = ["north", "North ", "*"]
SEASONS = ["1999", "2021", "2023", "2024"]

# U+FF26 sorts before U+1D405 by code point, but after it in UTF-16.
TEAMS = [
    "Ash",
    "ash",
    "Ash ",
    'O\'Cliff, "the Reds"',
    "Café",
    "Cafe\u0301",
    "ＦC",
    "\U0001d405C",
    "",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Return all seven tables by name, with some duplicate rows and in random row order."""
    rng = random.Random(seed)

    def maybe_replace(value, *replacements):
        return rng.choice(replacements) if rng.random() < 0.12 else value

    def random_count(max_value):
        return maybe_replace(rng.randint(0, max_value), None, -1)

    def random_pairing():
        return {
            "league": rng.choice(LEAGUES),
            "home_team": rng.choice(TEAMS),
            "away_team": rng.choice(TEAMS),
        }

    def random_game():
        return random_pairing() | {
            "season": rng.choice([*SEASONS, "2024"]),
            "game_date": day(rng.randint(1, 40)),
        }

    def generate_reports(games, first_id):
        reports = [
            maybe_replace(game, game | random_game())
            | {
                "game_date": maybe_replace(game["game_date"], None, day(41)),
                "played": rng.random() < 0.8,
            }
            | {
                name: random_count(3)
                for name in ("fthg", "ftag", "hst", "ast", "hc", "ac")
            }
            | {"note": maybe_replace(None, 'a "made-up"\nnote')}
            for game in games
            for _ in range(rng.choice([1, 1, 2, 3]))
        ]
        rng.shuffle(reports)
        return [
            report | {"report_id": first_id + index}
            for index, report in enumerate(reports)
        ]

    team_games = [
        {"league": league, "season": season, "team": team, "match_day": match_day}
        | {
            "game_number": rng.randint(1, 12),
            "res": maybe_replace(rng.choice([0, 1, 3]), 2),
        }
        | {
            name: random_count(3)
            for name in ("gs", "gc", "pts", "gscum", "gccum", "gd", "st", "c")
        }
        | {"form": maybe_replace(round(rng.uniform(0, 2), 4), None, NAN)}
        for league, season in product(LEAGUES, SEASONS)
        for match_days in [
            rng.choice([range(1, 9), range(1, 9), range(-2, 0), [0, 1, 2, 5, 37, 38]])
        ]
        for team in rng.sample(TEAMS, rng.choice([0, 5, 7, 9, 9]))
        for match_day in match_days
        if rng.random() < 0.85
    ]
    scheduled_games = [
        random_game() | {"game_id": game_id}
        for game_id in rng.sample(range(-500, 2000), 640)
    ]
    game_statistics = [
        game
        | {
            "game_number": rng.randint(1, 12),
            "fthg": random_count(6),
            "ftag": random_count(2),
        }
        | {
            name: maybe_replace(rng.randint(0, 80) / 40, None, NAN)
            for name in VENUE_AVERAGE_COLUMNS
        }
        | {
            name: maybe_replace(rng.randint(0, 12) / 4, None, NAN, 1.0, 2.0)
            for name in PREVIOUS_FOUR_COLUMNS
        }
        for game in scheduled_games[:420]
    ]
    fixtures = [
        game
        | {
            "game_date": maybe_replace(game["game_date"], None),
            "played": maybe_replace(index < 400, None, False),
        }
        for index, game in enumerate(scheduled_games[20:600])
    ]
    probabilities = [
        random_pairing()
        | {"forecast_id": forecast_id}
        | {
            name: maybe_replace(rng.randint(1, 400) / 200, None, NAN, 0.0, -1.0)
            for name in STRENGTH_COLUMNS
        }
        | {
            name: maybe_replace(rng.randint(0, 32) * 3.125, None, NAN, -5.0, 100.5)
            for name in FORECAST_MARKETS
        }
        for forecast_id in range(150)
    ]
    requests = [
        {
            "request_id": request_id,
            "league": maybe_replace(rng.choice(LEAGUES), "unknown"),
            "season_label": rng.choice(
                ["2023/2024", "2022/2023", "x/2021/y", "2024", "2023/", "0/02024", None]
            ),
            "stat": rng.choice(
                [*SERIES_LABELS, *AVERAGE_LABELS, "points", "Form ", None]
            ),
            "teams": maybe_replace(
                rng.choices([*TEAMS, "All", "all", None], k=rng.randint(0, 4)), None
            ),
        }
        for request_id in range(200)
    ]

    tables = {
        "team_games": team_games,
        "game_statistics": game_statistics,
        "fixtures": fixtures,
        "match_reports": generate_reports(scheduled_games[:500], first_id=0),
        "result_updates": generate_reports(
            rng.sample(scheduled_games, 300), first_id=400
        ),
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 8) + 7 * rows[:1]
    tables |= {"poisson_probabilities": probabilities, "chart_requests": requests}
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
