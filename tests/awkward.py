"""Small edge-case versions of all input tables, with many nulls, ties, duplicates, dirty strings and boundary values.

All data here is synthetic, including the malformed feed lines.
"""

import itertools
from datetime import date, datetime, timedelta
from functools import cache
from random import Random

from riskloom.sources.schemas import SCHEMAS, SESSION_FIELDS
from tests.tables import CUTOFF, LAST_RUN_DATE, POLICIES, to_csv_line, make_feed_rows

SHARED_ACCOUNT = "U007"

# The last two IDs sort differently by code point than by UTF-16 code unit.
USERS = [f"U{i:03d}" for i in range(70)] + [
    "u001",
    "U001 ",
    "",
    "U\uff5e",
    "U\U0001f3b2",
]
UNKNOWN_USERS = ["X1", "X2", "X3"]

_CHANNELS = ["online"] * 5 + ["retail"] * 3 + ["Online", "retail ", "unknown", "", None]
_PRODUCTS = ["slots", "poker", "tómbola", "to\u0301mbola", "unknown", "", None]
_AMOUNTS = [
    0.0,
    0.01,
    0.1,
    0.2,
    0.5,
    2.5,
    10.0,
    16.67,
    25.0,
    49.99,
    50.0,
    333.33,
    1234.5,
    -0.3,
    -10.0,
    -25.0,
    None,
]
_FLAGS = [0, 0, 0, 1, None]
_REVIEW_OUTCOMES = [
    "confirmed",
    "dismissed",
    "escalated",
    " Escalated ",
    "DISMISSED",
    "\tconfirmed",
    "",
    None,
]
_QUOTED_PROVINCE = 'O\'Hare, "far" \\ `x`'
_FEATURES = [
    "sessions_7d",
    "sessions_30d",
    "net_loss_7d",
    "net_loss_hist_before_7d",
    "net_loss_hist_90d_before_7d",
    "age_band_65+",
    "ageXband_65+",
    "province_Alto Quelmo",
    "Sessions_7d",
    "session_count",
    "100%_sure",
    "_",
]
_MODEL_COLUMNS = [
    "sessions_7d",
    "net_loss_30d",
    "active_days_30d",
    "days_since_last_session",
    "stake_increase_ratio",
    "limit_configured",
]


@cache
def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    sessions = _generate_sessions(rng)
    return {
        "user_accounts": _generate_accounts(rng),
        "play_sessions": _with_duplicates(rng, sessions),
        "audit_profiles": _generate_audit_profiles(rng),
        "session_feed": _generate_session_feed(rng, sessions),
        "score_log": _generate_scores(rng),
        "attribution_log": _generate_attributions(rng),
        "alert_reviews": _with_duplicates(rng, _generate_alert_reviews(rng)),
        "account_events": _with_duplicates(rng, _generate_account_events(rng)),
        "model_leaves": _generate_model_leaves(rng),
        "model_terms": _generate_model_terms(rng),
        "intervention_policies": POLICIES,
        "driver_phrases": _rows(
            "driver_phrases",
            ("sessions_7d", 9, "plays often"),
            ("sessions_30d", 8, "plays often"),
            ("sessions", 1, "outranked by an exact key"),
            ("net_loss_hist_90d", 3, 'losses of the "quarter"'),
            ("net_loss_hist", 3, "older losses (€)"),
            ("net_loss", 4, "losses | all"),
            ("age_band", 5, "age, roughly"),
            ("100%", 6, "it's \\ literal"),
        ),
    }


def _rows(table_name: str, *rows: tuple) -> list[dict]:
    return [dict(zip(SCHEMAS[table_name], row)) for row in rows]


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 12) + [rows[5]] * 25
    return rng.sample(rows, len(rows))


def _random_user_id(rng: Random) -> str | None:
    return (
        SHARED_ACCOUNT
        if rng.random() < 0.3
        else rng.choice(USERS[8:] + UNKNOWN_USERS + [None])
    )


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp that is usually within a second of a window boundary and sometimes in a DST gap."""
    days = rng.choice(
        [0, 1, 2, 3, 6, 7, 8, 14, 21, 27, 28, 30, 35, 57, 60, 63, 64, 97, 128, 400]
    )
    seconds = rng.choice([0, 0, 1, -1, 3_600, 36_000, 45_000, rng.randrange(86_400)])
    return min(CUTOFF, CUTOFF - timedelta(days=days, seconds=seconds))


def _generate_accounts(rng: Random) -> list[dict]:
    registration_dates = [
        None,
        CUTOFF.date(),
        LAST_RUN_DATE - timedelta(364),
        LAST_RUN_DATE - timedelta(365),
        date(2019, 1, 1),
    ]
    column_choices = (
        ["18-25", "26-35", "65+", "65+ ", None],
        [
            "Valdorén",
            "Valdore\u0301n",
            "VALDORÉN",
            _QUOTED_PROVINCE,
            "unknown",
            "",
            None,
        ],
        registration_dates,
        _CHANNELS,
        [0, 1, None],
        _FLAGS,
        _FLAGS,
    )
    return _rows(
        "user_accounts",
        *((user_id, *map(rng.choice, column_choices)) for user_id in USERS),
    )


def _generate_audit_profiles(rng: Random) -> list[dict]:
    profiles = ["low", "low", "medium", "high", "high", "High", "pending", None]
    rows = [
        (user_id, rng.choice(profiles), rng.choice(_FLAGS)) for user_id in USERS[3:]
    ]
    return _rows("audit_profiles", *rows, ("X1", "no account", 1), ("X2", "high", 1))


def _generate_session(rng: Random, session_number: int) -> dict:
    amount_wagered = rng.choice(_AMOUNTS)
    net_loss = rng.choice(_AMOUNTS)
    num_bets = rng.choice([1, 2, 3, 0, -1, None])
    expected_win = (
        round(max(amount_wagered - net_loss, 0), 2)
        if None not in (amount_wagered, net_loss)
        else None
    )
    avg_bet = (
        round(amount_wagered / num_bets + rng.choice([0, 0.01, -0.01, 0.02]), 2)
        if amount_wagered and num_bets
        else None
    )
    session_start = _random_timestamp(rng)
    values = (
        f"S{session_number:05d}",
        _random_user_id(rng),
        session_start if rng.random() < 0.97 else None,
        rng.choice(_CHANNELS),
        rng.choice(_PRODUCTS),
        rng.choice([-5, 0, 4, 5, 10, 20, 25, 30, 60, 119, 120, None]),
        amount_wagered,
        rng.choice([expected_win, expected_win, rng.choice(_AMOUNTS)]),
        net_loss,
        num_bets,
        avg_bet,
        rng.choice(_AMOUNTS),
        rng.choice([0, 1, 3, None]),
        rng.choice(_FLAGS),
        rng.choice([0] * 8 + _FLAGS),
        session_start + timedelta(days=rng.choice([0, 0, 1, 20])),
    )
    return _rows("play_sessions", values)[0]


def _generate_sessions(rng: Random) -> list[dict]:
    latest_session = _generate_session(rng, 0) | {
        "user_id": None,
        "session_start": CUTOFF,
    }
    return [latest_session, *(_generate_session(rng, i) for i in range(1, 1_200))]


def _generate_session_feed(rng: Random, sessions: list[dict]) -> list[dict]:
    session_numbers = itertools.count(50_000)

    def generate_line(day: int) -> str | None:
        existing = rng.choice(sessions[:60])
        new = _generate_session(rng, next(session_numbers)) | {
            "session_start": CUTOFF + timedelta(hours=rng.randrange(24 * day))
        }
        field = rng.choice(list(SESSION_FIELDS))
        dirty_value = rng.choice(
            [
                "1,5",
                "ten",
                " 1",
                "1.234",
                "1.",
                "+1",
                "1e3",
                "٣",
                "1234567890",
                "2",
                "-0",
                "2026-02-30 10:00:00",
                "2026-03-01T10:00:00",
                "2026-03-01 24:00:00",
                "2026-3-1 10:00:00",
                "2026-03-29 02:30:00",
                '"x"',
                "1\n",
            ]
        )
        valid_sessions = [
            new,
            new,
            new,
            existing,
            existing | {"user_id": _random_user_id(rng)},
            existing | {"net_loss": rng.choice(_AMOUNTS)},
        ]
        malformed_lines = [
            None,
            "",
            to_csv_line(new)[:30],
            to_csv_line(new) * 2,
            *(to_csv_line(s | {field: dirty_value}) for s in (new, existing)),
        ]
        return (
            to_csv_line(rng.choice(valid_sessions))
            if rng.random() < 0.6
            else rng.choice(malformed_lines)
        )

    return [
        row
        for day in (1, 2, 3)
        for site in "ab"
        for row in make_feed_rows(
            f"{site}/day-{day}.csv",
            day,
            [",".join(SESSION_FIELDS), *(generate_line(day) for _ in range(70))],
        )
    ]


def _generate_scores(rng: Random) -> list[dict]:
    fixed = [
        (0.9, 0.1, 0.0),
        (0.9, 0.1, 0.0),
        (0.4, 0.4, 0.2),
        (0.2, 0.4, 0.4),
        (0.4, 0.2, 0.4),
        (0.0, 0.0, 1.0),
        (0.1, 0.6, 0.3),
        (0.1, 0.2, 0.7),
        (1 / 3, 1 / 3, 1 / 3),
    ]

    def sample_probabilities() -> tuple:
        low, high = sorted([rng.random(), rng.random()])
        return rng.choice(
            [*fixed, (low, high - low, 1 - high), (low, high - low, 1 - high)]
        )

    runs = [("boosted", weeks_ago) for weeks_ago in (0, 1, 2, 4, 5)] + [
        ("logistic", -1),
        ("logistic", 1),
        ("fallback", 2),
    ]
    return _rows(
        "score_log",
        *(
            (
                user_id,
                LAST_RUN_DATE - timedelta(weeks=weeks_ago),
                model,
                *sample_probabilities(),
                rng.choice([-0.1, -0.1, 0.0, 0.2, None]),
            )
            for model, weeks_ago in runs
            for user_id in USERS + UNKNOWN_USERS
            if rng.random() < 0.85
        ),
    )


def _generate_attributions(rng: Random) -> list[dict]:
    def sample_contributions() -> list:
        return rng.choice(
            [
                [0.5, 0.5, 0.25, 1.5, rng.random()],
                [-0.5, -0.5, 0.0, None],
                [0.5, -2.0, 0.0, None],
            ]
        )

    return _rows(
        "attribution_log",
        *(
            (user_id, feature, rng.choice(user_contributions))
            for user_id in USERS[2:] + UNKNOWN_USERS
            for user_contributions in [sample_contributions()]
            for feature in rng.sample(_FEATURES, rng.randint(1, len(_FEATURES)))
        ),
        ("U001", "never_known", None),
    )


def _generate_alert_reviews(rng: Random) -> list[dict]:
    def generate_review(review_id: int) -> tuple:
        run_date = LAST_RUN_DATE - timedelta(weeks=rng.choice([0, 1, 3, 5]))
        opened_at = datetime(run_date.year, run_date.month, run_date.day) + timedelta(
            hours=rng.choice([-22, 0, 9, 30, 167])
        )
        hours_to_close = (
            rng.choice([None, -1, 0, 1, 1, 2.5, 24, 200])
            if run_date == LAST_RUN_DATE
            else rng.choice([0, 1, 30])
        )
        outcome = rng.choice(_REVIEW_OUTCOMES)
        closed_at = (
            None
            if hours_to_close is None
            else opened_at + timedelta(hours=hours_to_close)
        )
        user_id = _random_user_id(rng) or "X1"
        analyst_id = rng.choice([1, 1, 1, 2, 3, None])
        return (
            review_id,
            user_id,
            run_date,
            analyst_id,
            opened_at,
            closed_at,
            outcome,
            'a "b"\nc',
        )

    return _rows("alert_reviews", *map(generate_review, range(300)))


def _generate_account_events(rng: Random) -> list[dict]:
    event_types = [
        "limit_set",
        "limit_cancelled",
        "cooling_off",
        "self_exclusion",
        "care_message",
        "promo_sent",
        "Limit_Set",
    ]

    def generate_event(event_id: int) -> tuple:
        event_time = rng.choice(
            [_random_timestamp(rng)] * 8 + [CUTOFF + timedelta(days=1), None]
        )
        duration_days = rng.choice([None, 0, 1, 7, 30, -3, 2**31 - 1])
        return (
            event_id,
            _random_user_id(rng),
            event_time,
            rng.choice(event_types),
            duration_days,
            rng.choice(["spring", None]),
        )

    return _rows("account_events", *map(generate_event, range(700)))


def _generate_model_leaves(rng: Random) -> list[dict]:
    def generate_paths(depth: int) -> list[list[dict]]:
        if depth == 0 or rng.random() < 0.15:
            return [[]]
        split = {
            "feature": rng.choice(_MODEL_COLUMNS),
            "threshold": rng.choice([0.0, 1.0, 2.0, 7.0, 50.0]),
        }
        left_fraction = rng.choice([0.0, 0.3, 0.5, 0.875])
        branches = [
            split | {"goes_left": True, "share": left_fraction},
            split | {"goes_left": False, "share": 1 - left_fraction},
        ]
        return [
            [branch, *subpath]
            for branch in branches
            for subpath in generate_paths(depth - 1)
        ]

    trees = [
        ("low", 3),
        ("low", 2),
        ("high", 0),
        ("high", 1),
        ("high", 3),
        ("high", 4),
        ("high", 6),
    ]
    leaves = [
        (tree_id, label, rng.gauss(0, 1), path)
        for tree_id, (label, depth) in enumerate(trees)
        for path in generate_paths(depth)
    ]
    return _rows(
        "model_leaves", *((leaf_id, *leaf) for leaf_id, leaf in enumerate(leaves))
    )


def _generate_model_terms(rng: Random) -> list[dict]:
    categorical_terms = [
        ("province", _QUOTED_PROVINCE),
        ("province", "Valdorén"),
        ("province", ""),
        ("age_band", "65+"),
    ]
    terms = [
        ("intercept", ""),
        *((column, "") for column in _MODEL_COLUMNS),
        *categorical_terms,
    ]
    return _rows(
        "model_terms",
        *(
            (
                f"{column}_{category}",
                column,
                category,
                rng.random(),
                rng.uniform(0.5, 2),
            )
            + tuple(rng.gauss(0, 1) for _ in range(3))
            for column, category in terms
        ),
    )
