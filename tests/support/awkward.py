"""Generate a small random CRM export with a high proportion of edge cases.

All names are synthetic. Whitespace padding, misspellings and malformed CSV lines are deliberate.
"""

import random
from datetime import date, timedelta

from dealwright.sources.schemas import DEAL_COLUMNS
from tests.support.tables import TODAY, account, product, rep, utc

_REPS = ["Ana"] * 3 + [
    " Ana",
    "Bo",
    "Bo\N{NO-BREAK SPACE}",
    "Cy",
    "Di",
    "Éd",
    "ana",
    "",
    None,
]
_ACCOUNTS = ["Acme"] * 6 + [
    "Acme\t",
    "acme",
    "Acmee",
    "A-cne",
    "Bolt",
    "Böl",
    "Cog",
    "Dyn",
    "Eon",
]
_ACCOUNTS += ["\N{IDEOGRAPHIC SPACE}Bolt ", "𠮷屋", "吉屋", "!!", "", None]
_PRODUCTS = [
    "Desk",
    "Desk",
    "Desk ",
    "Rack",
    "Rack",
    "Kit",
    "Free",
    "Loose",
    "Ghost",
    None,
]
_STAGES = ["Won", "Lost", "Engaging", "Prospecting"] * 4 + [
    " Won",
    "won",
    "Engaging ",
    "",
    None,
]
_VALUES = [
    100.0,
    100.0,
    100.01,
    99.99,
    101.5,
    0.125,
    1.005,
    0.004,
    0.0,
    -20.005,
    1e6,
    None,
]
_AGES = [
    -5,
    0,
    14,
    15,
    30,
    31,
    60,
    61,
    90,
    91,
    181,
    182,
    200,
    273,
    364,
    365,
    456,
    730,
    1095,
    None,
]
_DURATIONS = [-3, 0, 0, 1, 30, 31, 32, 60, 61, 90, 91, 180, 181, None]

_HEADER = ",".join(DEAL_COLUMNS)
_CSV_LINES = [
    "a,Ana,Desk,Acme,Won,2024-02-29,2024-03-01,10.5",
    'b," Ana ","27"" panel","Acme, Inc.",Won,"2024-01-01",,"-3"',
    'c,"",,"""",é,,,',
    ",,,,,,,",
    "d,Ana,Desk,Acme,Won,2023-02-29,,1",
    "e,Ana,Desk,Acme,Won,2024-1-01,,1",
    "f,Ana,Desk,Acme,Won,,01/02/2024,1",
    'g,Ana,Desk,Acme,Won,,,"1,000"',
    "h,Ana,Desk,Acme,Won,,,1e3",
    "i,Ana,Desk,Acme,Won,,,1.",
    "j,Ana,Desk,Acme,Won,,, 1",
    "k,Ana,Desk,Acme,Won,,,1\n",
    'l,A"na,Desk,Acme,Won,,,1',
    'm,"Ana,Desk,Acme,Won,,,1',
    'n,"Ana"x,Desk,Acme,Won,,,1',
    "o,Ana,Desk,Acme,Won,,",
    "p,Ana,Desk,Acme,Won,,,1,",
    "",
    _HEADER,
]
_CSV_FILES = {
    "mixed.csv": [_HEADER, *_CSV_LINES, _CSV_LINES[0]],
    "sound.csv": [_HEADER, *_CSV_LINES[:4]],
    "renamed.csv": [_HEADER.replace("close_value", "amount"), *_CSV_LINES[:2]],
    "numbers.csv": [
        'whole,"long, whole",,never',
        f"-1,{'9' * 19},1.5,",
        f"{'9' * 18},1,2,",
    ],
    "broken_header.csv": ['a,"b', "1,2"],
    "header_only.csv": ["a,b"],
    "headless.csv": [None, _CSV_LINES[0]],
}


def generate_edge_case_tables(seed):
    """Return rows for all nine input tables, keyed by table name."""
    rng = random.Random(seed)
    ids = [f"D{number}" for number in range(1500)] + [" D1", "", None] * 3
    deals = [_generate_deal(rng, rng.choice(ids)) for _ in range(700)]
    return {
        "opportunities": deals + rng.choices(deals, k=30),
        "opportunity_updates": _generate_updates(
            rng, [row["opportunity_id"] for row in deals[:50]]
        ),
        "accounts": _make_accounts(),
        "account_revisions": _generate_revisions(rng),
        "sales_teams": [
            rep("Ana", "Max", "East"),
            rep("Bo", "Max", "East"),
            rep(" Bo", "Noa", "West "),
            rep("Cy", "Noa", None),
            rep("Cy", "Noa", None),
            rep("Di", None, "West"),
            rep("Éd", "Noa", "West"),
            rep("Idle", "Max", "East"),
            rep(None),
        ],
        "products": [
            product("Desk", "Office", 100.0),
            product("Rack", "Server ", 80.005),
            product("Rack", "Server", 120.0),
            product("Kit", "Office", None),
            product("Free", "Server", 0.0),
            product("Loose", None),
            product("Unsold"),
            product(None),
        ],
        "data_dictionary": [
            {
                "table_name": "accounts",
                "field_name": "sector",
                "description": '"Trade",\nor none',
            },
            {
                "table_name": "accounts",
                "field_name": "sector",
                "description": "Noted twice",
            },
            {"table_name": "products", "field_name": "series", "description": None},
            {"table_name": "products", "field_name": "colour", "description": "Gone"},
        ],
        "opportunity_csv": _make_csv_lines(),
        "rep_quotas": _generate_quotas(rng),
    }


def _generate_deal(rng, opportunity_id, today=TODAY):
    age = rng.choice(_AGES)
    duration = rng.choice(_DURATIONS)
    engage_date = today - timedelta(age or 0)
    return {
        "opportunity_id": opportunity_id,
        "sales_agent": rng.choice(_REPS),
        "product": rng.choice(_PRODUCTS),
        "account": rng.choice(_ACCOUNTS),
        "deal_stage": rng.choice(_STAGES),
        "engage_date": None if age is None else engage_date,
        "close_date": None if duration is None else engage_date + timedelta(duration),
        "close_value": rng.choice(_VALUES),
    }


def _generate_updates(rng, exported_ids):
    """Generate a skewed change feed.

    About a third of the updates target one deal, and many share a timestamp or repeat a state.
    """
    ids = [
        *exported_ids,
        *(f"N{number}" for number in range(30)),
        None,
        None,
        *["BUSY"] * 40,
    ]
    delays = [timedelta(0)] * 5 + [
        timedelta(hours=72),
        timedelta(3, 0, 1),
        timedelta(100),
    ]
    states, updates = {}, []
    for update_id in rng.sample(range(10_000), 500):
        opportunity_id = rng.choice(ids)
        updated_at = utc("2025-07-01") + timedelta(
            days=rng.choice([-1, 0, 0, 16, 30, 31, 62, 90, 91, 121, 152, 183, 184]),
            microseconds=rng.choice([0, 0, 1, -1, 13 * 3_600_000_000]),
        )
        if opportunity_id not in states or rng.random() < 0.8:
            states[opportunity_id] = _generate_deal(
                rng, opportunity_id, updated_at.date()
            )
        is_delete = rng.random() < 0.12
        updates.append(
            {
                "update_id": update_id,
                "updated_at": updated_at,
                "received_at": updated_at + rng.choice(delays),
                "change_type": "delete" if is_delete else "upsert",
                **(
                    {"opportunity_id": opportunity_id}
                    if is_delete
                    else states[opportunity_id]
                ),
            }
        )
    updates += rng.choices(updates, k=80)
    rng.shuffle(updates)
    return updates


def _make_accounts():
    return [
        account("Acme", revenue=2e8, employees=1000, year_established=1950),
        account("Bolt", revenue=1e7, employees=100, subsidiary_of="Acme ", sector=None),
        account(" Bolt", revenue=9_999_999.999, employees=99, subsidiary_of="Cog"),
        account(
            "Cog", revenue=1e8, employees=999, subsidiary_of="Bolt", sector="énergie"
        ),
        account("Dyn", revenue=None, employees=None, subsidiary_of="Eon", sector=""),
        account("Eon", revenue=0.0, employees=-1, subsidiary_of="Dyn"),
        account("Eon", revenue=0.0, employees=-1, subsidiary_of="Dyn"),
        account("Ion", revenue=55.5, subsidiary_of="Eon"),
        account("Lion", revenue=100_000.0, subsidiary_of="Lion"),
        account("A.C.M.E.", revenue=-5.0, subsidiary_of="Unlisted"),
        account("𠮷屋", year_established=2020),
        account("?"),
        account("??"),
        account(None),
    ]


def _generate_revisions(rng):
    return [
        {
            "revision_id": revision_id,
            "valid_from": date(2025, 6, 30)
            - timedelta(rng.choice([0, 30, 90, 200, 365])),
            **rng.choice(_make_accounts()),
            "account": rng.choice(_ACCOUNTS),
        }
        for revision_id in rng.sample(range(1000), 50)
    ]


def _generate_quotas(rng):
    quarters = [
        "2025-Q1",
        "2025-Q2",
        "2025-Q3",
        "2025-Q3",
        "2025-Q5",
        "2025-Q2\n",
        "Q3 2025",
        None,
    ]
    return [
        {
            "quota_id": quota_id,
            "sales_agent": rng.choice([*_REPS, "Idle", "Unlisted"]),
            "quarter": rng.choice(quarters),
            "quota": rng.choice([800.005, 1600.0, 1e6, 2e6, 3e6, 0.0, -5.0, None]),
        }
        for quota_id in rng.sample(range(1000), 120)
    ]


def _make_csv_lines():
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, texts in _CSV_FILES.items()
        for line_no, text in enumerate(texts, 1)
        if text is not None
    ]
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]
