"""Small input tables covering edge cases: nulls, ties, extreme values, and tiny or constant groups.

All names, addresses and text, including the deliberately malformed CSV records, are synthetic test data.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from random import Random

START = datetime(2024, 3, 1)
# This local time does not exist in America/New_York because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
INT32_MAX = 2**31 - 1
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "-",
    "N/A",
    "null",
    '""',
    " padded\t",
    'say "hi", then\r\ngo\n',
    "back\\",
    "#1\r",
    "Grüße 🙂",
]


def _sample_fields(rng: Random, **choices: list) -> dict:
    return {name: rng.choice(values) for name, values in choices.items()}


def _maybe_corrupt(rng: Random, value, probability: float = 0.05):
    invalid_values = INVALID_NUMBERS if isinstance(value, float) else [None]
    return rng.choice(invalid_values) if rng.random() < probability else value


def _helpdesk_tickets(rng: Random) -> list[dict]:
    def make_ticket(queue: str | None, day: int, **overrides) -> dict:
        sampled_fields = _sample_fields(
            rng,
            channel=["Email", "Email", "Chat", "Phone", "email", "", None],
            priority=[
                "Low",
                "Medium",
                "High",
                "High",
                "Critical",
                "URGENT",
                " low",
                None,
            ],
            status=[
                "Open",
                "Solved",
                "RESOLVED",
                "closed",
                "Pending Customer Response",
                "N/A",
                None,
            ],
            issue_type=[
                "Delivery",
                "Billing Question",
                "login",
                "Exchange",
                "pricing ",
                "Technical Issue",
                None,
            ],
            sub_issue=["Late", "Broken", None],
            lang=["English", "German", None],
            customer_id=[1, 1, 1, None, *range(2, 9)],
            customer_email=[
                "ann@shop.test",
                "ann@shop.test again",
                " bo@shop.test",
                "x@y@shop.test",
                None,
            ],
            agent_id=[None, *range(1, 15)],
            agent_name=["Zoe", "Émile", "", None],
            first_response_time_min=[None, -5, 0, 1, 7, 7, 30, 9999],
            resolution_time_min=[
                None,
                0,
                720,
                721,
                1440,
                2881,
                70_000,
                70_001,
                70_003,
                rng.randrange(5000),
            ],
            handling_time_min=[None, 0, 0, 0, -1, 12],
            wait_time_min=[None, -2, 3, 4, 5, 60],
            csat_score=[None, None, -1, 1, 2, 3, 4, 4, 5, 5, 10],
            ticket_text=EDGE_CASE_STRINGS,
            escalated=[True, False, False, None],
            reopened=[True, False, False, None],
        )
        created_at = START + timedelta(days=day, minutes=90 * rng.randrange(16))
        base_fields = {
            "ticket_id": _maybe_corrupt(rng, rng.randrange(2000)),
            "ticket_created_at": created_at,
        }
        return {**sampled_fields, **base_fields, "queue_name": queue, **overrides}

    tickets = [
        make_ticket("Busy", day)
        for day in range(45)
        for _ in range(rng.randrange(4) + day % 7)
        if day != 20
    ]
    tickets += [
        make_ticket("Shifting", day)
        for day in range(30)
        for _ in range(4 if 10 <= day < 20 else 1)
    ]
    tickets += [make_ticket("Spiking", day) for day in [0, 4, 9, *[11] * 9, 12, 17]]
    tickets += [
        make_ticket("Constant", day, csat_score=5, resolution_time_min=60)
        for day in range(28)
    ]
    tickets += [
        make_ticket("On a line", day, csat_score=day, resolution_time_min=10 * day)
        for day in (1, 2, 3)
    ]
    tickets += [make_ticket("Eight days", day) for day in (0, 3, 3, 7)] + [
        make_ticket("", 58),
        make_ticket(None, 2),
    ]
    tickets += [
        make_ticket(
            "Busy",
            0,
            ticket_created_at=timestamp,
            channel=f"Kiosk {index}",
            resolution_time_min=INT32_MAX,
        )
        for index, timestamp in enumerate(
            [None, DST_GAP_TIMESTAMP, DST_GAP_TIMESTAMP + timedelta(microseconds=1)]
        )
    ]
    swapped_null_rows = [
        {**tickets[0], "tags": "x", "timezone": None},
        {**tickets[0], "tags": None, "timezone": "x"},
    ]
    return [*tickets, *tickets[:5], *swapped_null_rows, {}, {}]


def _portal_export(_rng: Random) -> list[dict]:
    files = {
        1: [
            "Ticket ID,Ticket Created At,First Response Time,Time to Resolution,Customer Satisfaction Rating",
            "A,2024-03-10 02:30:00,2024-03-10 02:45:30,2024-03-12,4",
            "B,2024-02-30 10:00:00,2024-03-01,2024-01-01 00:00:00,five",
            "C,,,,-2.5",
            "D,2024-03-01T10:00:00,2024-3-1,soon,4.",
            "E,2024-03-01,2025-03-01,2025-03-01,3.25",
            "F,too,few",
            "",
        ],
        2: [
            '"TICKET-STATUS",ticket description,Extra,Date of Purchase,status,Ticket Priority',
            'Resolved,"one, ""two""\nthree",x,2024-02-29,Open,urgent',
            ' open ,back\\,"",2023-02-29,,',
            'Closed,bad"quote,x,2024-01-01,,',
            'Closed,"closed"early,x,2024-01-01,,',
            'Closed,"never closed,x,2024-01-01,,',
            "Closed,bare\nbreak,x,2024-01-01,,",
            f'Closed,"{"long, " * 5000}",x,2024-01-01 ,,',
        ],
        3: ['Ticket ID,"broken', "G,H"],
        4: ["Ticket ID", "", "I"],
    }
    records = [
        {"file_id": file_id, "line_no": line_no, "csv_text": text}
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines)
    ]
    return [*records, {"file_id": 5, "line_no": 1, "csv_text": "no,header"}]


def _raw_tickets(rng: Random) -> list[dict]:
    def make_ticket(created_at: datetime) -> dict:
        load_delay = timedelta(hours=rng.choice([0, 1, 1, 48, 48.001, 300]))
        sampled_fields = _sample_fields(
            rng,
            subject=EDGE_CASE_STRINGS,
            body=EDGE_CASE_STRINGS,
            issue_group=[
                "Shipping",
                "Delivery",
                "Fraud",
                "Verification",
                "fraud",
                None,
            ],
            priority=["Critical", "High", "Low", "critical", None],
            channel=["Email", "Chat", None],
            status=["Solved", "solved", "Open", None],
            csat=[None, 0, 2, 3, 5],
            first_response_minutes=[None, -3, 5, 6, 40],
            resolution_minutes=[
                None,
                10,
                90_000,
                90_001,
                90_002,
                INT32_MAX,
                rng.randrange(900),
            ],
            sla_breached=[True, False, False, None],
            agent_id=[None, 1, 1, 2, 3],
            customer_id=[None, 1, 1, 1, *range(2, 40)],
        )
        timestamps = {
            "created_at": _maybe_corrupt(rng, created_at),
            "loaded_at": created_at + load_delay,
        }
        return {
            **sampled_fields,
            **timestamps,
            "ticket_id": _maybe_corrupt(rng, rng.randrange(150)),
        }

    end_of_may = datetime(2024, 5, 20)
    tickets = [
        make_ticket(end_of_may + timedelta(hours=10.5 * rng.randrange(50)))
        for _ in range(300)
    ]
    tickets += [
        {
            **make_ticket(DST_GAP_TIMESTAMP),
            "ticket_id": 7,
            "created_at": DST_GAP_TIMESTAMP,
            "sla_breached": True,
        }
    ]
    late_arriving_ticket = {
        "ticket_id": 8,
        "created_at": START,
        "loaded_at": datetime(2024, 6, 2),
        "agent_id": 9,
    }
    return [
        *tickets,
        *tickets[:5],
        *[{**row, "sla_breached": True} for row in tickets[5:9]],
        late_arriving_ticket,
    ]


def _priority_customers(_rng: Random) -> list[dict]:
    return [{"ticket_id": ticket_id} for ticket_id in (7, 7, 7, 20, 21, None, 99_999)]


def _ab_tickets(rng: Random) -> list[dict]:
    def make_arm(
        experiment_id: int, group: str | None, size: int, **overrides
    ) -> list[dict]:
        return [
            {
                **_sample_fields(
                    rng,
                    solved=[0, 1, 1, None],
                    sla_breach=[0, 0, 1, -1],
                    escalated=[0, 1],
                ),
                "csat_score": _maybe_corrupt(rng, rng.randrange(10, 51) / 10),
                "resolution_time_min": _maybe_corrupt(rng, 200 + rng.random() / 50),
                "first_response_min": _maybe_corrupt(rng, float(rng.randrange(4))),
                "ticket_id": rng.randrange(100),
                "experiment_id": experiment_id,
                "experiment_group": group,
                "created_date": START,
                **overrides,
            }
            for _ in range(size)
        ]

    constant_metrics = {
        "csat_score": 4.1,
        "first_response_min": 0.0,
        "solved": 1,
        "sla_breach": 0,
    }
    return [
        *make_arm(1, "control", 150)
        + make_arm(1, "variant", 90)
        + make_arm(1, "Control", 5)
        + make_arm(1, None, 5),
        *make_arm(2, "control", 8),
        *make_arm(3, "control", 6) + make_arm(3, "variant", 1),
        *make_arm(4, "control", 7, **constant_metrics)
        + make_arm(4, "variant", 3, **constant_metrics),
        *make_arm(5, "control", 4, first_response_min=0.0, solved=0)
        + make_arm(5, "variant", 31),
        *make_arm(6, "holdout", 3),
    ]


def _outreach_study(rng: Random) -> list[dict]:
    def make_case(case_id: int) -> dict:
        complexity = float(rng.randrange(1, 11))
        urgency = float(rng.randrange(101))
        invited = rng.randrange(2)
        resolution_time = rng.expovariate(1 / 60)
        treatment = int(rng.random() < 0.1 + 0.4 * invited + complexity / 40)
        fast_lane = int((urgency >= 60) != (rng.random() < 0.05))
        values = {
            "customer_tier": rng.choice(
                ["Standard"] * 30 + ["Premium"] * 15 + ["premium"]
            ),
            "ticket_complexity": complexity,
            "agent_experience_years": rng.choice([1.0, 2.0, 2.0, 2.0, 2.0, 2.0, 9.5]),
            "response_time_historical": 1e6 + rng.gauss(40, 9),
            "first_response_time": rng.expovariate(1 / 15),
            "resolution_time": resolution_time,
            "invited": invited,
            "treatment": treatment,
            "score_ppm": rng.choice(
                [250_000, 5000 * rng.randrange(80), rng.randrange(10**6)]
            ),
            "urgency_score": urgency,
            "fast_lane": fast_lane,
            "csat_score": round(
                rng.gauss(4 + (treatment + fast_lane - resolution_time / 60) / 3, 0.5),
                1,
            ),
        }
        return {
            "case_id": case_id,
            **{
                name: _maybe_corrupt(rng, value, 0.02) for name, value in values.items()
            },
        }

    cases = [make_case(case_id) for case_id in rng.sample(range(5000), 500)]
    return [
        *cases,
        {**make_case(-1), "treatment": 2},
        {**make_case(-2), "score_ppm": INT32_MAX},
        {"case_id": -3},
    ]


def _rollout_panel(rng: Random) -> list[dict]:
    def make_rating(
        account_id: int, cohort: str | None, phase: str, outcome: int | None
    ) -> dict:
        sampled_fields = _sample_fields(
            rng, measured_at=[START, DST_GAP_TIMESTAMP], seats=[None, 1, 5, 20, 400]
        )
        return {
            "account_id": account_id,
            "cohort": cohort,
            "phase": phase,
            "outcome": outcome,
            **sampled_fields,
        }

    random_rows = [
        make_rating(
            rng.randrange(40), cohort, phase, _maybe_corrupt(rng, rng.randrange(60, 70))
        )
        for cohort in ("treatment", "control", None)
        for phase in ("pre", "post", "Post") * 45
    ]
    constant_delta_rows = [
        make_rating(account_id, cohort, phase, delta * (phase == "post"))
        for cohort, num_accounts, delta in [
            ("unchanged", 3, 0),
            ("all up", 4, 2),
            ("lone", 1, -1),
        ]
        for account_id in range(num_accounts)
        for phase in ("pre", "post")
    ]
    return random_rows + constant_delta_rows


def _experiments(rng: Random) -> list[dict]:
    return [
        {
            "experiment_id": experiment_id,
            "created_at": START,
            **_sample_fields(
                rng,
                experiment_name=["Routing", "Macros"],
                status=["completed", "completed", "running", "Completed"],
                tags=[
                    None,
                    [],
                    [None],
                    ["csat", "routing"],
                    ["csat", None, "csat"],
                    ["CSAT", "ml"],
                ],
                params=[None, "{}", '{"trees": 100, "loss": "huber"}', "not json"],
                notes=[
                    None,
                    [],
                    [
                        {
                            "note_text": "Looks fine",
                            "note_type": "general",
                            "noted_at": START,
                        }
                    ],
                ],
                updated_at=[START, DST_GAP_TIMESTAMP],
            ),
        }
        for experiment_id in range(24)
    ]


def _experiment_metrics(rng: Random) -> list[dict]:
    return [
        {
            "entry_id": entry_id,
            **_sample_fields(
                rng,
                experiment_id=[*[0] * 10, *range(20), 404],
                metric_name=["accuracy", "loss", "f1", "LOSS", "recall"],
                metric_value=[*INVALID_NUMBERS, 0.0, 0.1, 0.1, 0.5, 0.9, -3.0],
                step=[None, 1, 2],
                logged_at=[START, DST_GAP_TIMESTAMP],
            ),
        }
        for entry_id in rng.sample(range(1000), 300)
    ]


def _experiment_changes(rng: Random) -> list[dict]:
    payloads = [
        *[
            None,
            "",
            "{}",
            "[1]",
            '"text"',
            '{"status": "fai',
            "{'status': 'failed'}",
            '{"rate": NaN}',
            '{"a": 1} x',
        ],
        *[
            '{"status": "failed"}',
            '{"status": "running", "note_text": ""}',
            '{"status": "Running"}',
            '{"status": 1}',
        ],
        *[
            '{"note_text": "Grüße", "note_type": "result"}',
            '{"note_text": "x", "note_type": 1}',
            '{"note_text": 5}',
        ],
        '{"trees": "100", "loss": null, "a b": 1.0, "a": {"z": [1, {"y": true, "x": "\\u00e9\\n"}], "B": 2}}',
        '{"a": {"only": 1e-05}, "\\uffee": 1, "🙂": 2, "trees": 1, "trees": 12345678901234567890}',
    ]
    return [
        {
            "change_id": change_id,
            **_sample_fields(
                rng,
                experiment_id=[*[3] * 4, *range(22), 404, None],
                kind=[*["status", "note", "params"] * 12, "delete", "Delete", None],
                payload=payloads,
                changed_at=[
                    START - timedelta(days=1),
                    DST_GAP_TIMESTAMP,
                    START + timedelta(days=20),
                ],
            ),
        }
        for change_id in rng.sample(range(1000), 300)
    ]


_BUILDERS = {
    "helpdesk_tickets": _helpdesk_tickets,
    "portal_export": _portal_export,
    "raw_tickets": _raw_tickets,
    "priority_customers": _priority_customers,
    "ab_tickets": _ab_tickets,
    "outreach_study": _outreach_study,
    "rollout_panel": _rollout_panel,
    "experiments": _experiments,
    "experiment_metrics": _experiment_metrics,
    "experiment_changes": _experiment_changes,
}


def awkward_rows(table_name: str) -> list[dict]:
    """Return deterministic edge-case rows for the given table."""
    return _BUILDERS[table_name](Random(table_name))
