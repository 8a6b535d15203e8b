"""Two small synthetic books: a worked example to verify by hand and an edge-case dataset."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

WORKED_EXAMPLE = {
    "policies": [
        (1, "2020-01-01", 12, "A"),
        (
            2,
            "2020-01-15",
            12,
            "B",
        ),  # starts mid-month, so it spans thirteen calendar months
        (3, "2020-02-01", 2, "A"),  # has reports after its end date
        (4, "2020-04-01", None, "B"),  # unknown contract length
    ],
    "enrollment_reports": [
        (1, 2020, 1, 40, 30, 20, 10),
        (1, 2020, 2, 50, 30, 20, 10),  # 110 members with 10 months left
        (1, 2020, 0, 999, 0, 0, 0),  # placeholder month
        (2, 2020, 1, 10, 10, 5, 5),  # 30 members with 12 months left
        (3, 2020, 2, 100, 100, 50, 50),
        (3, 2020, 3, 100, 100, 50, None),  # a null tier invalidates the row
        (3, 2020, 4, 5, 5, 5, 5),
        (4, 2020, 4, 1, 0, 0, 0),  # 1 member plus unknown_term_extra of 99
    ],
    "submissions": [
        (submission_id, 100 + submission_id) for submission_id in range(1, 10)
    ],
    "claims": [
        (1, "2020-01-10"),
        (2, "2020-01-31"),
        (3, "2020-01-05"),
        (4, "2020-02-14"),
        (5, "2020-03-09"),
        (6, "2020-03-12"),
        (7, "2020-04-02"),
        (8, None),
    ],
    "payment_requests": [
        (11, 1, 1, "2020-01-25"),
        (12, 1, 1, "2020-03-05"),  # a later check
        (21, 2, 2, None),  # unpaid
        (22, 2, 2, "2020-03-01"),  # period 3 after only 30 days
        (31, 3, 1, "2020-03-20"),
        (31, 3, 1, "2020-03-20"),  # duplicate, so the claim has weight 2
        (41, 4, 1, "2020-03-02"),  # a January policy counted against February's lives
        (51, 5, 3, "2020-02-20"),  # period 0
        (61, 6, 3, "2020-04-03"),  # wins the tie-break
        (62, 6, 3, "2020-04-03"),
        (71, 7, 4, "2020-04-30"),
        (81, 8, 1, "2020-02-02"),  # no incurred date
        (91, 9, 1, "2020-02-03"),  # no claim
        (111, 11, 1, "2020-02-04"),  # no submission
    ],
}

# Synthetic feed lines, many deliberately malformed, mapped to their expected status.
FEED_LINES = {
    "3-2025,41,12,7,15": "accepted",
    " 03-2025 , 041 ,, -7 ,   ": "accepted",
    "12-0001,999999999,-999999999,0,-0": "accepted",
    "0-2025,1,2,3,4": "bad_month",
    "13-2025,1,2,3,4": "bad_month",
    "3-0000,1,2,3,4": "bad_month",
    "month,tier1,tier2,tier3,tier4": "malformed",
    "3-2025,1,2,3": "malformed",
    "3-2025,1,2,3,4,": "malformed",
    "3-2025,1,2,3,4\n": "malformed",
    "3-2025,\t1,2,3,4": "malformed",
    "3 -2025,1,2,3,4": "malformed",
    "3-2025,1 1,2,3,4": "malformed",
    "3-2025,-,2,3,4": "malformed",
    "3-2025,+1,2,3,4": "malformed",
    "3-2025,1.5,2,3,4": "malformed",
    "3-2025,1234567890,2,3,4": "malformed",
    '3-2025,"1,044",2,3': "malformed",
    "3-2025,４１,2,3,4": "malformed",
    "3/2025;1;2;3;4": "malformed",
    "003-2025,1,2,3,4": "malformed",
    "3-2025" + ("," + " " * 3000) * 4 + "x": "malformed",
    "": "malformed",
    None: "malformed",
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, cycles, orphaned keys and boundary dates."""
    rng = random.Random(seed)

    def maybe_null(value, probability=0.07):
        return None if rng.random() < probability else value

    def random_timestamp(day: date, min_days: int, max_days: int) -> datetime:
        day += timedelta(days=rng.randint(min_days, max_days))
        if rng.random() < 0.2:
            day = day.replace(day=rng.choice([1, 15]))
        return datetime(day.year, day.month, day.day, rng.choice([0, 0, 0, 9, 23]))

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 6)
        return rng.sample(rows, len(rows))

    def random_policy_id():
        return maybe_null(rng.choice([1, rng.randint(1, 42), rng.randint(1, 42)]))

    prior_policy_ids = {policy_id: policy_id - 1 for policy_id in range(2, 20)}
    prior_policy_ids |= {
        20: 20,
        21: 20,
        22: 24,
        23: 25,
        24: 23,
        25: 24,
        26: 99,
        27: 99,
        28: 5,
        29: 40,
    }
    segments = [
        "services",
        " Services",
        "SERVICES ",
        "retail",
        "all",
        "unknown",
        "",
        " ",
        None,
    ]
    policies, reports = [], []
    for policy_id in range(1, 41):
        start = random_timestamp(date(2023, 1, 1), 0, 1150).date()
        start = rng.choice(
            [start, start.replace(day=1), start.replace(day=1) - timedelta(days=1)]
        )
        term_months = rng.choice([12, 12, 12, 1, 6, 24, 0, -2, None])
        policies.append(
            (
                policy_id,
                maybe_null(start),
                term_months,
                rng.choice(segments),
                prior_policy_ids.get(policy_id),
            )
        )
        for month_offset in rng.choices(range(-1, 15), k=rng.choice([0, 3, 14, 14])):
            year, month = divmod(start.year * 12 + start.month - 1 + month_offset, 12)
            tiers = [maybe_null(rng.randint(-3, 60), 0.04) for _ in range(4)]
            if policy_id % 13 == 0:
                tiers[3] = None
            if policy_id % 11 == 0:
                tiers[0] = -900
            received_at = random_timestamp(date(year, month + 1, 1), 0, 400)
            year_month = rng.choices(
                [(year, month + 1), (year, 13), (0, 0), (None, 1)], [20, 1, 1, 1]
            )
            reports.append(
                (maybe_null(policy_id, 0.03), *year_month[0], *tiers, received_at)
            )
    last_day = datetime(2025, 12, 31)
    reports += [
        (41, 2024, 5, 1, 2, 3, 4, last_day),
        (7, 9999, 12, 1, 2, 3, 4, last_day),
    ]
    reports += [
        (8, 10000, 1, 1, 2, 3, 4, last_day),
        (9, 2024, 6, *[2**31 - 1] * 4, last_day),
    ]

    amounts = [
        Decimal(text) for text in ("100.00", "100.00", "0.01", "0", "-20.50", "9876.54")
    ]
    submissions, claims, payments = [], [], []
    for submission_id in range(1, 401):
        incurred_date = random_timestamp(date(2022, 6, 1), 0, 1350).date()
        if submission_id % 23:
            participant_id = maybe_null(rng.choice([1, rng.randint(1, 60)]))
            channel = rng.choice(["mail", " Mail", "portal", "", None])
            submissions.append(
                (
                    submission_id,
                    participant_id,
                    channel,
                    maybe_null(random_timestamp(incurred_date, -40, 90)),
                )
            )
        if submission_id % 29:
            claim_type = rng.choice(
                ["surgery", "SURGERY ", "pharmacy", "all", "", None]
            )
            claims.append(
                (
                    submission_id,
                    maybe_null(incurred_date),
                    claim_type,
                    maybe_null('a "note",\n確認', 0.8),
                )
            )
        base_check_date = random_timestamp(
            incurred_date, *rng.choices([(0, 120), (-90, 0), (780, 920)], [8, 1, 1])[0]
        )
        for _ in range(120 if submission_id == 3 else rng.choice([0, 1, 2, 4])):
            check_date = rng.choice(
                [base_check_date, random_timestamp(base_check_date.date(), 0, 70)]
            )
            recorded_at = check_date + timedelta(
                hours=rng.choice([-30, 5, 168, 169, 7000])
            )
            request_id = submission_id * 10 + rng.randint(
                0, 40 if submission_id == 3 else 2
            )
            row = (
                request_id,
                maybe_null(submission_id, 0.02),
                random_policy_id(),
                maybe_null(check_date),
            )
            payments.append((*row, maybe_null(rng.choice(amounts)), recorded_at))
    submissions.append((500, 1, "fax", datetime(2023, 1, 1)))
    claims.append((500, date(1900, 1, 1), "therapy", None))
    payments.append(
        (5000, 500, 1, datetime(2023, 2, 1), amounts[0], datetime(2023, 2, 1))
    )

    changes = []
    request_ids = [row[0] for row in rng.sample(payments, 70)] + [9001, 9002, 9003]
    for change_id in rng.sample(range(1, 1000), 150):
        check_date = maybe_null(random_timestamp(date(2022, 1, 1), 0, 1500))
        row = (
            maybe_null(rng.randint(1, 410)),
            random_policy_id(),
            check_date,
            maybe_null(rng.choice(amounts)),
        )
        recorded_at = random_timestamp(date(2026, 1, 16), 0, 9)
        changes.append(
            (
                change_id,
                rng.choice("IUUDDd"),
                rng.choice(request_ids),
                *row,
                recorded_at,
            )
        )

    valid_lines = [
        f"{rng.randint(1, 4)}-2024,{rng.randint(0, 99)},2,,4" for _ in range(120)
    ]
    feed = [
        (
            line_number,
            random_policy_id(),
            text,
            random_timestamp(date(2026, 1, 16), 0, 1),
        )
        for line_number, text in enumerate([*FEED_LINES, *valid_lines])
    ]
    saved_queries = [
        (1, 51, "everything", None, None, None),
        (2, 51, "one trade", " SERVICES", None, None),
        (3, None, "blank filter", " ", date(2024, 1, 1), None),
        (4, 52, "two bounds", "", date(2023, 6, 1), date(2025, 1, 1)),
        (5, 52, "no list", None, None, None),
        (6, 52, "a trade with an odd name", "unknown", None, None),
    ]
    scopes = [(rng.choice([1, 2, 3, 4, 6, 9]), random_policy_id()) for _ in range(250)]
    return {
        "policies": policies,
        "enrollment_reports": with_duplicates(reports),
        "submissions": submissions,
        "claims": claims,
        "payment_requests": with_duplicates(payments),
        "payment_changes": with_duplicates(changes),
        "enrollment_feed": with_duplicates(feed),
        "saved_queries": saved_queries,
        "query_scopes": scopes,
    }
