"""Small random tables with many ties and edge cases, satisfying only their key constraints.

All names, remarks and malformed lines are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta

TEXTS = (
    None,
    "",
    "NULL",
    " padded ",
    "Ada",
    "Ada",
    '"quoted',
    "<b>&amp;</b>",
    "</td></tr></table></h3>",
    "tab\tand\nnewline\r",
    "back\\slash\\n",
    "\0nul $1 %s",
    "é é \U0001f600  ",
)
RISKS = (
    None,
    "-1.00",
    "-0.01",
    "0",
    "0.01",
    "24.99",
    "25",
    "75",
    "149.99",
    "150",
    "9999999999.99",
)
POINTS = (None, -10, 0, 4, 4, 10, 2**40)
REPORT_DATES = (
    "1970-01-05",
    "2023-06-28",
    "2024-01-01",
    "2024-01-03",
    "2024-03-01",
    "2024-03-07",
    "2024-03-13",
    "2024-03-31",
    "2024-04-01",
    "2024-04-02",
    "2024-04-03",
    "2024-04-10",
    "2024-07-01",
)

# Reviews cluster around these timestamps: year and quarter boundaries, a leap day, a daylight
# saving time gap, and report week boundaries.
_BASE_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "1970-01-01",
        "2023-12-25",
        "2024-01-01",
        "2024-02-29",
        "2024-03-07",
        "2024-03-10 02:30",
        "2024-03-25",
        "2024-03-27",
        "2024-04-01",
        "2024-04-03",
        "2024-07-01",
    )
]
_TIMESTAMP_OFFSETS = [
    timedelta(seconds=s)
    for s in (0, 0, -1e-6, 1e-6, 30, 60, 60.000001, 120, -3600, 86400)
]
_RECORDING_DELAYS = [
    timedelta(hours=hours, microseconds=microseconds)
    for hours, microseconds in ((0, 0), (-1, 0), (72, 0), (72, 1), (999, 0))
]

# Malformed and borderline valid values, keyed by cell index in a dump line.
_EDGE_CASE_CELLS = {
    1: (
        "",
        "NULL",
        "+7",
        " 7",
        "7\n",
        "٧",
        "007",
        "9223372036854775807",
        "9223372036854775808",
    ),
    2: ("", "1.0", "-0", "-9223372036854775808", "-9223372036854775809"),
    4: (
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01T00:00:00",
        "2024-01-01",
        "2024-01-01 00:00:00.",
        "2024-01-01 00:00:00.5",
        "2024-01-01 00:00:00.1234567",
    ),
    5: ("12,50", "1.234", ".5", "5.", "1e2", "12345678901", "1234567890.1", "-0.00"),
}


def generate_edge_case_tables(seed=1):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return choice(_BASE_TIMESTAMPS) + choice(_TIMESTAMP_OFFSETS)

    def random_review_values():
        reviewer_id = choice((1, rng.randint(-1, 8), choice((None, *range(32)))))
        addon_id = choice(
            (100, rng.randint(100, 104), choice((None, *range(100, 140))))
        )
        reviewed_at = random_timestamp() if rng.random() > 0.03 else None
        return reviewer_id, addon_id, reviewed_at, choice(RISKS), choice(POINTS)

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    review_values = [random_review_values() for _ in range(900)]
    review_values += [
        (r, a, random_timestamp(), risk, points)
        for r, a, _, risk, points in review_values[:6] * 40
    ]
    reviews = [
        (
            review_id,
            *values,
            (values[2] or random_timestamp()) + choice(_RECORDING_DELAYS),
            choice(TEXTS),
        )
        for review_id, values in enumerate(
            with_duplicates(review_values), start=2**20 - 700
        )
    ]
    changed_ids = [row[0] for row in rng.sample(reviews, 120)] + [-5, 0, 2**62]
    change_types = ("insert", "update", "delete", "DELETE")
    staff_flags = (True, False, False, None)
    return {
        "reviews": reviews,
        "reviewers": [
            (n, choice(TEXTS), choice(staff_flags)) for n in (*range(-1, 29), 77)
        ],
        "addons": [
            (
                n,
                choice(TEXTS),
                choice(("theme", "Theme", "extension", "unknown", None)),
                choice((None, 0, 5, 2**62)),
                choice((None, [], ["tabs", "tabs", None])),
            )
            for n in (*range(100, 135), 777)
        ],
        "review_changes": with_duplicates(
            [
                (
                    n,
                    choice(changed_ids),
                    choice(change_types),
                    random_timestamp(),
                    *random_review_values(),
                )
                for n in range(-9, 300)
            ]
        ),
        "reviewer_changes": with_duplicates(
            [
                (
                    n,
                    choice((1, 2, rng.randint(0, 40))),
                    random_timestamp(),
                    choice(TEXTS),
                    choice(staff_flags),
                )
                for n in range(200)
            ]
        ),
        "export_lines": with_duplicates(
            [
                (
                    file_id,
                    line_no,
                    _generate_dump_line(
                        rng, choice(reviews[:150]), random_review_values()
                    ),
                )
                for file_id, line_nos in enumerate(
                    ([1], [2], range(1, 200), range(1, 9000, 30))
                )
                for line_no in line_nos
            ]
        ),
        "report_runs": [
            (
                run_id,
                date.fromisoformat(day),
                datetime.fromisoformat(day) + choice(_RECORDING_DELAYS),
            )
            for run_id, day in enumerate(with_duplicates(list(REPORT_DATES)))
        ],
        "risk_bands": [
            (n, choice("ab"), n % 3, f"band {n % 4}", choice(RISKS), choice(RISKS))
            for n in range(14)
        ]
        + [(99, "open", 1, "everything", None, None)],
    }


def _generate_dump_line(rng, stored_review, other_values):
    review_id = rng.choice((stored_review[0],) * 5 + (12,))
    values = rng.choice((stored_review[1:6], stored_review[1:6], other_values))
    texts = [text for text in TEXTS if "\t" not in (text or "")]
    row = (rng.choice(texts), review_id, *values, rng.choice(texts))
    cells = ["NULL" if value is None else str(value) for value in row]
    if rng.random() < 0.4:
        index = rng.choice(list(_EDGE_CASE_CELLS))
        cells[index] = rng.choice(_EDGE_CASE_CELLS[index])
    return "\t".join(rng.choice([cells] * 12 + [[], cells[:-1], [*cells, ""]]))
