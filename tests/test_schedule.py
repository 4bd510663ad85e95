from datetime import date
from pathlib import Path

import pytest

from review_ledger.maintenance.schedule import read_current_reviews, run_scheduled
from review_ledger.sources.documents import list_published_dates, read_reports
from review_ledger.sources.store import TableStore
from review_ledger.sources.tables import InputTables
from tests.support import (
    make_change,
    make_review,
    collect_sorted_rows,
    stop_at_commit,
    write_tables,
)

FIRST = date(2024, 7, 10)
SECOND = date(2024, 7, 20)
COLUMNS = ("review_id", "review_month", "points")


@pytest.fixture
def tables(spark, tmp_path):
    reviews = [
        make_review(1, "2024-01-05", review_id=1),
        make_review(1, "2024-07-05", review_id=2, points=2),
        make_review(2, "2024-07-05", review_id=3, points=4),
        make_review(1, "2024-07-05", review_id=4, recorded_at="2024-07-10"),
    ]
    changes = [
        make_change(1, 4, reviewed_at="2024-07-06", points=8, changed_at="2024-07-09"),
        make_change(2, 1, reviewed_at="2024-07-07", points=16, changed_at="2024-07-10"),
        make_change(3, 2, "delete"),
    ]
    input_dir = write_tables(
        tmp_path / "tables",
        reviews=reviews,
        reviewers=[(1, "Ada", True)],
        review_changes=changes * 2,
        reviewer_changes=[(1, 2, "2024-07-12", "Bo", False)],
    )
    return InputTables(spark, input_dir)


def standings(html):
    return html.split("</th></tr>\n")[-1].removesuffix("</table>\n").splitlines()


@pytest.mark.usefixtures("either_join")
def test_scheduled_runs_are_point_in_time_correct(spark, tables, tmp_path, path):
    store_path = str(tmp_path / "store")
    run_scheduled(tables, store_path, FIRST, path)
    first_run_rows = [
        (1, "2024-01", 1),
        (2, "2024-07", 2),
        (3, "2024-07", 4),
        (4, "2024-07", 8),
    ]
    assert (
        collect_sorted_rows(read_current_reviews(spark, store_path), *COLUMNS)
        == first_run_rows
    )

    for after_commit in (False, True):
        with stop_at_commit(after=after_commit):
            run_scheduled(tables, store_path, SECOND, path)
    assert list_published_dates(spark, path) == [FIRST]
    for run_date in (SECOND, FIRST):
        run_scheduled(tables, store_path, run_date, path)

    assert collect_sorted_rows(read_current_reviews(spark, store_path), *COLUMNS) == [
        (1, "2024-07", 16),
        *first_run_rows[2:],
    ]
    assert [
        standings(html) for _, html in collect_sorted_rows(read_reports(spark, path))
    ] == [
        ["<tr><td>Ada</td><td>10</td><td>2</td></tr>"],
        [
            "<tr><td>Ada</td><td>24</td><td>2</td></tr>",
            "<tr><td>Bo</td><td>4</td><td>1</td></tr>",
        ],
    ]


def test_report_prunes_store_partitions_by_month(spark, tables, tmp_path, path):
    store_path = str(tmp_path / "store")
    run_scheduled(tables, store_path, FIRST, path)
    run_scheduled(tables, store_path, SECOND, path)
    january_files = list(Path(store_path).glob("**/review_month=2024-01/part-*"))
    assert len(january_files) == 2
    # Corrupt the January row version and its retraction so that any run that reads either fails.
    for file in january_files:
        file.write_bytes(b"spoilt")
    run_scheduled(tables, store_path, SECOND, path)


def test_rejects_run_date_before_store_watermark(spark, tables, tmp_path, path):
    TableStore(spark, str(tmp_path / "store")).commit(
        loaded_until="2024-07-20T00:00:00"
    )
    with pytest.raises(ValueError, match="loaded beyond 2024-07-10"):
        run_scheduled(tables, str(tmp_path / "store"), FIRST, path)
