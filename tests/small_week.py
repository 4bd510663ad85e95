"""Test data small enough to verify by hand. The week ends on 2024-04-03 and spans two quarters."""

from datetime import date

from tests.support import make_review

AS_OF = date(2024, 4, 3)

REVIEWERS = [
    (1, "Ada", True),
    (2, "Bo <b>&", False),
    (3, "Cy", False),
    (4, "Cy", None),
    (5, "Idle", False),
]

REVIEWS = [
    make_review(
        reviewer_id,
        reviewed_at,
        addon_id=addon_id,
        risk=risk,
        points=points,
        remark=remark,
    )
    for reviewer_id, addon_id, reviewed_at, risk, points, remark in (
        (1, 100, "2024-03-27 00:00:00", "10", 10, "first instant of the week"),
        (1, 100, "2024-03-28 12:00:00", "25", 10, "repeated add-on, on a band edge"),
        (
            1,
            101,
            "2024-03-31 23:59:59.999999",
            "75",
            10,
            "previous quarter, on a band edge",
        ),
        (1, 102, "2024-04-01 00:00:00", "90", 10, "first instant of the quarter"),
        (1, 103, "2024-04-02 23:59:59.999999", None, 10, "last instant of the week"),
        (1, 104, "2024-04-03 00:00:00", "5", 10, "just after the week"),
        (2, 100, "2024-03-29 09:00:00", "24.99", 10, "just under a band edge"),
        (2, 105, "2024-03-29 10:00:00", "0.01", 10, None),
        (2, 106, "2024-03-30 09:00:00", "30", 10, None),
        (2, 107, "2024-04-01 09:00:00", "45", 10, None),
        (2, 108, "2024-04-02 09:00:00", "0", 10, "ties with Ada on weekly points"),
        (3, 109, "2024-03-26 23:59:59.999999", "20", 4, "just before the week"),
        (3, 110, "2024-03-27 09:00:00", "20", 4, None),
        (3, 111, "2024-03-28 09:00:00", "20", 4, None),
        (3, 112, "2024-03-29 09:00:00", "20", 4, None),
        (3, 113, "2024-04-01 09:00:00", "20", 4, "only the fourth of the week"),
        (
            4,
            114,
            "2024-04-02 09:00:00",
            "70",
            None,
            "would be a fifth if grouped by name",
        ),
        (99, 115, "2024-04-02 09:00:00", "200", 4, "no account"),
        (3, 116, "2024-06-30 23:59:59.999999", "1", 4, "last instant of the quarter"),
        (3, 117, "2024-07-01 00:00:00", "1", 4, "next quarter"),
    )
]

EXPECTED_REPORT = """\
<style></style>
<h1>Weekly Add-on Reviews Report</h1>
<h2>2024-03-27 &ndash; 2024-04-03</h2>
<h3>Weekly Contributions, 5 Reviews or More</h3><table>
<tr><th>Name</th><th>Staff</th><th>Total Risk</th><th>Average Risk</th><th>Points</th>\
<th>Add-ons Reviewed</th></tr>
<tr><td>Ada</td><td>true</td><td>200.00</td><td>50.00</td><td>50</td><td>5</td></tr>
<tr><td>Bo &lt;b&gt;&amp;</td><td>false</td><td>100.00</td><td>20.00</td><td>50</td><td>5</td></tr>
</table>
<h3>Volunteer Contribution Ratio</h3><table>
<tr><th>Group</th><th>Total Risk</th><th>Average Risk</th><th>Add-ons Reviewed</th></tr>
<tr><td>Staff</td><td>200.00</td><td>50.00</td><td>5</td></tr>
<tr><td>Volunteers</td><td>250.00</td><td>25.00</td><td>10</td></tr>
</table>
<h3>Risk Profiles Reviewed</h3><table>
<tr><th>Risk Category</th><th>All Reviewers</th><th>Volunteers</th></tr>
<tr><td>unscored</td><td>1</td><td>0</td></tr>
<tr><td>low</td><td>8</td><td>7</td></tr>
<tr><td>medium</td><td>4</td><td>3</td></tr>
<tr><td>high</td><td>2</td><td>0</td></tr>
</table>
<h3>Quarterly contributions (2024-04-01 &ndash; 2024-06-30)</h3><table>
<tr><th>Name</th><th>Points</th><th>Add-ons Reviewed</th></tr>
<tr><td>Ada</td><td>30</td><td>3</td></tr>
<tr><td>Bo &lt;b&gt;&amp;</td><td>20</td><td>2</td></tr>
<tr><td>Cy</td><td>8</td><td>2</td></tr>
<tr><td>Cy</td><td>0</td><td>1</td></tr>
</table>
"""
