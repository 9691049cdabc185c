"""Current-state tables: late versions, replays, empty feeds, and a constant number of stored versions."""

from __future__ import annotations

import datetime as dt
import os

from fleetstats.operators.tickets import TICKET_COLUMNS, current_state
from fleetstats.schemas import ALERT_TICKET
from fleetstats.sinks.versioned import VersionedTable

T = dt.datetime
RAISED = ("T1", T(2026, 1, 1), T(2026, 1, 1, 1), "H1", "cpu_high", "P1", "pending", None)
RESOLVED = ("T1", T(2026, 1, 1), T(2026, 1, 1, 2), "H1", "cpu_high", "P1", "resolved", 60)
OTHER = ("T0000090001", T(2026, 1, 1), T(2026, 1, 1, 1), "H2", "disk_full", "P2", "pending", None)


def versions(spark, *rows):
    return spark.createDataFrame(list(rows), ALERT_TICKET).select(*TICKET_COLUMNS)


def state(table):
    return sorted((r.ticket_id, r.status) for r in table.read().collect())


def test_late_versions_change_nothing_and_two_versions_stay(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "state-late"))
    for rows in ([RAISED, OTHER], [RESOLVED], [RAISED], [OTHER], [RAISED]):
        table.upsert(versions(spark, *rows), current_state)
    assert state(table) == [("T0000090001", "pending"), ("T1", "resolved")]
    assert sorted(table.slots()) == [3, 4]


def test_replaying_a_version_is_idempotent(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "state-replay"))
    table.upsert(versions(spark, RAISED), current_state, version=0)
    for _ in range(2):
        table.upsert(versions(spark, RESOLVED), current_state, version=3)
        assert state(table) == [("T1", "resolved")]
    assert sorted(table.slots()) == [0, 3]


def test_an_empty_feed_gives_an_empty_table(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "state-empty"))
    found = table.upsert(versions(spark), current_state)
    assert found.columns == TICKET_COLUMNS and found.count() == 0
    assert table.upsert(versions(spark, OTHER), current_state).count() == 1
