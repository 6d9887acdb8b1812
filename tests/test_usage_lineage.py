"""Licence bands, session pairing and peak concurrency (against brute force), and rule classifiers."""

import datetime as dt
import itertools

from tallyspark.plans import lineage, usage

from conftest import make

AS_OF = dt.date(2026, 7, 1)


def test_recency_bands_and_unused(spark):
    idle = [30, 31, 60, 61, 90, 91]
    users = make(spark, "erp_users", [dict(user_id=i, user_code=f"U{i}", license_code=code, superuser="N",
                                           locked="N", created=AS_OF, last_login=AS_OF - dt.timedelta(days=d))
                                      for i, (d, code) in enumerate(zip(idle, ["S", "H", "x", "y", None, "s"]))])
    got = sorted((r.band, r.license, r.users) for r in usage.user_activity_buckets(users, AS_OF).collect())
    assert got == [("Activo (0-30 días)", "Professional", 1), ("Bajo uso (61-90 días)", "Otro", 2),
                   ("Inactivo (+90 días)", "Otro", 1), ("Moderado (31-60 días)", "Limited", 1),
                   ("Moderado (31-60 días)", "Otro", 1)]
    assert [r.user_code for r in usage.unused_licenses(users, AS_OF).collect()] == ["U5"]
    summary = {r.license_code: r.license for r in usage.license_summary(users).collect()}
    assert summary["S"] == "Professional (Completa)" and summary["x"] == "Otro" and summary["y"] == "Otro"


def _events():
    # Made-up client log: overlapping logins of one user, a logout at the same instant as a login,
    # an exact repeat, a session over midnight, a failed login, an unknown user, and a day ending in a
    # login that the next day's first event (another login) leaves open.
    t = dt.datetime(2026, 5, 4, 8, 0)
    m = dt.timedelta(minutes=1)
    rows = [("A", "L", t), ("A", "L", t + 30 * m), ("A", "O", t + 60 * m), ("A", "O", t + 60 * m),
            ("B", "L", t + 10 * m), ("B", "F", t + 20 * m), ("B", "O", t + 40 * m), ("B", "L", t + 40 * m),
            ("C", "L", t + 15 * 60 * m), ("C", "O", t + 17 * 60 * m), ("Z", "L", t),
            ("D", "L", t + 14 * 60 * m), ("D", "L", t + 25 * 60 * m), ("D", "O", t + 26 * 60 * m)]
    return [dict(user_code=u, action=a, session_ts=ts, session_date=ts.date(), workstation="W") for u, a, ts in rows]


def _brute_sessions(rows):
    out = []
    rows = sorted({tuple(sorted(r.items())) for r in rows})
    rows = [dict(r) for r in rows if dict(r)["action"] in ("L", "O")]
    for user, evs in itertools.groupby(sorted(rows, key=lambda r: (r["user_code"], r["session_ts"],
                                                                     r["action"] != "L")), key=lambda r: r["user_code"]):
        evs = list(evs)
        for i, e in enumerate(evs):
            if e["action"] == "L":
                nxt = evs[i + 1] if i + 1 < len(evs) else None
                end = nxt["session_ts"] if nxt and nxt["action"] == "O" else None
                out.append((user, e["session_ts"], end))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    rows = _events()
    got = sorted((r.user_code, r.start, r.end) for r in usage.login_sessions(make(spark, "login_log", rows)).collect())
    assert got == _brute_sessions(rows)


def test_peak_concurrency_matches_brute_force(spark):
    rows = _events()
    users = make(spark, "erp_users", [dict(user_id=i, user_code=u, license_code="S", superuser="N", locked="N",
                                           created=AS_OF) for i, u in enumerate("ABC")])
    got = {(r.day, r.license): r.peak for r in
           usage.peak_concurrent_users(make(spark, "login_log", rows), users).collect()}
    sessions = [(u, s, e or dt.datetime.combine(s.date() + dt.timedelta(days=1), dt.time())) for u, s, e in
                _brute_sessions(rows) if u in "ABC"]
    expected = {}
    for day in {s.date() for _, s, _ in sessions}:
        starts = [s for _, s, _ in sessions if s.date() == day]
        expected[(day, "Professional")] = max(len({u for u, s, e in sessions if s.date() == day and s <= x < e})
                                              for x in starts)
    assert got == expected


def test_saved_query_rules(spark):
    objs = make(spark, "catalog_objects", [
        dict(object_id=1, object_kind="QUERY", object_name="a", category_name="IT_Consultas",
             object_text='SELECT * FROM "OITM" T0 JOIN OINV T1', created_at=dt.datetime(2024, 1, 1),
             updated_at=dt.datetime(2024, 1, 1)),
        dict(object_id=2, object_kind="QUERY", object_name="b", category_name="Alertas",
             object_text="-- SOPORTE\nselect 1", created_at=dt.datetime(2024, 1, 1), updated_at=dt.datetime(2024, 1, 1)),
        dict(object_id=3, object_kind="QUERY", object_name="c", category_name="Alertas", object_text="select * from oinv",
             created_at=dt.datetime(2024, 1, 1), updated_at=dt.datetime(2024, 1, 1)),
        dict(object_id=4, object_kind="QUERY", object_name="d", category_name="Alertas", object_text=None,
             created_at=dt.datetime(2024, 1, 1), updated_at=dt.datetime(2024, 1, 1)),
        dict(object_id=5, object_kind="QUERY", object_name="e", category_name="Alertas", object_text="OINV",
             created_at=dt.datetime(2023, 2, 28), updated_at=dt.datetime(2024, 1, 1))])
    got = {r.object_id: r.area for r in lineage.classify_saved_queries(objs).collect()}
    assert got == {1: "Ventas", 2: "Compras", 3: "Otros", 4: "Otros"}


def test_view_without_tables(spark):
    ts = dt.datetime(2024, 1, 1)
    objs = make(spark, "catalog_objects", [
        dict(object_id=1, object_kind="VIEW", schema_name="S", object_name="SB1_VIEW_A", created_at=ts, updated_at=ts,
             dependencies=[dict(base_schema="S", base_name="SB1_VIEW_B", base_type="VIEW")]),
        dict(object_id=2, object_kind="VIEW", schema_name="S", object_name="SB1_VIEW_B", created_at=ts, updated_at=ts,
             dependencies=[dict(base_schema="S", base_name="OWOR", base_type="TABLE"),
                           dict(base_schema="S", base_name="BEAS_FTPOS", base_type="TABLE"),
                           dict(base_schema="S", base_name="SB1_VIEW_A", base_type="VIEW")])])
    got = {r.object_id: (r.tables, r.table_count, r.area) for r in lineage.view_lineage(objs, "S").collect()}
    assert got == {1: (None, 0, "Otros"), 2: ("BEAS_FTPOS, OWOR", 2, "BEAS Manufacturing")}
    closure = sorted(tuple(r) for r in lineage.view_dependency_closure(objs).collect())
    assert closure == [(1, "SB1_VIEW_A", "BEAS_FTPOS", 1), (1, "SB1_VIEW_A", "OWOR", 1),
                       (2, "SB1_VIEW_B", "BEAS_FTPOS", 0), (2, "SB1_VIEW_B", "OWOR", 0)]
