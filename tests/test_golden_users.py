"""Hand-sized ingest case: seven users in one response, then user 2 again.

The responses below are made up for the test."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from ledgerline.plans import users as U
from ledgerline.sinks.store import TableStore

PEOPLE = [
    (1, "Ana", "Silva", 28, "female", "Engineering"),
    (2, "Bruno", "Costa", 40, "male", "Technology"),
    (3, "Carla", "Dias", 39, "Female", "Security"),
    (4, "Davi", "Rocha", None, "male", "IT"),
    (5, "Eva", "Lima", 52, None, "Sales"),
    (6, "Fabio", None, 33, "male", None),
    (7, "Gil", "Reis", 45, "male", "engineering"),
]


def user(uid, first, last, age, gender, dept, **drop):
    u = {"id": uid, "firstName": first, "lastName": last, "maidenName": "", "age": age,
         "gender": gender, "email": f"u{uid}@example.org", "phone": "+1 555-0100",
         "username": f"u{uid}", "birthDate": "1990-1-1",
         "company": {"department": dept, "name": f"Company {uid}", "title": "Analyst",
                     "address": {"city": "X", "postalCode": "1"}}}
    for k in drop:
        u.pop(k)
    return u


def response(rid, ts, users, status=200, extra=None):
    body = {"users": users, "total": len(users), "skip": 0, "limit": 30} if users is not None else \
        {"total": 0, "skip": 0, "limit": 30}
    if extra:
        body.update(extra)
    return (rid, datetime.fromisoformat(ts), "/users?limit=30&skip=0", status, json.dumps(body))


def frame(spark, rows):
    return spark.createDataFrame(
        rows, "response_id BIGINT, fetched_at TIMESTAMP, endpoint STRING, status_code INT, body STRING")


def indicators(store):
    return {r.nm_indicador: r.vlr_indicador for r in U.refresh_indicators(store).collect()}


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def test_batch_one_then_reload_of_user_two(spark, store):
    U.ingest(spark, frame(spark, [response(1, "2024-01-02 10:00:00", [user(*p) for p in PEOPLE])]), store)
    assert store.read(U.USERS).count() == 7
    assert sorted(r.id for r in store.read(U.COMPANIES).collect()) == list(range(1, 8))
    assert indicators(store) == {"media_idade": 39.5, "percentual_mulheres": 28.57,
                                 "percentual_ti_menos_40": 40.0, "total_departamentos_unicos": 6.0}
    nome = {r.id: r.nome for r in store.read(U.USERS).collect()}
    assert nome[6] == "Fabio None"

    again = user(2, "Bruno", "Costa", 35, "male", "Technology")
    U.ingest(spark, frame(spark, [response(2, "2024-01-03 10:00:00", [again])]), store)
    users = {r.id: r for r in store.read(U.USERS).collect()}
    assert len(users) == 7 and users[2].idade == 35
    assert sorted(r.id for r in store.read(U.COMPANIES).collect()) == list(range(1, 9))
    assert indicators(store) == {"media_idade": 38.67, "percentual_mulheres": 28.57,
                                 "percentual_ti_menos_40": 66.67, "total_departamentos_unicos": 6.0}


def test_empty_tables_give_null_indicators(spark, store):
    U.ingest(spark, frame(spark, [response(1, "2024-01-02 10:00:00", None)]), store)
    assert indicators(store) == {"media_idade": None, "percentual_mulheres": None,
                                 "percentual_ti_menos_40": None, "total_departamentos_unicos": 0.0}


@pytest.mark.parametrize("broken,reason", [
    (user(8, "Hana", "Sato", 30, "female", "IT", email=True), "missing_key"),
    ({**user(8, "Hana", "Sato", 30, "female", "IT"), "id": None}, "null_id"),
    ({**user(8, "Hana", "Sato", 30, "female", "IT"), "company": None}, "null_company"),
])
def test_one_bad_element_rejects_the_whole_response(spark, store, broken, reason):
    good = [user(*p) for p in PEOPLE[:3]]
    U.ingest(spark, frame(spark, [response(1, "2024-01-02 10:00:00", good + [broken])]), store)
    assert store.read(U.USERS).count() == 0
    assert store.read(U.COMPANIES).count() == 0
    quarantined = store.read(U.QUARANTINE).collect()
    assert [r.reasons for r in quarantined] == [[reason]]


def test_status_and_truncated_bodies_are_rejected(spark):
    rows = [response(1, "2024-01-02 10:00:00", [user(*PEOPLE[0])]),
            (2, datetime(2024, 1, 2), "/users", 429, '{"message": "Too many requests"}'),
            (3, datetime(2024, 1, 2), "/users", 200, '{"users": [{"id": 1, "firstNa'),
            response(4, "2024-01-02 11:00:00", None)]
    checked = U.checked_responses(frame(spark, rows))
    got = {r.response_id: (r.reasons, r.accepted) for r in checked.collect()}
    assert got == {1: ([], True), 2: (["bad_status"], False), 3: (["unparseable"], False),
                   4: ([], True)}


def test_landing_order_does_not_change_the_users_table(spark, tmp_path):
    older = response(1, "2024-01-02 10:00:00", [user(2, "Bruno", "Costa", 40, "male", "Technology")])
    newer = response(2, "2024-01-05 10:00:00", [user(2, "Bruno", "Costa", 41, "male", "Technology")])
    tables = []
    for i, order in enumerate(([older, newer], [newer, older])):
        store = TableStore(spark, str(tmp_path / f"s{i}"))
        for r in order:
            U.ingest(spark, frame(spark, [r]), store)
        tables.append([tuple(r) for r in store.read(U.USERS).select(*U.USER_COLUMNS).collect()])
    assert tables[0] == tables[1] and tables[0][0][3] == 41


def test_copies_of_one_landing_count_once(spark, store):
    r = response(1, "2024-01-02 10:00:00", [user(*p) for p in PEOPLE])
    U.ingest(spark, frame(spark, [r, r]), store)
    assert store.read(U.COMPANIES).count() == 7


def test_replayed_micro_batch_changes_nothing(spark, tmp_path):
    from ledgerline.streaming.users import process_batch
    store = TableStore(spark, str(tmp_path / "s"))
    first = frame(spark, [response(5, "2024-01-05 10:00:00", [user(*p) for p in PEOPLE[:4]])])
    late = frame(spark, [response(3, "2024-01-02 10:00:00", [user(2, "Bruno", "Costa", 99, "male", "Technology")])])
    process_batch(store, first, 0)
    process_batch(store, late, 1)
    before = sorted(tuple(r) for r in store.read(U.COMPANIES).select(*U.COMPANY_COLUMNS).collect())
    process_batch(store, late, 1)  # the same batch again, as after a failure
    after = sorted(tuple(r) for r in store.read(U.COMPANIES).select(*U.COMPANY_COLUMNS).collect())
    assert before == after and [r[0] for r in after] == [1, 2, 3, 4, 5]
    # The late landing is older than the stored element of user 2: it does not win.
    ages = {r.id: r.idade for r in store.read(U.USERS).collect()}
    assert ages[2] == 40


def test_loaded_tables_keep_their_constraints(spark, store):
    from ledgerline.operators.constraints import key_violations, orphans
    again = user(2, "Bruno", "Costa", 35, "male", "Technology")
    U.ingest(spark, frame(spark, [response(1, "2024-01-02 10:00:00", [user(*p) for p in PEOPLE])]), store)
    U.ingest(spark, frame(spark, [response(2, "2024-01-03 10:00:00", [again])]), store)
    users, companies = store.read(U.USERS), store.read(U.COMPANIES)
    assert key_violations(users, ["id"]).count() == 0
    assert key_violations(companies, ["id"]).count() == 0
    assert orphans(companies, "usuario_id", users, "id").count() == 0
    # A company row pointing at an unknown user is reported.
    stray = spark.createDataFrame([(99, 404, "X", "Y", "Z", 0, 0)], companies.schema)
    assert [r.usuario_id for r in orphans(companies.unionByName(stray), "usuario_id", users, "id").collect()] == [404]
    dup = users.unionByName(users.where("id = 1"))
    assert [(r.id, r.rows, r.problem) for r in key_violations(dup, ["id"]).collect()] == [(1, 2, "repeated_key")]
