"""Jobs over the landed test tables against plain-Python statements of their results."""

from __future__ import annotations

from decimal import Decimal

from staylake.plans import contacts, ingestion, loads, staging
from tests import brute


def test_clean_names_and_guest_identity(spark, sf_small):
    leads = brute.current(brute.table(sf_small, "raw_leads"))
    expected_names, expected_ids = {}, {}
    for r in leads:
        gi = brute.loads(r["guest_information"]) or {}
        first, last = brute.clean_name(gi.get("firstName")), brute.clean_name(gi.get("lastName"))
        email, phone = brute.clean_email(gi.get("email")), brute.clean_phone(gi.get("phoneNumber"))
        expected_names[r["uid"]] = (first, last)
        expected_ids[r["uid"]] = brute.guest_id(email, phone, first, last)
    got = {r.uid: (r.first_name, r.last_name) for r in contacts.clean_names(spark, sf_small).collect()}
    assert got == expected_names
    got_ids = {r.uid: r.guest_id for r in contacts.guest_identity(spark, sf_small).collect()}
    assert got_ids == expected_ids


def test_stg_leads_email_fallback(spark, sf_small):
    msgs = brute.table(sf_small, "raw_messages")
    pattern = brute.re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")
    thread_email, thread_last = {}, {}
    for m in msgs:
        if m["thread_uid"] is None:
            continue
        ts = brute.instant(m["created_utc_date_time"])
        text = (brute.loads(m["content"]) or {}).get("text")
        found = pattern.search(text) if text else None
        if found:
            key = (ts is not None, ts or brute.dt.datetime.min, m["uid"])
            if m["thread_uid"] not in thread_email or key > thread_email[m["thread_uid"]][0]:
                thread_email[m["thread_uid"]] = (key, found.group(0))
        if m["lead_uid"] is not None:
            k = (m["thread_uid"], m["lead_uid"])
            if ts is not None and (k not in thread_last or ts > thread_last[k]):
                thread_last[k] = ts
            thread_last.setdefault(k, None)
    chosen = {}
    for (thread, lead), last in thread_last.items():
        email = thread_email.get(thread, (None, None))[1]
        key = (email is not None, last is not None, last or brute.dt.datetime.min)
        if lead not in chosen or key > chosen[lead][0] or (key == chosen[lead][0] and thread < chosen[lead][1]):
            chosen[lead] = (key, thread, email)
    expected = {}
    for r in brute.current(brute.table(sf_small, "raw_leads")):
        gi = brute.loads(r["guest_information"]) or {}
        raw = gi.get("email")
        if raw is None and r["uid"] in chosen:
            raw = chosen[r["uid"]][2]
        expected[r["uid"]] = brute.clean_email(raw)
    got = {r.lead_id: r.guest_email for r in staging.stg_leads(spark, sf_small).collect()}
    assert got == expected


def _lead_mark(sf):
    times = [brute.instant((brute.loads(r["metadata"]) or {}).get("updatedUtcDateTime"))
             for r in brute.current(brute.table(sf, "raw_leads"))]
    times = [t for t in times if t is not None]
    return max(times) if times else brute.dt.datetime(2020, 1, 1)


def test_hourly_lead_load(spark, sf_small):
    responses = brute.table(sf_small, "api_responses")
    existing = {}
    for r in brute.current(brute.table(sf_small, "raw_leads")):
        a = brute.loads(r["assignee"])
        existing[r["uid"]] = (r["property_uid"], r["status"], a.get("uid") if isinstance(a, dict) else None,
                              brute.instant((brute.loads(r["metadata"]) or {}).get("updatedUtcDateTime")), False)
    if any(r["endpoint"] == "leads" and r["status"] == 429 for r in responses):
        expected = existing
    else:
        mark = _lead_mark(sf_small)
        details = {}
        for r in responses:
            if r["endpoint"] == "lead_detail" and r["status"] == 200 and r["body"] is not None:
                if r["parent_key"] not in details or r["response_id"] > details[r["parent_key"]][0]:
                    details[r["parent_key"]] = (r["response_id"], brute.loads(r["body"]))
        batch = {}
        for resp, pos, rec in brute.records(responses, "leads", "leads"):
            ts = brute.instant((rec.get("metadata") or {}).get("updatedUtcDateTime"))
            if ts is None or ts < mark:
                continue
            asg = rec.get("assignee")
            if isinstance(asg, dict) and asg.get("uid") is None and rec["uid"] in details:
                body = details[rec["uid"]][1]
                detail = body["lead"] if isinstance(body, dict) and "lead" in body else body
                if isinstance(detail, dict) and "assignee" in detail:
                    asg = detail["assignee"]
            key = (ts, resp["response_id"], pos)
            if rec["uid"] not in batch or key > batch[rec["uid"]][0]:
                batch[rec["uid"]] = (key, (rec.get("propertyUid"), rec.get("status"),
                                           asg.get("uid") if isinstance(asg, dict) else None, ts, True))
        expected = dict(existing)
        expected.update({uid: row for uid, (_, row) in batch.items()})
    got = {r.uid: (r.property_uid, r.status, r.assignee_uid, r.updated_at, r.from_batch)
           for r in loads.hourly_lead_load(spark, sf_small).collect()}
    assert got == expected


def test_message_history_load(spark, sf_small):
    since = brute.dt.datetime(2026, 6, 30, 18)
    responses = brute.table(sf_small, "api_responses")
    threads = {}
    for resp, pos, rec in brute.records(responses, "threads", "threads"):
        ts = brute.instant(rec.get("lastUpdateDate"))
        leads = [p for p in rec.get("participants") or [] if p.get("participantType") == "LEAD"]
        if ts is None or ts <= since or not leads:
            continue
        key = (ts, resp["response_id"], pos)
        if rec["uid"] not in threads or key > threads[rec["uid"]][0]:
            threads[rec["uid"]] = (key, leads[0]["participantUid"])
    expected = {}
    for r in brute.current(brute.table(sf_small, "raw_messages"), ("uid", "thread_uid", "lead_uid")):
        expected[(r["uid"], r["thread_uid"], r["lead_uid"])] = (
            r["sender_type"], brute.instant(r["created_utc_date_time"]), False)
    batch = {}
    for resp, pos, rec in brute.records(responses, "messages", "messages"):
        if resp["parent_key"] not in threads:
            continue
        k = (rec.get("uid"), resp["parent_key"], threads[resp["parent_key"]][1])
        order = (resp["response_id"], pos)
        if k not in batch or order > batch[k][0]:
            batch[k] = (order, (rec.get("senderType"), brute.instant(rec.get("createdUtcDateTime")), True))
    expected.update({k: v for k, (_, v) in batch.items()})
    got = {(r.uid, r.thread_uid, r.lead_uid): (r.sender_type, r.created_at, r.from_batch)
           for r in loads.message_history_load(spark, sf_small).collect()}
    assert got == expected


def test_calendar_sync_and_review_sync(spark, sf_small):
    responses = brute.table(sf_small, "api_responses")
    state = brute.table(sf_small, "sync_state")
    props = {r["uid"] for r in brute.table(sf_small, "raw_properties")}
    skipped = {s["property_uid"] for s in state if s["feed"] == "calendar" and s["last_synced"] == "2026-07-01"}
    expected = {}
    for r in brute.current(brute.table(sf_small, "raw_property_calendar"), ("property_uid", "date")):
        d = brute.dt.date.fromisoformat(r["date"])
        expected[(r["property_uid"], d)] = (r["pricing__value"], r["availability__unavailable"], False)
    batch = {}
    for resp, pos, rec in brute.records(responses, "calendar", "calendar.entries"):
        if resp["parent_key"] not in props or resp["parent_key"] in skipped:
            continue
        d = brute.dt.date.fromisoformat(rec["date"])
        k = (rec.get("propertyUid") or resp["parent_key"], d)
        order = (resp["response_id"], pos)
        price = (rec.get("pricing") or {}).get("value")
        if k not in batch or order > batch[k][0]:
            batch[k] = (order, (None if price is None else Decimal(str(price)),
                                (rec.get("availability") or {}).get("unavailable"), True))
    expected.update({k: v for k, (_, v) in batch.items()})
    got = {(r.property_uid, r.date): (r.price, r.unavailable, r.from_batch)
           for r in loads.calendar_sync_load(spark, sf_small).collect()}
    assert got == expected

    done = {s["property_uid"] for s in state if s["feed"] == "reviews_booking" and s["last_synced"] == "2026-07-01"}
    scores = {}
    for r in responses:
        if r["endpoint"] == "reviews_booking" and r["status"] == 200 and r["body"] and r["parent_key"] not in done:
            if r["parent_key"] not in scores or r["response_id"] > scores[r["parent_key"]][0]:
                scores[r["parent_key"]] = (r["response_id"], (brute.loads(r["body"]) or {}).get("reviewScores"))
    got_reviews = {r.property_uid for r in loads.review_sync_load(spark, sf_small).collect()}
    assert got_reviews == {k for k, (_, v) in scores.items() if v is not None}


def test_changed_threads_and_incremental_since(spark, sf_small):
    responses = brute.table(sf_small, "api_responses")
    since = brute.dt.datetime(2026, 6, 30, 18)
    best = {}
    for resp, pos, rec in brute.records(responses, "threads", "threads"):
        ts = brute.instant(rec.get("lastUpdateDate"))
        leads = [p for p in rec.get("participants") or [] if p.get("participantType") == "LEAD"]
        if ts is None or ts <= since or not leads:
            continue
        key = (ts, resp["response_id"], pos)
        if rec["uid"] not in best or key > best[rec["uid"]][0]:
            best[rec["uid"]] = (key, (ts, leads[0]["participantUid"], len(leads)))
    got = {r.thread_uid: (r.last_update, r.lead_uid, r.lead_participants)
           for r in ingestion.changed_threads(spark, sf_small).collect()}
    assert got == {k: v for k, (_, v) in best.items()}

    times = [brute.instant((brute.loads(r["metadata"]) or {}).get("updatedUtcDateTime"))
             for r in brute.table(sf_small, "raw_leads")]
    mark = max([t for t in times if t is not None], default=brute.dt.datetime(2020, 1, 1))
    kept = {}
    for resp, pos, rec in brute.records(responses, "leads", "leads"):
        ts = brute.instant((rec.get("metadata") or {}).get("updatedUtcDateTime"))
        if ts is not None and ts >= mark:
            kept[(resp["response_id"], pos)] = (rec.get("uid"), ts)
    new_mark = max([mark] + [t for _, t in kept.values()])
    got = {(r.response_id, r.position): (r.uid, r.updated_at, r.new_mark)
           for r in ingestion.incremental_since(spark, sf_small).collect()}
    assert got == {k: (u, t, new_mark) for k, (u, t) in kept.items()}


def test_lead_order_fanout_load(spark, sf_small):
    responses = brute.table(sf_small, "api_responses")
    mark = _lead_mark(sf_small)
    changed = set()
    for _, _, rec in brute.records(responses, "leads", "leads"):
        ts = brute.instant((rec.get("metadata") or {}).get("updatedUtcDateTime"))
        if ts is not None and ts >= mark and rec.get("uid") is not None:
            changed.add(rec["uid"])
    expected = {}
    for r in brute.current(brute.table(sf_small, "raw_orders")):
        expected[("order", r["uid"])] = (r["lead_uid"], r["total_amount"], False)
    for r in brute.current(brute.table(sf_small, "raw_transactions")):
        expected[("transaction", r["uid"])] = (r["order_uid"], r["amount"], False)

    def merge(kind, endpoint, selector, parents, amount_key):
        best = {}
        for resp, pos, rec in brute.records(responses, endpoint, selector):
            if resp["parent_key"] in parents and rec.get("uid") is not None:
                k = (kind, rec["uid"])
                if k not in best or (resp["response_id"], pos) > best[k][0]:
                    amount = rec.get(amount_key)
                    best[k] = ((resp["response_id"], pos),
                               (resp["parent_key"], None if amount is None else Decimal(str(amount)), True))
        expected.update({k: v for k, (_, v) in best.items()})
        return {k[1] for k in best}

    orders = merge("order", "orders", "orders", changed, "totalAmount")
    merge("transaction", "transactions", "transactions", orders, "amount")
    got = {(r.kind, r.uid): (r.parent_uid, r.amount, r.from_batch)
           for r in loads.lead_order_fanout_load(spark, sf_small).collect()}
    assert got == expected


def test_daily_property_load(spark, sf_small):
    responses = brute.table(sf_small, "api_responses")
    times = [brute.instant(r["updated_utc_date_time"]) for r in brute.current(brute.table(sf_small, "raw_properties"))]
    mark = max([t for t in times if t is not None], default=brute.dt.datetime(2020, 1, 1))
    changed = set()
    for _, _, rec in brute.records(responses, "properties", "properties"):
        ts = brute.instant(rec.get("updatedUtcDateTime"))
        if ts is not None and ts >= mark and rec.get("uid") is not None:
            changed.add(rec["uid"])
    expected = {("properties", p): 1 for p in changed}
    arrays = {"property_amenities": "amenities", "property_rules": "propertyRules",
              "property_descriptions": "propertyDescriptions", "property_channel_links": "channelLinks"}
    for r in responses:
        if r["status"] != 200 or r["body"] is None or r["parent_key"] not in changed:
            continue
        body = brute.loads(r["body"])
        ep = r["endpoint"]
        if ep in arrays:
            items = body.get(arrays[ep]) or []
            if ep == "property_descriptions":
                items = [i for i in items if i.get("locale") != "en-US"]
        elif ep == "property_owner":
            items = [body["propertyOwner"]] if body.get("propertyOwner") is not None else []
        elif ep == "booking_settings":
            items = [body] if body.get("hotelId") is not None else []
        elif ep == "booking_status":
            items = [body]
        else:
            continue
        if items:
            expected[(ep, r["parent_key"])] = expected.get((ep, r["parent_key"]), 0) + len(items)
    got = {(r.resource, r.property_uid): r.records for r in loads.daily_property_load(spark, sf_small).collect()}
    assert got == expected


def test_thread_messages_and_unwrap(spark, sf_small):
    responses = brute.table(sf_small, "api_responses")
    latest = {}
    for resp, pos, rec in brute.records(responses, "threads", "threads"):
        ts = brute.instant(rec.get("lastUpdateDate"))
        key = (ts is not None, ts or brute.dt.datetime.min, resp["response_id"], pos)
        if rec["uid"] not in latest or key > latest[rec["uid"]][0]:
            leads = [p for p in rec.get("participants") or [] if p.get("participantType") == "LEAD"]
            latest[rec["uid"]] = (key, leads[0]["participantUid"] if leads else None)
    expected = {}
    for resp, pos, rec in brute.records(responses, "messages", "messages"):
        lead = latest.get(resp["parent_key"], (None, None))[1]
        if lead is None:
            continue
        k = (rec.get("uid"), resp["parent_key"])
        if k not in expected or (resp["response_id"], pos) > expected[k][0]:
            expected[k] = ((resp["response_id"], pos),
                           (lead, brute.instant(rec.get("createdUtcDateTime")), rec.get("senderType")))
    got = {(r.uid, r.thread_uid): (r.lead_uid, r.created_at, r.sender_type)
           for r in ingestion.thread_messages(spark, sf_small).collect()}
    assert got == {k: v for k, (_, v) in expected.items()}

    selectors = {"leads": "leads", "orders": "orders", "transactions": "transactions", "threads": "threads",
                 "messages": "messages", "properties": "properties", "property_amenities": "amenities",
                 "property_rules": "propertyRules", "property_descriptions": "propertyDescriptions",
                 "property_channel_links": "channelLinks", "owners": "owners", "employees": "agencyEmployees",
                 "promo_codes": "promoCodes", "calendar": "calendar.entries"}
    objects = {"property_owner": "propertyOwner", "reviews_booking": "reviewScores"}
    want = set()
    for r in responses:
        if r["status"] != 200 or r["body"] is None:
            continue
        body = brute.loads(r["body"])
        ep = r["endpoint"]
        if ep in selectors:
            value = body
            for part in selectors[ep].split("."):
                value = value.get(part) if isinstance(value, dict) else None
            recs = value if isinstance(value, list) else []
        elif ep in objects:
            recs = [body[objects[ep]]] if isinstance(body.get(objects[ep]), dict) else []
        elif ep == "lead_detail":
            rec = body["lead"] if "lead" in body else body
            recs = [rec] if isinstance(rec, dict) else []
        elif ep in ("booking_status", "booking_settings"):
            recs = [body] if isinstance(body, dict) else []
        else:
            recs = []
        for i, rec in enumerate(recs):
            uid = rec.get("uid") if isinstance(rec, dict) else None
            want.add((r["response_id"], ep, i, uid if isinstance(uid, str) else None))
    got = {(r.response_id, r.endpoint, r.position, r.record_uid)
           for r in ingestion.unwrap_pages(spark, sf_small).collect()}
    assert got == want


def test_api_staging_models(spark, sf_small):
    responses = brute.table(sf_small, "api_responses")
    owners = {}
    for resp, pos, rec in brute.records(responses, "owners", "owners"):
        if rec["uid"] not in owners or (resp["response_id"], pos) > owners[rec["uid"]][0]:
            owners[rec["uid"]] = ((resp["response_id"], pos), rec)

    def cap(v):
        if v is None:
            return None
        s = v.strip()
        return s[:1].upper() + s[1:].lower()

    countries = {"1": "USA", "44": "United Kingdom", "33": "France", "49": "Germany", "34": "Spain",
                 "39": "Italy", "20": "Egypt", "971": "UAE", "61": "Australia"}
    expected = {uid: (cap(rec.get("firstName")), cap(rec.get("lastName")),
                      None if rec.get("phoneNumber") is None else brute.re.sub(r"[^0-9]", "", rec["phoneNumber"]),
                      countries.get(rec.get("phoneNumberAreaCode"), "Unknown"),
                      ", ".join(p for p in rec.get("permissionTypes") or [] if p is not None) or None)
                for uid, (_, rec) in owners.items()}
    got = {r.owner_id: (r.first_name, r.last_name, r.phone, r.country, r.permissions)
           for r in staging.stg_owners(spark, sf_small).collect()}
    assert got == expected

    descs = {}
    for resp, pos, rec in brute.records(responses, "property_descriptions", "propertyDescriptions"):
        if rec.get("locale") == "en-US":
            continue
        k = (resp["parent_key"], rec.get("locale"))
        if k not in descs or (resp["response_id"], pos) > descs[k][0]:
            descs[k] = ((resp["response_id"], pos), (rec.get("name"), rec.get("shortSummary") or None
                                                     if rec.get("shortSummary") != "" else None))
    got = {(r.property_id, r.locale): (r.public_name, r.short_summary)
           for r in staging.stg_descriptions(spark, sf_small).collect()}
    assert got == {k: v for k, (_, v) in descs.items()}


def test_message_history_first_run_loads_every_known_lead(spark, sf_small):
    import os
    import tempfile
    folder = tempfile.mkdtemp(prefix="staylake-first-run-")
    for name in os.listdir(sf_small):
        if name.endswith(".parquet") and name != "raw_messages.parquet":
            os.symlink(os.path.join(sf_small, name), os.path.join(folder, name))
    got = {(r.uid, r.thread_uid, r.lead_uid) for r in loads.message_history_load(spark, folder).collect()}
    want = {(r.uid, r.thread_uid, r.lead_uid) for r in ingestion.thread_messages(spark, sf_small).collect()}
    assert got == want


def test_hourly_load_aborts_on_rate_limit(spark, sf_tiny):
    import os
    import tempfile

    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = tempfile.mkdtemp(prefix="staylake-abort-")
    for name in os.listdir(sf_tiny):
        if name.endswith(".parquet") and name != "api_responses.parquet":
            os.symlink(os.path.join(sf_tiny, name), os.path.join(folder, name))
    responses = pq.read_table(os.path.join(sf_tiny, "api_responses.parquet"))
    # a made-up rate-limited page of the lead list
    extra = {c: [None] for c in responses.column_names}
    extra.update(response_id=[10 ** 15], endpoint=["leads"], status=[429],
                 fetched_at=[responses.column("fetched_at")[0].as_py()], _load_id=["9.0"])
    planted = pa.concat_tables([responses, pa.table(extra, schema=responses.schema)])
    pq.write_table(planted, os.path.join(folder, "api_responses.parquet"))
    out = loads.hourly_lead_load(spark, folder).collect()
    existing = brute.current(brute.table(sf_tiny, "raw_leads"))
    assert len(out) == len(existing) and not any(r.from_batch for r in out)


def test_daily_state_advances_only_without_aborts(spark, sf_tiny):
    import glob
    import os
    import tempfile

    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    from staylake.operators import ingest
    from staylake.session import checkpoint_root

    responses = pq.read_table(os.path.join(sf_tiny, "api_responses.parquet"))
    labels = ingest.response_triage(spark.createDataFrame(responses.to_pandas()))
    aborting = {r.response_id for r in labels.filter("run = 'daily' AND label = 'abort'").collect()}
    clean = responses.filter(pc.invert(pc.is_in(responses.column("response_id"), pa.array(sorted(aborting) or [-1]))))
    # a made-up server error on a daily endpoint
    extra = {c: [None] for c in responses.column_names}
    extra.update(response_id=[10 ** 15], endpoint=["booking_status"], parent_key=["p"], status=[500],
                 fetched_at=[responses.column("fetched_at")[0].as_py()], _load_id=["9.0"])
    broken = pa.concat_tables([clean, pa.table(extra, schema=responses.schema)])
    root = checkpoint_root(spark).removeprefix("file:")
    for table, expect_state in ((clean, True), (broken, False)):
        folder = tempfile.mkdtemp(prefix="staylake-daily-")
        for name in os.listdir(sf_tiny):
            if name.endswith(".parquet") and name != "api_responses.parquet":
                os.symlink(os.path.join(sf_tiny, name), os.path.join(folder, name))
        pq.write_table(table, os.path.join(folder, "api_responses.parquet"))
        before = set(glob.glob(f"{root}/staylake/calendar_sync_load-*"))
        loads.calendar_sync_load(spark, folder).count()
        (run,) = set(glob.glob(f"{root}/staylake/calendar_sync_load-*")) - before
        assert os.path.isdir(f"{run}/raw_property_calendar/commits")
        assert os.path.isdir(f"{run}/sync_state") == expect_state
