"""Mart logic in plain Python over the staged models, compared with the Spark marts."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from staylake.plans import marts, quality, staging
from staylake.plans.model import RentalModel


def rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_fct_bookings(spark, sf_small):
    m = RentalModel(spark, sf_small)
    leads = [r.asDict() for r in m.stg_leads_internal.collect()]
    orders = {}
    for o in m.stg_orders.collect():
        orders.setdefault(o.lead_id, []).append(o.asDict())
    props = rows(m.stg_properties, ["property_id"])
    agencies = rows(m.stg_agencies, ["agency_id"])
    expected = {}
    zero = Decimal(0)
    for lead in leads:
        for o in orders.get(lead["lead_id"], [None]):
            p = props.get((lead["property_id"],), {})
            a = agencies.get((lead["agency_id"],), {})
            gross = (o or {}).get("rent_gross_amount")
            nights = (o or {}).get("total_nights")
            fees = (o or {}).get("total_fees") or zero
            booked = lead["booked_at"]
            adr = None
            if nights not in (None, 0) and gross is not None:
                adr = (gross / nights).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            expected[(lead["lead_id"], (o or {}).get("order_id"))] = (
                lead["_thread_id"], p.get("property_name"), a.get("agency_name"),
                lead["guest_email"] or lead["_thread_email"],
                sum(lead[c] or 0 for c in ("adult_count", "children_count", "infant_count")),
                nights or 0,
                None if lead["check_in_date"] is None or booked is None else (lead["check_in_date"] - booked.date()).days,
                (gross or zero) + fees, adr, (gross or zero) - ((o or {}).get("rent_net_amount") or zero))
    got = {(r.lead_id, r.order_id): (r.thread_id, r.property_name, r.agency_name, r.guest_email, r.total_guests,
                                     r.total_nights, r.lead_time_days, r.gross_revenue, r.average_daily_rate,
                                     r.channel_commission)
           for r in marts.fct_bookings(spark, sf_small).collect()}
    assert got == expected


def test_dim_guests_rollup(spark, sf_small):
    m = RentalModel(spark, sf_small)
    pay = {r.order_id: r.net_paid for r in m.fct_order_transactions.collect()}
    created = {r.lead_id: r.created_at for r in m.stg_leads.collect()}
    groups = {}
    for r in m.fct_bookings_internal.collect():
        if r.lead_status == "BOOKED" and r.guest_id is not None:
            groups.setdefault(r.guest_id, []).append(r)
    expected = {}
    for gid, rs in groups.items():
        def key(r):
            return (r.booked_at is not None, r.booked_at or 0, r.lead_id, r.order_id or "")
        best = max(rs, key=lambda r: (key(r)[0], key(r)[1] if key(r)[0] else 0, r.lead_id, r.order_id or ""))
        booked = [r.booked_at for r in rs if r.booked_at is not None]
        created_times = [created[r.lead_id] for r in rs if created[r.lead_id] is not None]
        expected[gid] = (best._first_name, best._last_name, best.guest_email, best._phone,
                         min(booked) if booked else None, max(booked) if booked else None, len(rs),
                         sum((pay.get(r.order_id) or Decimal(0)) for r in rs),
                         min(created_times) if created_times else None)
    got = {r.guest_id: (r.first_name, r.last_name, r.email, r.phone, r.first_booked_at, r.last_booked_at,
                        r.total_bookings, r.total_paid, r.profile_created_at)
           for r in marts.dim_guests(spark, sf_small).collect()}
    assert got == expected


def test_dim_threads_and_properties(spark, sf_small):
    m = RentalModel(spark, sf_small)
    act = rows(m.thread_activity, ["thread_uid"])
    rt = rows(m.response_times, ["thread_uid"])
    expected = {}
    for t in m.stg_threads.collect():
        a, r = act.get((t.thread_id,), {}), rt.get((t.thread_id,), {})
        expected[(t.thread_id, t.lead_id)] = (t.message_count, a.get("message_count"), a.get("last_sender"),
                                             r.get("avg_minutes"), r.get("responses") or 0)
    got = {(r.thread_id, r.lead_id): (r.message_count, r.total_message_count, r.last_sender,
                                      r.avg_response_minutes, r.total_responses)
           for r in marts.dim_threads(spark, sf_small).collect()}
    assert got == expected

    owners = rows(m.stg_owners, ["owner_id"])
    po = rows(m.stg_property_owners, ["property_id"])
    descs = rows(m.stg_descriptions, ["property_id", "locale"])
    airbnb = rows(m.stg_airbnb_data, ["property_id"])
    expected = {}
    for p in m.stg_properties.collect():
        owner_id = po.get((p.property_id,), {}).get("owner_id")
        o = owners.get((owner_id,), {})
        rate = o.get("commission_rate")
        text = None
        if rate is not None:
            text = format(rate.normalize(), "f") + "%"
        expected[p.property_id] = (descs.get((p.property_id, "en_US"), {}).get("public_name"), owner_id,
                                   (o.get("first_name") or "") + " " + (o.get("last_name") or ""),
                                   bool(airbnb.get((p.property_id,), {}).get("is_active_for_airbnb")), text)
    got = {r.property_id: (r.public_name, r.owner_id, r.owner_name, r.is_active_on_airbnb, r.commission)
           for r in marts.dim_properties(spark, sf_small).collect()}
    assert got == expected


def test_quality_checks(spark, sf_small):
    m = RentalModel(spark, sf_small)
    lead_ids = [r.lead_id for r in m.fct_bookings.collect()]
    dup = {v: lead_ids.count(v) for v in set(lead_ids) if v is not None and lead_ids.count(v) > 1}
    got = {r.value: r.occurrences for r in quality.check_unique(spark, sf_small).collect()
           if r.model == "fct_bookings"}
    assert got == dup
    staged_leads = m.stg_leads.collect()
    nulls = {c: sum(1 for r in staged_leads if r[c] is None)
             for c in ("lead_id", "property_id", "agency_id", "guest_id", "check_in_date")}
    got = {r.column_name: r.nulls for r in quality.check_not_null(spark, sf_small).collect() if r.model == "stg_leads"}
    assert got == nulls
    agencies = {r.agency_id for r in staging.stg_agencies(spark, sf_small).collect()}
    orphans = {}
    for r in staged_leads:
        if r.agency_id is not None and r.agency_id not in agencies:
            orphans[r.agency_id] = orphans.get(r.agency_id, 0) + 1
    got = {r.child_value: r.rows for r in quality.check_relationships(spark, sf_small).collect()
           if r.relationship.startswith("stg_leads.agency_id")}
    assert got == orphans


def test_lead_conversion_by_source(spark, sf_small):
    from staylake.plans import reports
    m = RentalModel(spark, sf_small)
    source = {r.lead_id: r.lead_source for r in m.stg_leads.collect()}
    per_lead = {}
    for r in m.fct_bookings.collect():
        booked, revenue = per_lead.get(r.lead_id, (False, Decimal(0)))
        per_lead[r.lead_id] = (booked or r.lead_status == "BOOKED", revenue + r.gross_revenue)
    expected = {}
    for lead, (booked, revenue) in per_lead.items():
        leads, booked_leads, total = expected.get(source[lead], (0, 0, None))
        total = (total or Decimal(0)) + revenue if booked else total
        expected[source[lead]] = (leads + 1, booked_leads + int(booked), total)
    got = {r.lead_source: (r.leads, r.booked_leads, r.booked_revenue, r.conversion_rate)
           for r in reports.lead_conversion_by_source(spark, sf_small).collect()}
    assert got == {k: (n, b, t, round(b / n + 1e-12, 4)) for k, (n, b, t) in expected.items()}
