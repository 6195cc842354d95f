"""Shipments are allocated to the best carriers on each route, subject to capacity."""

from collections import Counter
from datetime import date, timedelta
from itertools import count, permutations

import pytest

from haulcast.shipping.jobs import DEFAULT_CUTOFF, carrier_allocation
from haulcast.shipping.outcomes import ROUTE
from haulcast.sources.tables import CARRIER_OFFERS, SHIPMENTS
from tests.support import at, write_source_file, sample, collect_sorted_rows

DAY = date(2026, 7, 8)
ID_COUNTER = count()


def make_booked_shipment(
    origin: str, weight: float | None = None, shipped: str = f"{DAY} 09:00"
) -> dict:
    """Build a new shipment from ``origin`` to hub Z."""
    route = {"origin_hub": origin, "destination_hub": "Z", "quoted_cost_usd": 100}
    parcel = {"weight_kg": weight}
    return {
        "shipment_id": next(ID_COUNTER),
        "shipped_at": at(shipped),
        "parcel": parcel,
        **route,
    }


def make_delivered_shipment(origin: str, carrier: str, is_late: bool = False) -> dict:
    """Build a historical shipment delivered a few weeks before the new shipments."""
    shipment = make_booked_shipment(origin, shipped="2026-06-10")
    promised_at, delivered_at = (
        shipment["shipped_at"] + timedelta(days) for days in (1, 1 + is_late)
    )
    return {
        **shipment,
        "carrier_name": carrier,
        "promised_at": promised_at,
        "delivered_at": delivered_at,
    }


def test_assigns_best_carrier_per_route_including_low_volume_carriers(
    spark, tmp_path, as_if_large
):
    history = [
        make_delivered_shipment(
            origin, carrier, is_late=(origin == "East") == (carrier == "westerly")
        )
        for origin in ("East", "West")
        for carrier in ("easterly", "westerly") * 10
    ]
    history += [make_delivered_shipment("Busy", f"carrier {i}") for i in range(500)]
    new_shipments = [
        make_booked_shipment(origin)
        for origin in ["East", "West", "Unserved", *["Busy"] * 1_010]
    ]
    assigned_df = carrier_allocation(
        spark, write_source_file(tmp_path, SHIPMENTS, history + new_shipments)
    )
    shipment_counts = Counter(
        collect_sorted_rows(assigned_df, "origin_hub", "assigned_carrier")
    )
    # One delivery per day plus 25% headroom rounds up to a capacity of two parcels.
    assert shipment_counts == {
        ("East", "easterly"): 1,
        ("West", "westerly"): 1,
        ("Unserved", None): 1,
        ("Busy", None): 10,
        **{("Busy", f"carrier {i}"): 2 for i in range(500)},
    }


def test_assigns_heavy_parcels_to_low_per_kg_rates(spark, tmp_path):
    weights = [1, 40, 3, 18, 7]
    slot_prices = [(30, 0.5)] * 2 + [(4, 3.0)] * 3
    offer_terms = [
        ("Via", 2, 30, 0.5),
        (None, 3, 4, 3.0),
        (None, 9, 90, 9.0),
        (None, 0, 1, 0.1),
    ]
    offers = [
        (n, f"firm {n}", "A", "Z", via, DAY, *rest)
        for n, (via, *rest) in enumerate(offer_terms)
    ]
    write_source_file(tmp_path, CARRIER_OFFERS, offers * 2)
    new_shipments = [make_booked_shipment("A", weight) for weight in weights]
    assigned_df = carrier_allocation(
        spark, write_source_file(tmp_path, SHIPMENTS, new_shipments)
    )
    _, hubs, costs = zip(
        *collect_sorted_rows(
            assigned_df, "shipment_id", "next_hub", "expected_cost_usd"
        )
    )
    assert hubs == ("Z", "Via", "Z", "Via", "Z")
    assert sum(costs) == pytest.approx(
        min(
            sum(
                base_fee + rate * weight
                for (base_fee, rate), weight in zip(assignment, weights)
            )
            for assignment in permutations(slot_prices)
        )
    )


def test_sample_allocation_respects_offer_capacity(spark, large_dir):
    assigned_df = carrier_allocation(spark, large_dir).toPandas()
    shipments_df = (
        sample(large_dir, SHIPMENTS).to_pandas().drop_duplicates("shipment_id")
    )
    new_df = shipments_df[shipments_df.shipped_at >= DEFAULT_CUTOFF]
    assert sorted(assigned_df.shipment_id) == sorted(new_df.shipment_id)
    assert assigned_df.assigned_carrier.notna().mean() > 0.85

    offers_df = (
        sample(large_dir, CARRIER_OFFERS).to_pandas().drop_duplicates("offer_id")
    )
    offers_df = offers_df.assign(
        assigned_carrier=offers_df.carrier_name, ship_date=offers_df.service_date
    )
    shipment_counts = assigned_df.value_counts(
        ["offer_id", "assigned_carrier", "ship_date", *ROUTE]
    )
    usage_df = shipment_counts.reset_index().merge(offers_df)
    assert (
        len(usage_df) == len(shipment_counts)
        and (usage_df["count"] <= usage_df.capacity_parcels).all()
    )

    late_rates = (
        (new_df.delivered_at > new_df.promised_at).groupby(new_df.carrier_name).mean()
    )
    booked_late_rates = assigned_df.booked_carrier.map(late_rates)
    assigned_late_rates = assigned_df.assigned_carrier.map(late_rates)
    assert assigned_late_rates.mean() < booked_late_rates.mean()
