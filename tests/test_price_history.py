"""Price history per vehicle against a plain Python pass over the same list records."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from stockfeed.jobs import queries as q
from stockfeed.jobs.run import CaptureRun


def _amount(text):
    if text is None or not text.strip():
        return None
    t = text.strip()
    try:
        v = Decimal(t)
    except ArithmeticError:
        return None
    if not v.is_finite():
        return None
    return v.quantize(Decimal("0.01"))


def _brute_force(run):
    rows = [("audi", r) for r in run.audi_parsed.collect()]
    rows += [("mercedes", r) for r in run.mercedes_parsed.withColumnRenamed("pos_name", "dealer_name").collect()]
    groups: dict = {}
    for source, r in rows:
        a = _amount(r["price"])
        if not a or r["vehicle_id"] in (None, "no_car_id"):  # no price, or no vehicle
            continue
        groups.setdefault((source, r["vehicle_id"]), []).append(
            ((r["fetched_at"], r["capture_id"], r["pos"]), a, r["dealer_name"])
        )
    out = {}
    for key, obs in groups.items():
        if len(obs) < 2:
            continue
        obs.sort(key=lambda o: o[0])
        amounts = [o[1] for o in obs]
        out[key] = (
            sorted({o[2] for o in obs if o[2] is not None}), len(obs), amounts[0], amounts[-1],
            min(amounts), max(amounts), len(set(amounts)), amounts[-1] - amounts[0], amounts[-1] < amounts[0],
        )
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_history_matches_a_plain_pass(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    got = {
        (r["source"], r["vehicle_id"]): (
            r["dealers"], r["observations"], r["first_price"], r["last_price"], r["min_price"],
            r["max_price"], r["distinct_prices"], r["change"], r["dropped"],
        )
        for r in q.price_change_history(spark, path).collect()
    }
    want = _brute_force(CaptureRun(spark, path))
    assert got == want
    assert len(got) > 0
