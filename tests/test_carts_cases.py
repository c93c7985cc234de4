"""Cart rebuilding against a plain Python replay of random click logs."""

import datetime
import random

import pytest

from storefront import schemas
from storefront.operators import carts
from tests.shop_rows import T0, frame


def replay(events):
    """Expected result: walk each session in (ts, event_id) order."""
    contents, sizes, baskets, segments = {}, {}, {}, {}
    by_session = {}
    for e in {e[0]: e for e in events}.values():
        by_session.setdefault(e[1], []).append(e)
    for session, rows in by_session.items():
        cart, state, toggles = 0, {}, {}
        for event_id, _, ts, action, track, _q in sorted(rows, key=lambda r: (r[2], r[0])):
            segments[event_id] = cart
            if action == "toggle" and track is not None:
                count, _ = state.get(track, (0, None))
                state[track] = (count + 1, (ts, event_id))
                toggles[cart] = toggles.get(cart, 0) + 1
            elif action in ("checkout_ok", "checkout_failed"):
                kept = sorted((last, t) for t, (n, last) in state.items() if n % 2 == 1)
                baskets[event_id] = [t for _, t in kept]
            if action == "checkout_ok" or event_id == -1:
                contents[(session, cart)] = state
                cart, state = cart + 1, {}
        contents[(session, cart)] = state
        for c in set(toggles):
            kept = [t for t, (n, _) in contents[(session, c)].items() if n % 2 == 1]
            sizes[(session, c)] = (len(kept), toggles[c])
    flat = {}
    for (session, cart), state in contents.items():
        kept = sorted((last, t) for t, (n, last) in state.items() if n % 2 == 1)
        for pos, (_, t) in enumerate(kept, start=1):
            flat[(session, cart, t)] = pos
    return segments, flat, sizes, baskets


def random_log(seed, n=600):
    rng = random.Random(seed)
    rows = []
    for event_id in range(1, n + 1):
        session = 1 if rng.random() < 0.4 else rng.randint(2, 6)
        ts = T0 + datetime.timedelta(seconds=rng.randint(0, 5 * 3600))
        action = rng.choices(["toggle", "checkout_ok", "checkout_failed", "search"], [12, 2, 2, 1])[0]
        track = rng.choice([1, 2, 3, 4, None]) if action == "toggle" else None
        rows.append((event_id, session, ts, action, track, "q" if action == "search" else None))
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_carts_match_replay(spark, seed):
    rows = random_log(seed)
    log = frame(spark, schemas.SHOP_EVENT, rows)
    segments, flat, sizes, baskets = replay(rows)
    got_segments = {r["event_id"]: r["cart_no"] for r in carts.cart_segments(log).collect()}
    assert got_segments == segments
    got_flat = {(r["session_id"], r["cart_no"], r["track_id"]): r["position"] for r in carts.cart_contents(log).collect()}
    assert got_flat == flat
    got_sizes = {(r["session_id"], r["cart_no"]): (r["size"], r["toggles"]) for r in carts.cart_size(log).collect()}
    assert got_sizes == sizes
    got_baskets = {r["event_id"]: list(r["track_ids"]) for r in carts.cart_checkout_baskets(log).collect()}
    assert got_baskets == baskets


def test_click_laws(spark):
    def at(s):
        return T0 + datetime.timedelta(seconds=s)

    rows = [
        (1, 9, at(0), "toggle", 1, None),
        (2, 9, at(1), "toggle", 2, None),
        (3, 9, at(2), "toggle", 1, None),
        (4, 9, at(3), "checkout_failed", None, None),
        (5, 9, at(3), "toggle", 1, None),
        (6, 9, at(4), "checkout_ok", None, None),
        (7, 9, at(5), "toggle", 3, None),
        (8, 9, at(5), "toggle", 3, None),
    ]
    log = frame(spark, schemas.SHOP_EVENT, rows)
    contents = sorted((r["cart_no"], r["track_id"], r["position"]) for r in carts.cart_contents(log).collect())
    assert contents == [(0, 1, 2), (0, 2, 1)]
    baskets = {r["event_id"]: list(r["track_ids"]) for r in carts.cart_checkout_baskets(log).collect()}
    assert baskets == {4: [2], 6: [2, 1]}
    sizes = {r["cart_no"]: (r["size"], r["toggles"]) for r in carts.cart_size(log).collect()}
    assert sizes == {0: (2, 4), 1: (0, 2)}
