"""Random change logs against a plain-Python statement of the folding and lateness rules."""

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.plans import lateness, payments
from tests.fixtures import BASE_US, write_tables

D = decimal.Decimal
STATUSES = ["SUCCESS", "PENDING", "REFUNDED", "success"]
AMOUNTS = [D("-5.00"), D("0.00"), D("10.50"), D("20.00")]


@st.composite
def change_logs(draw):
    n = draw(st.integers(1, 6))
    events = []
    for i in range(n):
        tid = f"t{i}"
        tt = BASE_US + draw(st.integers(0, 150)) * 1_000_000 + draw(st.integers(0, 999_999))
        merchant = draw(st.sampled_from([10, 20]))
        image = (tid, 1, merchant, draw(st.sampled_from(AMOUNTS)), "VND", draw(st.sampled_from(STATUSES)), "CASH", tt, tt)
        ops = [(draw(st.sampled_from(["c", "r"])), None, image)]
        for _ in range(draw(st.integers(0, 3))):
            if ops[-1][0] == "d":
                break
            if draw(st.booleans()):
                new = image[:3] + (draw(st.sampled_from(AMOUNTS)), "VND", draw(st.sampled_from(STATUSES))) + image[6:]
                ops.append(("u", image, new))
                image = new
            else:
                ops.append(("d", image, None))
        events.append(ops)
    # Interleave the payments' changes, keeping each payment's order.
    order = []
    queues = [list(o) for o in events]
    while any(queues):
        k = draw(st.sampled_from([i for i, q in enumerate(queues) if q]))
        order.append(queues[k].pop(0))
    rows = [(seq + 1, op, before, after, 1_704_103_200_000 + seq) for seq, (op, before, after) in enumerate(order)]
    copies = draw(st.lists(st.sampled_from(rows), max_size=3))
    return rows + copies


def valid(img):
    return img is not None and img[5] == "SUCCESS" and img[3] is not None and img[3] > 0


def event_ms(img):
    return img[7] // 1000


def minute(ms):
    return ms - ms % 60_000


def python_current(rows):
    last = {}
    for seq, op, before, after, _ in sorted(set(rows)):
        key = (after or before)[0]
        last[key] = (op, after)
    return {k: a for k, (op, a) in last.items() if op != "d"}


def python_complete(rows):
    out = {}
    for img in python_current(rows).values():
        if valid(img):
            k = (minute(event_ms(img)), img[2])
            s, c = out.get(k, (D(0), 0))
            out[k] = (s + img[3], c + 1)
    return out


def python_on_time(rows):
    out, high = {}, None
    for seq, op, before, after, _ in sorted(set(rows)):
        img = after or before
        em = event_ms(img)
        late = high is not None and high - 5000 >= minute(em) + 60_000 - 1
        if not late:
            for sign, image in ((1, after if op in "cru" else None), (-1, before if op in "ud" else None)):
                if valid(image):
                    k = (minute(event_ms(image)), image[2])
                    s, c = out.get(k, (D(0), 0))
                    out[k] = (s + sign * image[3], c + sign)
        high = em if high is None else max(high, em)
    return {k: v for k, v in out.items() if v[1] != 0}


def spark_windows(df):
    epoch = dt.datetime(1970, 1, 1)
    return {
        (int((r["window_start"] - epoch).total_seconds() * 1000), r["merchant_id"]): (r["total_revenue"], r["transaction_count"])
        for r in df.collect()
    }


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(rows=change_logs())
def test_random_logs_fold_and_lateness(spark, tmp_path_factory, rows):
    folder = write_tables(spark, str(tmp_path_factory.mktemp("log")), rows)
    current = {r["transaction_id"]: tuple(r) for r in payments.current_state(spark, folder).collect()}
    assert current == python_current(rows)
    complete = python_complete(rows)
    assert spark_windows(payments.merchant_revenue_1min(spark, folder)) == complete
    assert spark_windows(payments.signed_revenue(spark, folder)) == complete
    assert spark_windows(lateness.on_time_revenue(spark, folder)) == python_on_time(rows)
