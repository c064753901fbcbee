from collections import defaultdict

import pytest

from aislekit.plans import inventory, restock
from tests.oracle import CLEAN_SQL_PREFIX, assert_matches, duck


@pytest.mark.parametrize("fn,sql", [
    (inventory.inventory_ledger, inventory.INVENTORY_LEDGER_SQL),
    (inventory.expired_stock, inventory.EXPIRED_STOCK_SQL),
    (inventory.inventory_snapshot, inventory.INVENTORY_SNAPSHOT_SQL),
    (inventory.allocate_lines, inventory.ALLOCATE_LINES_SQL),
    (inventory.expiry_waste_by_store, inventory.EXPIRY_WASTE_BY_STORE_SQL),
    (inventory.fill_rate_by_store, inventory.FILL_RATE_BY_STORE_SQL),
], ids=["ledger", "expired", "snapshot", "allocate", "waste", "fill_rate"])
@pytest.mark.parametrize("which", ["sf_small", "odd_root"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_matches(fn(spark, root), root, sql)


def simulate(root):
    """Batch-by-batch model of the stock rules, written independently of the fold."""
    _, lines = duck(root, CLEAN_SQL_PREFIX + """
        SELECT product_id, CAST(order_datetime AS DATE), order_datetime, line_order_id, quantity FROM clean""")
    _, batches = duck(root, restock.RECEIVE_BATCHES_SQL)
    _, due = duck(root, restock.DUE_RESTOCK_DAYS_SQL)
    due = {d[0] for d in due}
    by_product = defaultdict(lambda: {"lines": defaultdict(list), "batches": defaultdict(list)})
    for p, day, ts, lid, q in lines:
        by_product[p]["lines"][day].append((ts, lid, q))
    for p, rd, q, exp in batches:
        by_product[p]["batches"][rd].append([rd, exp, q])
    ledger, alloc, expired, held_end = {}, [], [], {}
    for p, data in by_product.items():
        days = set(data["lines"]) | set(data["batches"]) | {d for d in due if data["batches"]}
        held = []
        for day in sorted(days):
            rec = sum(b[2] for b in data["batches"].get(day, []))
            held += [list(b) for b in data["batches"].get(day, [])]
            gone = 0
            if day in due:
                keep = []
                for b in held:
                    if b[1] < day:
                        if b[2] > 0:
                            expired.append((p, b[0], b[1], day, b[2]))
                        gone += b[2]
                    else:
                        keep.append(b)
                held = keep
            demand = sold = 0
            for ts, lid, q in sorted(data["lines"].get(day, [])):
                demand += q
                need = q
                for b in sorted(held, key=lambda b: (b[1], b[0])):
                    take = min(need, b[2])
                    if take > 0:
                        alloc.append((lid, p, b[0], take))
                        b[2] -= take
                        need -= take
                    if need == 0:
                        break
                sold += q - need
            if rec or gone or demand:
                ledger[(p, day)] = (rec, gone, demand, sold, demand - sold, sum(b[2] for b in held))
        held_end[p] = [(b[0], b[1], b[2]) for b in held if b[2] > 0]
    return ledger, alloc, expired, held_end


@pytest.mark.parametrize("which", ["sf_small", "odd_root"])
def test_ledger_matches_batch_simulation(spark, request, which):
    root = request.getfixturevalue(which)
    ledger, alloc, expired, held_end = simulate(root)
    got = {(r.product_id, r.day): (r.received, r.expired, r.demand, r.sold, r.short, r.on_hand)
           for r in inventory.inventory_ledger(spark, root).collect()}
    assert got == ledger
    got_alloc = sorted((r.line_order_id, r.product_id, r.restock_date, r.units)
                       for r in inventory.allocate_lines(spark, root).collect())
    assert got_alloc == sorted(alloc)
    got_exp = sorted(tuple(r) for r in inventory.expired_stock(spark, root).collect())
    assert got_exp == sorted(expired)
    snap = sorted(tuple(r) for r in inventory.inventory_snapshot(spark, root).collect())
    assert snap == sorted((p, rd, exp, q) for p, bs in held_end.items() for rd, exp, q in bs)


def test_ledger_laws(spark, sf_small):
    rows = inventory.inventory_ledger(spark, sf_small).orderBy("product_id", "day").collect()
    totals = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        assert r.demand == r.sold + r.short
        assert r.on_hand >= 0 and r.sold >= 0 and r.short >= 0
        t = totals[r.product_id]
        t[0] += r.received
        t[1] += r.sold + r.expired
        assert t[0] == t[1] + r.on_hand


def test_worked_ledger_example(spark):
    """One product with shelf life 3, receipts on days 1, 4 and 7, purges on 1, 4, 7 and 10."""
    import datetime as dt

    from aislekit.operators import inventory as inv

    def d(n):
        return dt.date(2024, 1, n)

    batches = spark.createDataFrame([(1, d(1), 10, d(4)), (1, d(4), 6, d(7)), (1, d(7), 5, d(10))],
                                    "product_id BIGINT, restock_date DATE, quantity BIGINT, expiry_date DATE")
    due = spark.createDataFrame([(d(1),), (d(4),), (d(7),), (d(10),)], "due_date DATE")
    demand = spark.createDataFrame([(1, d(1), 3), (1, d(2), 2), (1, d(4), 1), (1, d(5), 1), (1, d(7), 2),
                                    (1, d(8), 12), (1, d(10), 1)], "product_id BIGINT, day DATE, d BIGINT")
    ranged = inv.batch_ranges(batches, due)
    rows = inv.ledger(inv.ledger_states(inv.product_days(demand, ranged))).orderBy("day").collect()
    got = [(r.day.day, r.received, r.demand, r.expired, r.sold, r.short, r.on_hand) for r in rows]
    assert got == [(1, 10, 3, 0, 3, 0, 7), (2, 0, 2, 0, 2, 0, 5), (4, 6, 1, 0, 1, 0, 10), (5, 0, 1, 0, 1, 0, 9),
                   (7, 5, 2, 3, 2, 0, 9), (8, 0, 12, 0, 9, 3, 0), (10, 0, 1, 0, 0, 1, 0)]


def test_fold_in_periods_equals_whole_fold(spark, sf_small):
    from pyspark.sql import functions as F

    from aislekit.operators import inventory as inv
    from aislekit.plans.inventory import stock_run
    run = stock_run(spark, sf_small)
    days = inv.product_days(inv.line_demand(run.clean), run.ranged)
    whole = sorted(tuple(r) for r in inv.ledger(inv.ledger_states(days)).collect())
    cut = F.lit("2025-07-01").cast("date")
    first = inv.ledger_states(days.where(F.col("day") < cut))
    carry = inv.closing_positions(first)
    second = inv.ledger_states(days.where(F.col("day") >= cut), start=carry)
    parts = sorted(tuple(r) for r in inv.ledger(first).unionByName(inv.ledger(second)).collect())
    assert parts == whole


def test_vendor_spend_adds_up(spark, sf_small):
    from pyspark.sql import functions as F
    spend = inventory.vendor_spend_by_month(spark, sf_small)
    batches = restock.receive_batches(spark, sf_small)
    assert spend.agg(F.sum("units")).first()[0] == batches.agg(F.sum("quantity")).first()[0]
    assert spend.agg(F.sum("deliveries")).first()[0] == batches.count()
    again = sorted(tuple(r) for r in inventory.vendor_spend_by_month(spark, sf_small).collect())
    assert sorted(tuple(r) for r in spend.collect()) == again
