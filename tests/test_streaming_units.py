import datetime as dt

from storecast.streaming.store_revenue_stream import TX_SCHEMA, rank_key


def _row(**kw):
    base = {f.name: None for f in TX_SCHEMA.fields}
    base.update(kw)
    return base


def test_rank_prefers_latest_update_then_smallest_values():
    old = _row(transaction_id=1, store_id=5, updated_at=dt.datetime(2024, 1, 1))
    new = _row(transaction_id=1, store_id=9, updated_at=dt.datetime(2024, 3, 1))
    no_time = _row(transaction_id=1, store_id=1)
    assert min([old, new, no_time], key=rank_key) is new
    tie_a = _row(transaction_id=1, store_id=2, updated_at=dt.datetime(2024, 3, 1))
    tie_null = _row(transaction_id=1, store_id=None, updated_at=dt.datetime(2024, 3, 1))
    assert min([tie_null, new, tie_a], key=rank_key) is tie_a
