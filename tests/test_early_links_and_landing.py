"""Links before their accounts in any split into batches, and account states from raw messages."""

import json
import os
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sparkvault.jobs import streaming

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
WEEK = timedelta(hours=168)
_TS = pa.timestamp("us", tz="UTC")
LINKS = pa.schema([("kh_wallet_transaction_detail", pa.string()), ("transaction_id", pa.int64()), ("kh_wallet_account", pa.string()), ("ad_load_ts", _TS)])
ACCOUNTS = pa.schema([("kh_wallet_account", pa.string()), ("ad_load_ts", _TS)])


def _streams():
    draw = random.Random(4)
    accounts = [(f"a{draw.randrange(30)}", START + timedelta(hours=draw.randrange(-200, 800))) for _ in range(50)]
    links = [(f"d{i}", i, f"a{draw.randrange(40)}", START + timedelta(hours=draw.randrange(900))) for i in range(120)]
    accounts += [("edge", START + WEEK), ("late", START + WEEK + timedelta(microseconds=1)), (None, START)]
    links += [("e", 900, "edge", START), ("l", 901, "late", START), ("n", 902, None, START), (None, 903, "edge", START), links[0]]
    return sorted(links, key=lambda r: r[3]), sorted(accounts, key=lambda r: r[1])


def _expected(links, accounts):
    since = {}
    for account, ts in accounts:
        since.setdefault(account, ts)
    out = Counter()
    for link in links:
        known = since.get(link[2]) if link[2] else None
        out[(*link, max(known, link[3]) if known and known <= link[3] + WEEK else None)] += 1
    return out


def _feed(folder, rows, schema, cuts, at):
    """Write one slice of a stream as a file, later than those before it."""
    some = rows[cuts[at] : cuts[at + 1]]
    path = f"{folder}/part-{at}.parquet"
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in some], schema), path)
    os.utime(path, (1_700_000_000 + at, 1_700_000_000 + at))


@pytest.mark.parametrize("link_cuts,account_cuts", [
    ([0, 125, 125, 125], [0, 53, 53, 53]),
    ([0, 20, 70, 125], [0, 5, 30, 53]),
    ([0, 125, 125, 125], [0, 0, 4, 53]),  # links run ahead
    ([0, 0, 3, 125], [0, 53, 53, 53]),  # accounts run ahead
])
def test_batches_and_restarts_change_no_link(spark, tmp_path, link_cuts, account_cuts):
    links, accounts = _streams()
    assert (len(links), len(accounts)) == (125, 53)
    folders = [str(tmp_path / "links"), str(tmp_path / "accounts")]
    for folder in folders:
        os.mkdir(folder)
    run = streaming.StreamRun(str(tmp_path / "run"))
    for stop in ([0, 1], [2]):  # two files a stream, a stop, and the rest
        for at in stop:
            _feed(folders[0], links, LINKS, link_cuts, at)
            _feed(folders[1], accounts, ACCOUNTS, account_cuts, at)
        got = streaming.early_link_stream(spark, *folders, run, 1)
        assert got.count() == link_cuts[stop[-1] + 1]
    utc = lambda t: t and t.astimezone(timezone.utc)
    assert Counter((*r[:3], utc(r[3]), utc(r[4])) for r in got.collect()) == _expected(links, accounts)
    again = streaming.early_link_stream(spark, *folders, run, 1)
    assert again.count() == len(links)


def _message(account, level, limit, band, hour, **more):
    fields = {"account": account, "account_level": level, "credit_limit": limit, "risk_band": band, "changed_at": f"2026-03-01T{hour:02d}:00:00.000001+00:00"}
    return {k: v for k, v in {**more, **fields}.items() if v is not None}
