import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quarry.streaming.payments import read_payment_type_totals, run_payment_type_totals
from quarry.streaming.sources import parquet_stream
from quarry.streaming.staging import (
    read_daily_revenue,
    read_ingested,
    read_late_rows,
    run_daily_revenue,
    run_staging_ingest,
)


def _split(base, table, folder, parts, sort=None, first=None):
    """Write the table's rows as ``parts`` files, in order, to feed a stream.

    With ``first`` only the first that many files are written now; the rest
    are returned as (path, table) pairs to write later."""
    t = pq.read_table(os.path.join(base, f"{table}.parquet"))
    df = t.to_pandas()
    if sort:
        df = df.sort_values(sort, kind="stable")
    os.makedirs(folder, exist_ok=True)
    step = -(-len(df) // parts)
    paths, pending = [], []
    for i in range(parts):
        chunk = df.iloc[i * step : (i + 1) * step]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        table_part = pa.Table.from_pandas(chunk, schema=t.schema, preserve_index=False)
        if first is None or i < first:
            pq.write_table(table_part, path)
        else:
            pending.append((path, table_part))
        paths.append(path)
    return (df, paths) if first is None else (df, pending)


def _parse(text):
    try:
        m, d, y = text.split("/")
        if len(y) != 4:
            return None
        return dt.date(int(y), int(m), int(d))
    except (ValueError, AttributeError):
        return None


def _expected_daily(df, late_days=30):
    df = df.sort_values("row_id", kind="stable").drop_duplicates("row_id")
    latest = None
    out = {}
    for r in df.itertuples():
        od, sd = _parse(r.order_date), _parse(r.ship_date)
        if od is None or sd is None:
            continue
        late = latest is not None and od < latest - dt.timedelta(days=late_days)
        if not late:
            rev = Decimal(repr(r.sales)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
            total, n = out.get(od, (Decimal(0), 0))
            out[od] = (total + rev, n + 1)
        latest = od if latest is None else max(latest, od)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_revenue_is_independent_of_batches_and_restarts(spark, request, folder, scratch):
    base = request.getfixturevalue(folder)
    src = os.path.join(scratch, "src")
    df, pending = _split(base, "store_staging_rows", src, 6, sort="row_id", first=3)
    expected = _expected_daily(df)
    # Run over the first half, stop, then resume once the rest has arrived.
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    schema = spark.read.parquet(os.path.join(base, "store_staging_rows.parquet")).schema
    stream = parquet_stream(spark, src, schema, max_files_per_trigger=1)
    run_daily_revenue(stream, out, ckpt, ranges=11).awaitTermination()
    for path, part in pending:
        pq.write_table(part, path)
    stream = parquet_stream(spark, src, schema, max_files_per_trigger=2)
    run_daily_revenue(stream, out, ckpt, ranges=11).awaitTermination()
    got = {r.order_date: (r.revenue, r.lines) for r in read_daily_revenue(spark, out).collect()}
    assert got == expected
    assert read_late_rows(spark, out) >= 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_staging_ingest_drops_copies_across_batches(spark, request, folder, scratch):
    base = request.getfixturevalue(folder)
    src = os.path.join(scratch, "src")
    df, _ = _split(base, "store_staging_rows", src, 5, sort="row_id")
    schema = spark.read.parquet(os.path.join(base, "store_staging_rows.parquet")).schema
    table, quarantine = os.path.join(scratch, "table"), os.path.join(scratch, "quarantine")
    ckpt = os.path.join(scratch, "ckpt")
    stream = parquet_stream(spark, src, schema, max_files_per_trigger=1)
    run_staging_ingest(stream, table, quarantine, ckpt).awaitTermination()
    # A second run with nothing new changes nothing.
    run_staging_ingest(parquet_stream(spark, src, schema), table, quarantine, ckpt).awaitTermination()
    got = read_ingested(spark, table)
    distinct = df.drop_duplicates("row_id")
    good = distinct[
        distinct.order_date.map(_parse).notna() & distinct.ship_date.map(_parse).notna()
    ]
    assert got.count() == len(good)
    assert got.select("row_id").distinct().count() == len(good)
    assert spark.read.parquet(quarantine).count() == len(distinct) - len(good)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_payment_totals_with_resent_copies(spark, request, folder, scratch):
    base = request.getfixturevalue(folder)
    src = os.path.join(scratch, "src")
    df, paths = _split(base, "shop_payments", src, 4)
    # Re-send the first file's rows in a later file.
    pq.write_table(pq.read_table(paths[0]), os.path.join(src, "part-999.parquet"))
    schema = spark.read.parquet(os.path.join(base, "shop_payments.parquet")).schema
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    stream = parquet_stream(spark, src, schema, max_files_per_trigger=2)
    for h in run_payment_type_totals(stream, out, ckpt):
        h.awaitTermination()
    got = {r.payment_type: r for r in read_payment_type_totals(spark, out).collect()}
    distinct = df.drop_duplicates()
    distinct = distinct.assign(payment_type=distinct.payment_type.fillna("Not Specified"))
    for t, g in distinct.groupby("payment_type"):
        assert got[t].payments == len(g)
        assert got[t].total_value == sum(g.payment_value, Decimal(0))
        assert got[t].orders == g.order_id.nunique()
    assert len(got) == distinct.payment_type.nunique()


def test_a_corrected_row_follows_a_bad_one(spark, sf0001, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    rows = pq.read_table(os.path.join(sf0001, "store_staging_rows.parquet"))
    good = rows.to_pandas().query("ship_date != 'TBD' and ship_date != ''").head(1)
    os.makedirs(src)
    for name, date in (("a", "TBD"), ("b", good.ship_date.iloc[0]), ("c", good.ship_date.iloc[0])):
        part = pa.Table.from_pandas(good.assign(ship_date=date), schema=rows.schema, preserve_index=False)
        pq.write_table(part, os.path.join(src, f"{name}.parquet"))
    schema = spark.read.parquet(src).schema
    stream = parquet_stream(spark, src, schema, max_files_per_trigger=1)
    run_staging_ingest(stream, f"{out}/table", f"{out}/quarantine", f"{out}/ckpt").awaitTermination()
    assert read_ingested(spark, f"{out}/table").count() == read_ingested(spark, f"{out}/quarantine").count() == 1
