"""Stream jobs on small feed folders built by the tests: restarts, replays and exact results.

The feed files below are made up for the tests.
"""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F
from riskframe.schema import ACCOUNT_COLUMNS
from riskframe.sources.tables import card_accounts
from riskframe.streaming import latest, monitor, totals
from riskframe.streaming.batches import read_batches
from riskframe.streaming.feed import read_feed_stream

HEADER = ",".join(ACCOUNT_COLUMNS)
T0 = dt.datetime(2025, 3, 1)


def _line(account, bill, paid, label, limit="50000"):
    fields = [str(account), limit] + ["1"] * 10 + [bill] + ["0"] * 5 + [paid] + ["0"] * 5 + [label]
    return ",".join(fields)


# Made-up feed files: name -> (lines, minutes after T0 of arrival).
FILES = {
    "credit_chunk_0.csv": ([_line(1, "100", "60000", "1"), _line(2, " 200 ", "50000", "0"), _line(3, "n/a", "50001", "1")], 0),
    "credit_chunk_1.csv": ([_line(4, "1.9", "x", "0"), _line(4, "1.9", "x", "0")], 5),
    "credit_chunk_2.csv": ([], 9),
    "credit_chunk_3.csv": ([_line(1, "300", "70000", "0"), HEADER], 12),
}


def _deliver(folder, names, numbered=False):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        lines, minutes = FILES[name]
        header = ("line_no," if numbered else "") + HEADER
        body = [f"{i},{line}" if numbered else line for i, line in enumerate(lines, start=2)]
        path = os.path.join(folder, name)
        with open(path, "w") as fh:
            fh.write("\n".join([header, *body]) + "\n")
        stamp = (T0 + dt.timedelta(minutes=minutes)).replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (stamp, stamp))


def _arrivals(spark):
    rows = [(i, name, T0 + dt.timedelta(minutes=m)) for i, (name, (_, m)) in enumerate(FILES.items())]
    rows.append((99, "credit_chunk_0.csv", T0 + dt.timedelta(days=2)))
    return spark.createDataFrame(rows, "delivery_id bigint, file_name string, arrived_at timestamp")


def test_monitor_restart_and_replay(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    _deliver(landing, ["credit_chunk_0.csv", "credit_chunk_1.csv"])
    monitor.start_monitor(read_feed_stream(spark, landing, 1), out, ckpt).awaitTermination()
    _deliver(landing, ["credit_chunk_2.csv", "credit_chunk_3.csv"])
    monitor.start_monitor(read_feed_stream(spark, landing, 1), out, ckpt).awaitTermination()
    # Forget the last commit: the restarted query replays that batch, which must replace itself.
    commits = sorted(os.listdir(os.path.join(ckpt, "commits")), key=lambda n: int(n) if n.isdigit() else -1)
    os.remove(os.path.join(ckpt, "commits", commits[-1]))
    os.remove(os.path.join(ckpt, "commits", f".{commits[-1]}.crc"))
    monitor.start_monitor(read_feed_stream(spark, landing, 1), out, ckpt).awaitTermination()

    report = {r["file_name"]: r for r in monitor.monitor_report(spark, out, _arrivals(spark)).collect()}
    assert [report[n]["batch_seq"] for n in FILES] == [1, 2, 3, 4]
    first = report["credit_chunk_0.csv"]
    assert (first["avg_bill_amt1"], first["alert_count"], first["default_count"], first["total_count"]) == (150.0, 2, 2, 3)
    second = report["credit_chunk_1.csv"]
    assert (second["avg_bill_amt1"], second["alert_count"], second["total_count"]) == (1.0, 0, 2)
    empty = report["credit_chunk_2.csv"]
    assert (empty["avg_bill_amt1"], empty["total_count"], empty["default_count"]) == (None, 0, 0)
    last = report["credit_chunk_3.csv"]
    assert (last["total_count"], last["alert_count"], last["avg_bill_amt1"]) == (2, 1, 300.0)

    alerts = sorted((r["ID"], r["PAY_AMT1"]) for r in monitor.alert_table(spark, out).collect())
    assert alerts == [(1, 60000), (1, 70000), (3, 50001)]

    batches = monitor.batch_summary(spark, out).agg(F.sum("total_count"), F.sum("alert_count"), F.count("*")).first()
    assert (batches[0], batches[1], batches[2]) == (7, 3, 4)


def test_latest_accounts_upsert_order_and_replay(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, p) for p in ("landing", "table", "ckpt"))
    _deliver(landing, ["credit_chunk_3.csv"], numbered=True)
    latest.start_latest(read_feed_stream(spark, landing, 1, numbered=True), table, ckpt).awaitTermination()
    # An earlier-arriving file processed later must not override the later file's record.
    _deliver(landing, ["credit_chunk_0.csv", "credit_chunk_1.csv"], numbered=True)
    latest.start_latest(read_feed_stream(spark, landing, 1, numbered=True), table, ckpt).awaitTermination()
    shutil.rmtree(os.path.join(ckpt, "commits"))
    os.makedirs(os.path.join(ckpt, "commits"))
    latest.start_latest(read_feed_stream(spark, landing, 1, numbered=True), table, ckpt).awaitTermination()
    got = {r["ID"]: r for r in latest.latest_table(spark, table, _arrivals(spark)).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1]["file_name"] == "credit_chunk_3.csv" and got[1]["PAY_AMT1"] == 70000
    assert got[4]["line_no"] == 3
    assert latest.compact(spark, table, 100).count() == 5
    assert {r["ID"]: r["PAY_AMT1"] for r in latest.latest_table(spark, table, _arrivals(spark)).collect()} == {
        k: v["PAY_AMT1"] for k, v in got.items()
    }


def test_latest_accounts_of_files_logged_after_the_start(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, p) for p in ("landing", "table", "ckpt"))
    _deliver(landing, ["credit_chunk_0.csv"], numbered=True)
    stream = read_feed_stream(spark, landing, 1, numbered=True)
    query = latest.start_latest(stream, table, ckpt, trigger="1 second")
    query.processAllAvailable()
    _deliver(landing, ["credit_chunk_1.csv"], numbered=True)
    query.processAllAvailable()
    query.stop()
    log = _arrivals(spark)
    early = log.where("file_name = 'credit_chunk_0.csv'")
    assert {r["ID"] for r in latest.latest_table(spark, table, early).collect()} == {1, 2, 3}
    assert {r["ID"] for r in latest.latest_table(spark, table, log).collect()} == {1, 2, 3, 4}


def test_latest_accounts_compact_while_streaming(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, p) for p in ("landing", "table", "ckpt"))
    _deliver(landing, list(FILES), numbered=True)
    stream = read_feed_stream(spark, landing, 1, numbered=True)
    latest.start_latest(stream, table, ckpt, compact_every=2).awaitTermination()
    assert os.path.isdir(os.path.join(table, "base", "v=1")) and os.path.isdir(os.path.join(table, "base", "v=3"))
    # A base holds the batches since the one before; here accounts 1 to 3 with account 4, then account 1 again.
    bases = [spark.read.parquet(os.path.join(table, "base", f"v={n}")) for n in (1, 3)]
    assert [sorted(r["ID"] for r in base.collect()) for base in bases] == [[1, 2, 3, 4], [1]]
    # Replaying the last batch after its compaction writes the same base again.
    latest.compact(spark, table, 3)
    got = {r["ID"]: (r["file_name"], r["PAY_AMT1"]) for r in latest.latest_table(spark, table, _arrivals(spark)).collect()}
    assert got == {1: ("credit_chunk_3.csv", 70000), 2: ("credit_chunk_0.csv", 50000),
                   3: ("credit_chunk_0.csv", 50001), 4: ("credit_chunk_1.csv", None)}


def test_running_totals_continue_from_state_after_restart(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    _deliver(landing, ["credit_chunk_0.csv", "credit_chunk_2.csv"])
    totals.start_file_totals(read_feed_stream(spark, landing, 1), out, ckpt).awaitTermination()
    _deliver(landing, ["credit_chunk_1.csv", "credit_chunk_3.csv"])
    totals.start_file_totals(read_feed_stream(spark, landing, 1), out, ckpt).awaitTermination()
    commits = sorted(os.listdir(os.path.join(ckpt, "commits")), key=lambda n: int(n) if n.isdigit() else -1)
    os.remove(os.path.join(ckpt, "commits", commits[-1]))
    os.remove(os.path.join(ckpt, "commits", f".{commits[-1]}.crc"))
    totals.start_file_totals(read_feed_stream(spark, landing, 1), out, ckpt).awaitTermination()
    # One state store for each core, though the session shuffles into more partitions.
    stores = [name for name in os.listdir(os.path.join(ckpt, "state", "0")) if name.isdigit()]
    assert len(stores) == spark.sparkContext.defaultParallelism < int(spark.conf.get("spark.sql.shuffle.partitions"))
    running = {r["file_name"]: r for r in totals.running_report(spark, out, _arrivals(spark)).collect()}
    assert [running[n]["batch_seq"] for n in FILES] == [1, 2, 3, 4]
    assert [running[n]["cum_total_count"] for n in FILES] == [3, 5, 5, 7]
    assert [running[n]["cum_default_count"] for n in FILES] == [2, 2, 2, 2]
    assert running["credit_chunk_0.csv"]["running_avg_bill_amt1"] == pytest.approx(150.0)
    assert running["credit_chunk_3.csv"]["running_avg_bill_amt1"] == pytest.approx((100 + 200 + 1 + 1 + 300) / 5)


def test_monitor_runs_on_a_timer_until_stopped(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    _deliver(landing, ["credit_chunk_0.csv"])
    query = monitor.start_monitor(read_feed_stream(spark, landing, 1), out, ckpt, trigger="1 second")
    try:
        query.processAllAvailable()
        _deliver(landing, ["credit_chunk_1.csv", "credit_chunk_3.csv"])
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    totals = monitor.merged_file_statistics(spark, out).agg(F.sum("total_count"), F.sum("alert_count")).first()
    assert (totals[0], totals[1]) == (7, 3)


def test_monitor_compaction_keeps_results(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("landing", "out", "ckpt"))
    _deliver(landing, list(FILES))
    monitor.start_monitor(read_feed_stream(spark, landing, 1), out, ckpt, compact_every=2).awaitTermination()
    assert sorted(os.listdir(os.path.join(out, "compacted", "file_stats"))) == ["upto=1", "upto=3"]
    report = {r["file_name"]: tuple(r)[2:] for r in monitor.monitor_report(spark, out, _arrivals(spark)).collect()}
    assert report["credit_chunk_0.csv"] == (150.0, 2, 2, 3)
    assert report["credit_chunk_3.csv"][1:] == (1, 0, 2)
    assert monitor.alert_table(spark, out).count() == 3
    assert monitor.batch_summary(spark, out).count() == 4
    # Replaying the last batch after its compaction rewrites the same rows.
    monitor.compact_monitor(spark, out, 3)
    assert monitor.alert_table(spark, out).count() == 3


def test_monitor_without_alerts_reports_the_same(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _deliver(landing, list(FILES))
    reports = []
    for alerts in (True, False):
        out, ckpt = (os.path.join(scratch, f"{p}-{alerts}") for p in ("out", "ckpt"))
        stream = read_feed_stream(spark, landing, 1)
        monitor.start_monitor(stream, out, ckpt, compact_every=3, alerts=alerts).awaitTermination()
        reports.append(sorted(map(tuple, monitor.monitor_report(spark, out, _arrivals(spark)).collect())))
        assert os.path.isdir(os.path.join(out, "alerts")) == alerts
    assert reports[0] == reports[1]


def test_reading_later_batches_leaves_earlier_folders_alone(spark, scratch):
    path = os.path.join(scratch, "batches")
    numbers = [*range(12), 19, 20, 98, 99, 100, 109, 110, 999, 1000, 12345]
    spark.createDataFrame([(n, n) for n in numbers], "n long, batch_id long").write.partitionBy("batch_id").parquet(path)
    for after in (0, 8, 9, 10, 18, 19, 98, 99, 100, 108, 999, 12344, 12345):
        found = read_batches(spark, path, spark.read.parquet(path).schema, after)
        assert sorted(r["n"] for r in found.collect()) == [n for n in numbers if n > after]
        assert not any("batch_id=0/" in f for f in found.inputFiles())
