"""Landing of broker records that arrive late, twice and in parts (records made up for the test)."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from kelp.streaming import landing

BROKER = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, seq bigint"


def test_ranges_hold_what_was_added():
    r, first, last, seen = random.Random(1), np.zeros(0, np.int64), np.zeros(0, np.int64), set()
    for _ in range(60):
        new = np.array(sorted(set(r.sample(range(200), r.randint(0, 9))) - seen), np.int64)
        r.shuffle(new)
        first, last = landing.with_offsets(first, last, new)
        seen |= set(new.tolist())
        assert {x for a, b in zip(first, last) for x in range(a, b + 1)} == seen
        assert (first[1:] > last[:-1] + 1).all()
        assert landing.covered(np.arange(200), first, last).tolist() == [x in seen for x in range(200)]


def test_each_record_lands_once(spark, scratch_dir):
    r = random.Random(2)
    ts = dt.datetime(2026, 2, 1)
    rows = [(t, p, o, ts, r.choice([None, b"", b" K "]), r.choice([None, b"", "É\n".encode()]), 1000 * p + o)
            for t in ("lines", "votes") for p in range(3) for o in range(40)]
    r.shuffle(rows)
    parts = [rows[:100] + rows[:20], rows[90:150], rows[150:] + rows[:5]]
    text = [(t, s, p, o, ts, *(x if x is None else x.decode() for x in (k, v))) for t, p, o, ts, k, v, s in rows]
    for part in parts:  # each start goes on where the last one ended
        spark.createDataFrame(part, BROKER).repartition(2).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = spark.readStream.schema(BROKER).option("maxFilesPerTrigger", "1").parquet(f"{scratch_dir}/in")
        landing.start_landing(stream, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
    got = landing.read_landed(spark, f"{scratch_dir}/out").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(text, key=repr)


def test_gaps_between_offsets_make_no_more_states(spark, scratch_dir):
    rows = [("lines", 0, k << 20, dt.datetime(2026, 2, 1), None, b"x", k) for k in range(200)]
    spark.createDataFrame(rows, BROKER).write.parquet(f"{scratch_dir}/in")
    stream = spark.readStream.schema(BROKER).parquet(f"{scratch_dir}/in")
    landing.start_landing(stream, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
    assert landing.read_landed(spark, f"{scratch_dir}/out").count() == 200
    assert 1 < spark.read.format("statestore").load(f"{scratch_dir}/checkpoint").count() <= landing.SHARES
