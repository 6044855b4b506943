"""Exact balances against fractions, in one run, merged and as a stream."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from fractions import Fraction

from kelp.plans import exact

TX = "name string, amount double"


def test_balances_are_exact_however_they_are_split(spark, scratch_dir):
    r = random.Random(4)
    rows = [("tens", 0.1)] * 10 + [("large", x) for x in (1e16, 1.0, -1e16)] + [("huge", x) for x in (1e308, 1e308, -1e308)]
    rows += [("none", -0.0), ("tiny", 5e-324), ("tiny", 5e-324), ("tiny", -2.3e-308), ("over", 1.7e308), ("over", 1.7e308)]
    rows += [(f"n{k % 9}", math.ldexp(r.uniform(-1, 1), r.choice([0, 3, 60, -60, 900, -1060]))) for k in range(3000)]
    rows += [("powers", s * 2.0 ** k) for k in range(-1074, 1023, 7) for s in (1, -1, 1)]
    want = defaultdict(Fraction)
    for name, amount in rows:
        want[name] += Fraction(amount)
    want = {name: float(total) if name != "over" else math.inf for name, total in want.items()}
    assert (want["tens"], want["large"], want["huge"]) == (1.0, 1.0, 1e308)

    def check(parts):
        got = exact.exact_balances(parts).collect()
        assert {g.name: g.balance for g in got} == want
        assert all(math.copysign(1, g.balance) == 1 for g in got if g.balance == 0)
        assert sum(g["count"] for g in got) == len(rows)

    r.shuffle(rows)
    table = spark.createDataFrame(rows, TX)
    check(exact.exact_parts(table.repartition(7)))
    check(exact.merge_parts(*(exact.exact_parts(spark.createDataFrame(rows[i::3], TX)) for i in range(3))))

    table.repartition(4).write.parquet(f"{scratch_dir}/in")
    stream = spark.readStream.schema(TX).option("maxFilesPerTrigger", "1").parquet(f"{scratch_dir}/in")
    query = (exact.exact_parts(stream).writeStream.outputMode("complete").format("memory").queryName("exact_parts")
             .option("checkpointLocation", f"{scratch_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    check(spark.table("exact_parts"))
