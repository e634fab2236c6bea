import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedlake.sources.bodies import _Bodies, placed, read_bodies


def test_bodies_are_found_by_their_place(spark, scratch):
    folder = f"{scratch}/files of a day, 100%"
    os.makedirs(folder)
    bodies = {f"{part}-{i}": None if i % 50 == 7 else f"body {part} {i}".encode() * (i % 5) for part in range(3) for i in range(200)}
    for part in range(3):
        some = {k: v for k, v in bodies.items() if k.startswith(f"{part}-")}
        table = pa.table({"name": list(some), "content": pa.array(some.values(), pa.binary())})
        pq.write_table(table, f"{folder}/{part}.parquet", row_group_size=37)
    files = placed(spark.read.parquet(folder), "name")
    wanted = spark.createDataFrame([(n,) for n in bodies if not n.endswith("3")] + [("0-1",), ("absent",)], "name string")
    got = read_bodies(wanted.join(files, "name", "left").withColumn("n", F.length("name"))).collect()
    assert len(got) == wanted.count()
    assert all((None if r.content is None else bytes(r.content)) == bodies.get(r.name) and r.n == len(r.name) for r in got)


def test_a_large_row_group_is_not_read_whole(scratch):
    bodies = [os.urandom(1_000_000) for _ in range(100)]
    pq.write_table(pa.table({"content": pa.array(bodies, pa.binary())}), f"{scratch}/a.parquet", use_dictionary=False, write_batch_size=1)
    before, reader = pa.total_allocated_bytes(), _Bodies("content")
    assert reader.at(f"{scratch}/a.parquet", 0) == bodies[0]
    assert pa.total_allocated_bytes() - before < 60_000_000
    assert reader.at(f"{scratch}/a.parquet", 99) == bodies[99]
