import zlib
from collections import defaultdict

from clinmart.llm.sharding import shard_documents
from tests.llm.corpus import SCHEMA, documents


def test_every_document_once_near_equal_bytes_and_gapless_slots(spark):
    rows = documents(3, 3000)
    # A third of all rows hold one text, made up here to overfill its range.
    rows += [(10_000 + i, "hot text " * 40, None, None, 1, 1, 1, 1) for i in range(1500)]
    got = shard_documents(spark.createDataFrame(rows, SCHEMA), 6).collect()
    want = {d: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t, *_ in rows}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in got} == want and len(got) == len(rows)
    total, slots = defaultdict(int), defaultdict(list)
    for r in got:
        total[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert set(total) == set(range(6))
    largest = max(size for size, _ in want.values())
    assert max(total.values()) - min(total.values()) <= 0.04 * sum(total.values()) / 6 + 2 * largest
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    shards = defaultdict(set)
    texts = {d: t or "" for d, t, *_ in rows}
    for r in got:
        shards[texts[r.doc_id]].add(r.shard)
    assert [t for t, s in shards.items() if len(s) > 1] == ["hot text " * 40]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, "a"), (1, "a")], "doc_id long, text string")
    got = shard_documents(docs, 4).collect()
    assert sorted((r["size"] for r in got)) == [8, 9, 9]
    assert shard_documents(docs.limit(0), 4).count() == 0
