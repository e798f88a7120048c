"""Drop lines that repeat across documents.

A line's key is the line without ASCII white space at both ends, A-Z in lower
case.  A key of at least ``min_length`` characters found in several documents
stays only in the document with the smallest id.

Each key is hashed to 128 bits.  The distinct hashes are cut into shards; a
shard is a minimal perfect hash that indexes arrays of fingerprints, document
counts and smallest ids.  The documents' hashes travel to their shard and probe
these arrays; lines are never joined with lines.  A shard that many lines ask
for is sent to several tasks, by the counts it holds itself, so a line found in
every document loads no single task.

* null and empty texts: one empty line; they stay as the empty text;
* repeated ids count as one document; rows without an id stay as they are;
* the lines that stay keep their order, white space and case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .perfect_hash import Numbering, build
from .storage import stored
from .words import text_runs, utf8

SHARD_KEYS = 1 << 18
#: Bounds the array of copies per shard that every task gets, at 4 bytes each.
MAX_SHARDS = 1 << 20
PROBES_PER_COPY = 1 << 20
SHARD_COLUMNS = "bits binary, sizes array<long>, fingerprints binary, counts binary, firsts binary, probes long"


def line_key(line: bytes, min_length: int) -> bytes | None:
    """The key of a line, or None if it is too short to be compared."""
    key = line.strip().lower()
    return key if len(key) >= min_length and len(key.decode()) >= min_length else None


def _line_hashes(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for texts in text_runs(batch.column(1)):
            hashes, lengths = [], []
            for text in texts:
                keys = {key for line in utf8(text).split(b"\n") if (key := line_key(line, min_length))}
                hashes.extend(map(xxhash.xxh3_128_digest, keys))
                lengths.append(len(keys))
            pairs = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            ids = batch.column(0).slice(row, len(texts)).take(pa.array(np.repeat(np.arange(len(texts)), lengths)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["id", "a", "b"])
            row += len(texts)


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    a, b = (rows[c].to_numpy().astype(np.uint64) for c in ("a", "b"))
    bits, sizes = build(a, b)
    number = Numbering(bits, sizes).of(a, b)
    ordered = np.argsort(number)
    arrays = (b.astype(np.uint32), rows["n"].to_numpy(np.int64), rows["first"].to_numpy(np.int64))
    packed = [x[ordered].tobytes() for x in arrays]
    return pd.DataFrame([[int(rows["shard"].iloc[0]), bits.tobytes(), sizes, *packed, int(rows["n"].sum())]])


def _probe(batches: Iterator[pa.RecordBatch], min_documents: int) -> Iterator[pa.RecordBatch]:
    """Rows come by shard, the shard's own row first: keep its arrays and answer the rows that follow."""
    held = None
    for batch in batches:
        own = np.flatnonzero(batch.column("id").is_null().to_numpy(zero_copy_only=False)).tolist()
        bounds = [*([] if own and own[0] == 0 else [0]), *own, batch.num_rows]
        for start, stop in zip(bounds, bounds[1:]):
            if start in own:
                row = batch.slice(start, 1).to_pylist()[0]
                index = Numbering(np.frombuffer(row["bits"], np.uint8), np.array(row["sizes"], np.int64))
                held = index, *(np.frombuffer(row[c], t) for c, t in (("fingerprints", np.uint32), ("counts", np.int64), ("firsts", np.int64)))
                start += 1
            if start == stop:
                continue
            index, fingerprints, counts, firsts = held
            ids, a, b = (batch.column(c).slice(start, stop - start).to_numpy() for c in ("id", "a", "b"))
            at = index.of(a.astype(np.uint64), b.astype(np.uint64))
            drop = (at >= 0) & (fingerprints[at] == b.astype(np.uint32)) & (counts[at] >= min_documents) & (firsts[at] != ids)
            yield pa.RecordBatch.from_arrays([pa.array(ids[drop]), pa.array(a[drop])], ["id", "a"])


def repeated_lines(df: DataFrame, id: str, text: str, min_length: int, min_documents: int) -> DataFrame:
    """Columns ``id, a``: the hashes of the lines that each document loses."""
    known = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).filter("id IS NOT NULL")
    lines = stored(known.mapInArrow(lambda b: _line_hashes(b, min_length), "id long, a long, b long"), "lines")
    distinct = stored(lines.groupBy("a", "b").agg(F.count("id").alias("n"), F.min("id").alias("first")), "line-counts")
    shard = F.pmod("a", F.lit(max(1, min(MAX_SHARDS, -(-distinct.count() // SHARD_KEYS))))).alias("shard")
    shards = stored(distinct.select(shard, "*").groupBy("shard").applyInPandas(_build_shard, f"shard long, {SHARD_COLUMNS}"), "line-shards")
    copies = shards.select("shard", F.ceil(F.col("probes") / PROBES_PER_COPY).alias("copies"))

    held = shards.join(copies, "shard").select("*", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")).drop("copies")
    asking = lines.select(shard, "*").join(F.broadcast(copies), "shard").withColumn("copy", F.pmod(F.xxhash64("id"), "copies")).drop("copies")
    return (
        held.unionByName(asking, allowMissingColumns=True)
        .repartition("shard", "copy")
        .sortWithinPartitions("shard", "copy", F.col("id").asc_nulls_first())
        .mapInArrow(lambda b: _probe(b, min_documents), "id long, a long")
    )


def dedup_lines(df: DataFrame, id: str = "doc_id", text: str = "text", min_length: int = 10, min_documents: int = 2) -> DataFrame:
    """Replace ``text`` by the lines that stay; add ``n_lines`` (before) and ``n_dropped``."""
    lost = repeated_lines(df, id, text, min_length, min_documents).groupBy(F.col("id").alias("__lost_by")).agg(F.collect_set("a").alias("__lost"))

    @F.arrow_udf("kept string, n_lines long, n_dropped long")
    def without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, hashes in batches:
            row = 0
            for texts in text_runs(column):
                out = []
                for text, gone in zip(texts, hashes.slice(row, len(texts)).to_pylist()):
                    lines, gone = utf8(text).split(b"\n"), set(gone or ())
                    kept = [line for line in lines if not gone or (key := line_key(line, min_length)) is None or _first_half(key) not in gone]
                    out.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
                row += len(texts)
                parts = zip(*out) if out else ((), (), ())
                yield pa.StructArray.from_arrays([pa.array(p, t) for p, t in zip(parts, (pa.string(), pa.int64(), pa.int64()))], ["kept", "n_lines", "n_dropped"])

    joined = df.join(lost, F.col(id).cast("long") == F.col("__lost_by"), "left").withColumn("__done", without(text, "__lost"))
    return joined.withColumns({text: F.col("__done.kept"), "n_lines": F.col("__done.n_lines"), "n_dropped": F.col("__done.n_dropped")}).drop("__lost_by", "__lost", "__done")


def _first_half(key: bytes) -> int:
    return int.from_bytes(xxhash.xxh3_128_digest(key)[:8], "little", signed=True)
