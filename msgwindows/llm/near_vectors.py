"""Near copies among embeddings: p-stable hashing finds candidates, exact cosines decide."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import connected_components, lowest_linked, stored, with_component, with_units


def _hashed(vectors: DataFrame, tables: int, projections: int, width: float, seed: int) -> DataFrame:
    """Each vector with a digest of its values and its bucket in every table; both null where it cannot link."""

    def hashes(batches: Iterator) -> Iterator:
        import hashlib

        import numpy as np
        import pyarrow as pa

        planes: dict[int, tuple] = {}
        mixers = np.random.default_rng(seed).integers(1, 1 << 62, projections, np.int64) | 1
        for batch in batches:
            ids, digests, buckets = batch.column("vec_id"), [None] * batch.num_rows, [None] * batch.num_rows
            by_size: dict[int, list] = {}
            for row, vector in enumerate(batch.column("embedding")):
                if vector.is_valid and len(vector) and not vector.values.null_count:
                    by_size.setdefault(len(vector), []).append((row, vector.values.to_numpy(zero_copy_only=False)))
            for size, rows in by_size.items():
                if size not in planes:
                    draw = np.random.default_rng([seed, size])
                    planes[size] = draw.normal(size=(size, tables * projections)), draw.uniform(0, width, tables * projections)
                normals, shifts = planes[size]
                values = np.stack([v for _, v in rows]).astype(np.float64)
                lengths = np.sqrt(np.einsum("ij,ij->i", values, values))
                for at in range(0, len(rows), 4_096):
                    some = slice(at, at + 4_096)
                    with np.errstate(all="ignore"):
                        cells = np.floor((values[some] / lengths[some, None] @ normals + shifts) / width)
                        keys = (np.nan_to_num(cells).astype(np.int64).reshape(-1, tables, projections) * mixers).sum(axis=2) >> 31
                    for (row, raw), length, key in zip(rows[some], lengths[some], keys.astype(np.int32)):
                        if np.isfinite(length) and length > 0:
                            digests[row] = hashlib.blake2b(raw.tobytes(), digest_size=16).digest()
                            buckets[row] = key
            yield pa.RecordBatch.from_arrays([ids, batch.column("embedding"), pa.array(digests, pa.binary()),
                                              pa.array(buckets, pa.list_(pa.int32()))],
                                             ["vec_id", "embedding", "digest", "buckets"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(
        hashes, f"vec_id long, embedding {kind}, digest binary, buckets array<int>")


def _links(least: float):
    """For the vectors of many buckets: how many others each links to, and the smallest of its linked group."""

    def links(rows):
        import numpy as np
        import pandas as pd

        rows = rows.sort_values(["cell", "id"], ignore_index=True)
        cells, ids, copies = (rows[c].to_numpy() for c in ("cell", "id", "copies"))
        own, table, apart = (rows[c].to_numpy() for c in ("own", "table", "apart"))
        ends = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1], [True]]))
        found = []
        for start, end in zip(ends[:-1], ends[1:]):
            if end - start < 2:
                continue
            values = np.stack(rows["embedding"].iloc[start:end].to_list()).astype(np.float64)
            values /= np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]
            a, b = np.nonzero(np.triu(values @ values.T >= least, 1))
            if apart[start]:  # two blocks of a large bucket: pairs within a block have their own cell
                across = own[start + a] != own[start + b]
                a, b = a[across], b[across]
            if not len(a):
                continue
            buckets = np.stack(rows["buckets"].iloc[start:end].to_list())
            first = np.concatenate([(buckets[a[i:i + 50_000]] == buckets[b[i:i + 50_000]]).argmax(axis=1)
                                    for i in range(0, len(a), 50_000)])
            once = first == table[start]  # a pair that shares several buckets counts in the first
            a, b = a[once], b[once]
            n = end - start
            weight = copies[start:end]
            linked = np.bincount(a, weight[b], n) + np.bincount(b, weight[a], n)
            edges = np.split(b, np.flatnonzero(np.diff(a)) + 1) if len(a) else []
            low = lowest_linked(zip(np.unique(a), edges), n)
            some = np.flatnonzero(linked)
            found.append(np.stack([ids[start + some], linked[some].astype(np.int64), ids[start + low[some]]], axis=1))
        return pd.DataFrame(np.concatenate(found) if found else np.empty((0, 3), np.int64), columns=["id", "linked", "root"])

    return links


def near_vectors(vectors: DataFrame, least: float = 0.95, tables: int = 40, projections: int = 20, width: float = 2.5,
                 block: int = 1_024, seed: int = 7) -> DataFrame:
    """``vec_id``, ``n_links`` (others at a cosine of ``least`` or more), ``component_id`` and ``kept`` of every vector.

    ``component_id`` is the smallest ``vec_id`` that links reach, and the vector of that id is
    kept. Vectors (arrays of numbers, any lengths; only equal lengths compare) that are null,
    empty, zero or hold a null or non-finite value link with nothing. ``vec_id`` must be unique;
    other columns are ignored, and an empty table gives no rows.

    Each table's bucket is ``projections`` random projections of the normalized vector, shifted
    and cut at ``width``. With the defaults two vectors at cosine 0.95 meet in one of the tables
    with probability 0.98, at 0.98 with 0.9999. Exact copies collapse first. A bucket of over
    ``block`` vectors is compared block by block, in a cell for each two blocks; links are
    summed where they are found, so pairs are never rows.
    """
    hashed = stored(_hashed(vectors, tables, projections, width, seed), "vectors")
    copies = hashed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    copies = stored(copies, "vectors")
    distinct = hashed.join(copies.select("id", "copies"), F.col("vec_id") == F.col("id")).select("id", "copies", "embedding", "buckets")
    entries = distinct.select("id", F.size("embedding").alias("length"), F.posexplode("buckets").alias("table", "bucket"))
    sizes = entries.groupBy("length", "table", "bucket").count().where("count > 1")
    blocks = F.ceil(F.col("count") / block).cast("int")
    cells = (entries.join(sizes, ["length", "table", "bucket"]).withColumn("own", F.pmod(F.xxhash64("id"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("id", "table", "own", (F.col("own") != F.col("other")).alias("apart"),
                     F.xxhash64("length", "table", "bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))
    cells = stored(cells, "vectors")
    found = stored(with_units(cells, "cell", 20_000).join(distinct, "id").groupBy("unit")
                   .applyInPandas(_links(least), "id long, linked long, root long"), "vectors")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("id").agg(F.sum("linked").alias("linked"))
    groups = with_component(copies.join(linked, "id", "left"), "id", components)
    groups = groups.select("digest", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    result = hashed.select("vec_id", "digest").join(groups, "digest", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
