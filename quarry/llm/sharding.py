"""Split a corpus into shards of nearly equal bytes by sampled splitters.

A size-weighted sample of record keys gives quantile boundaries that cut the
key space into many ranges, the cells. The key is a hash of the text, so equal
texts lie in one cell. A text copied so often that it overfills a range is taken
out of it and subdivided by record id, so that no task has to number all of its
copies. The exact bytes and rows of every cell are then counted, and the cells
are packed onto the shards, largest first. All cells of one text go to the same
shard, unless that text alone is larger than a shard.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import tables

SAMPLES_PER_CELL = 32   # expected sampled keys behind each boundary
CELLS_PER_SHARD = 64    # at least, so that packing comes out even
CELL_BYTES = 1 << 29    # of text in a cell, about, at most; one task numbers a cell's rows


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus one for its separator; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def sampled_splitters(records: DataFrame, n_shards: int) -> tuple[np.ndarray, pd.Series]:
    """Quantile boundaries of ``key``; and by key, into how many parts each overfull text is cut.

    Records are drawn in proportion to ``size``, ``SAMPLES_PER_CELL`` for each
    cell: 50 million bytes of keys for 100 TB of text. The draw depends on key
    and id alone, so a rerun gives the same boundaries.
    """
    total = records.agg(F.sum("size")).first()[0] or 0
    cells = max(n_shards * CELLS_PER_SHARD, -(-total // CELL_BYTES))
    # What a record weighs in the sample; one of weight 1 or more is always drawn.
    weight = F.col("size") * (cells * SAMPLES_PER_CELL / max(total, 1))
    draw = F.pmod(F.xxhash64("key", "id", F.lit("draw")), F.lit(1 << 40)) / float(1 << 40)
    drawn = records.where(draw < weight).select("key", F.greatest(weight, F.lit(1.0)).alias("weight")).toPandas()
    by_key = drawn.groupby("key")["weight"].sum()  # sorted by key
    if by_key.empty:
        return np.zeros(0, np.int64), pd.Series(dtype=np.int64)
    keys, below = by_key.index.to_numpy(), by_key.cumsum().to_numpy()
    step = below[-1] / cells
    splitters = np.unique(keys[np.searchsorted(below, step * np.arange(1, cells))])
    parts = np.ceil(by_key / step).astype(np.int64)
    return splitters, parts[parts > 1]


def pack_cells(cells: pd.DataFrame, n_shards: int) -> pd.DataFrame:
    """Give every cell its shard and the slot where its rows begin.

    Cells (``cell``, ``text``, ``bytes``, ``rows``) go to the emptiest shard,
    largest first. Those of the same ``text`` go together where they fit a shard.
    """
    share = cells["bytes"].sum() / n_shards
    fits = cells.groupby("text")["bytes"].transform("sum") <= share
    cells = cells.assign(unit=np.where(fits, cells["text"], -1 - cells["cell"]))
    units = cells.groupby("unit", as_index=False)["bytes"].sum().sort_values(["bytes", "unit"], ascending=[False, True])
    load = [(0, shard) for shard in range(n_shards)]
    home = []
    for size in units["bytes"].tolist():
        used, shard = load[0]
        home.append(shard)
        heapq.heapreplace(load, (used + size, shard))
    cells["shard"] = cells["unit"].map(dict(zip(units["unit"], home))).astype(np.int32)
    cells = cells.sort_values("cell")
    cells["first_slot"] = cells.groupby("shard")["rows"].cumsum() - cells["rows"]
    return cells[["cell", "shard", "first_slot"]]


def shard_documents(docs: DataFrame, n_shards: int = 16, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with their ``shard`` and ``slot``.

    Shards are numbered from 0 and hold nearly equal ``record_bytes``; slots
    count a shard's rows from 0 without gaps. Null and empty texts are records
    of one byte; null ids and repeated rows keep one slot each. Equal texts share
    a shard unless they alone are larger than one. Input columns called ``shard`` or ``slot`` are replaced. An empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    record = F.struct(F.xxhash64(text_col).alias("key"), record_bytes(F.col(text_col)).alias("size"),
                      F.xxhash64(F.col(id_col)).alias("id"))
    slim = docs.select(record.alias("r")).select("r.*")
    splitters, parts = sampled_splitters(slim, n_shards)
    common, cuts = parts.index.to_numpy(np.int64), parts.to_numpy()
    # Cells of ranges come first, then those of the texts taken out of them.
    first_cell = len(splitters) + 1 + np.cumsum(cuts) - cuts

    @F.pandas_udf("cell long, text long")
    def cell_of(key: pd.Series, id_hash: pd.Series) -> pd.DataFrame:
        text = np.searchsorted(splitters, key.to_numpy(), side="right")
        cell = text.copy()
        if len(common):
            at = np.minimum(np.searchsorted(common, key.to_numpy()), len(common) - 1)
            own = common[at] == key.to_numpy()
            cell = np.where(own, first_cell[at] + id_hash.to_numpy() % cuts[at], cell)
            text = np.where(own, first_cell[at], text)
        return pd.DataFrame({"cell": cell, "text": text})

    counted = (slim.groupBy(cell_of("key", "id").alias("at"))
               .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
               .select("at.*", "bytes", "rows").toPandas())
    # Three numbers per CELL_BYTES of text, or some thousand rows: 5 MB for 100 TB.
    homes = F.broadcast(spark.createDataFrame(
        pack_cells(counted, n_shards), "cell long, shard int, first_slot long"))
    in_cell = Window.partitionBy("cell").orderBy("key", "id")
    placed = (docs.select(F.struct("*").alias("doc"), record.alias("r")).select("doc", "r.*")
              .withColumn("cell", cell_of("key", "id")["cell"])
              .withColumn("nth", F.row_number().over(in_cell) - 1)
              .join(homes, "cell"))
    return placed.select("doc.*", "shard", (F.col("first_slot") + F.col("nth")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 16 shards of nearly equal bytes."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.col("text")
    return shard_documents(docs, 16).select(
        "doc_id", record_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
