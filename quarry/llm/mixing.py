"""Mix sources to target weights by capped water-filling.

Every source is given its weighted share of the corpus. A source whose share
exceeds the allowed number of epochs is clamped there, and the excess is
shared among the others by weight until no share is too large. A share of 2.3
epochs then means every document twice and a seeded 30% of the words once more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm import tables

WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in code-point order, repeating
MAX_EPOCHS = 3.0
CELL_ROWS = 1000           # rows of one source that one group samples together


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sizes: list[float], weights: list[float], max_epochs: float = MAX_EPOCHS,
               total: float | None = None) -> list[float]:
    """Words to take from each source: shares of ``total`` by weight, none above its cap."""
    size, weight = np.asarray(sizes, float), np.asarray(weights, float)
    left = float(size.sum() if total is None else total)
    target = np.zeros(len(size))
    free = size > 0
    while free.any():
        share = left * weight / weight[free].sum()
        over = free & (share > max_epochs * size)
        if not over.any():
            target[free] = share[free]
            break
        target[over] = max_epochs * size[over]
        left -= target[over].sum()
        free &= ~over
    return target.tolist()


def mix_sources(docs: DataFrame, size_col: str = "size", source_col: str = "source",
                id_col: str = "doc_id", weights: tuple = WEIGHTS,
                max_epochs: float = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """All rows and columns of ``docs`` with ``source_size``, ``target`` and ``repetitions``.

    ``repetitions`` says how often the mix takes the document, 0 for not at
    all. Sources weigh ``weights`` in code-point order, repeating, a null
    source last. The driver sees one row per source. Documents of size 0 are
    repeated like small ones; repeated rows are sampled one by one; columns
    with the names of the results are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("source_size", "target", "repetitions")
    found = docs.groupBy(F.col(source_col).alias("name")).agg(
        F.sum(size_col).alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r["name"] is None, r["name"] or ""))
    filled = water_fill([r["size"] for r in found],
                        [weights[i % len(weights)] for i in range(len(found))], max_epochs)
    plan = spark.createDataFrame(
        [(r["name"], int(r["size"]), t, 1 + r["rows"] // CELL_ROWS) for r, t in zip(found, filled)],
        "mix_source string, source_size long, target double, mix_cells long")
    # One row per source: its count is the number of sources, not of documents.
    joined = docs.join(F.broadcast(plan), F.col(source_col).eqNullSafe(F.col("mix_source")))
    luck = F.xxhash64(F.col(id_col), F.lit(seed))
    cells = (joined.withColumn("mix_luck", luck)
             .withColumn("mix_cells", F.pmod(F.xxhash64("mix_luck"), F.col("mix_cells"))))
    schema = T.StructType([*docs.schema, T.StructField("source_size", T.LongType()),
                           T.StructField("target", T.DoubleType()),
                           T.StructField("repetitions", T.IntegerType())])

    def sample(cell: pa.Table) -> pa.Table:
        size = cell[size_col].to_numpy().astype(float)
        whole = cell["source_size"][0].as_py()
        epochs = cell["target"][0].as_py() / whole if whole else 0.0
        times = repetitions(size, cell["mix_luck"].to_numpy(), epochs)
        return cell.select(schema.names[:-1]).append_column("repetitions", pa.array(times, pa.int32()))

    return cells.groupBy("mix_source", "mix_cells").applyInArrow(sample, schema)


def repetitions(size: np.ndarray, luck: np.ndarray, epochs: float) -> np.ndarray:
    """Times to take each document so that the words taken come to ``epochs`` x their sum.

    Documents are visited by size class, large ones first, in seeded order
    within a class; one more copy is taken whenever the words owed so far reach
    half the document. What a large document overshoots, small ones make good.
    """
    whole = int(epochs)
    part = epochs - whole
    times = np.full(len(size), whole, dtype=np.int32)
    order = np.lexsort((luck, -np.floor(2 * np.log2(size + 1))))
    owed = 0.0
    for i in order.tolist():
        owed += part * size[i]
        if part and owed >= size[i] / 2:
            times[i] += 1
            owed -= size[i]
    return times


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row as often as its ``repetitions`` say."""
    return (mixed.where("repetitions > 0")
            .withColumn("repetitions", F.explode(F.sequence(F.lit(1), "repetitions"))))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of all documents takes from each, repeats counted."""
    docs = tables.read(spark, tables_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("repetitions") * F.col("size")).alias("taken"))
