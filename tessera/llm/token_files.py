"""Count the tokens of each document in flat token files that have no index.

A file is a plain run of token ids; a separator id ends each document. Files are
read in blocks, each searched with one vectorised comparison. Documents that cross
blocks are stitched with a running maximum over the blocks of a file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def open_location(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a URI as Spark writes it, such as ``file:/data/x``."""
    scheme, colon, path = uri.partition(":")
    if colon and path.startswith("/") and not path.startswith("//"):
        uri = f"{scheme}://{path}"
    return fs.FileSystem.from_uri(uri)


def document_lengths(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document of the token files in ``folder``: path, document, start, n_tokens, ended.

    ``document`` counts from 0 within its file, ``start`` is its first token, and
    ``n_tokens`` leaves out the separator. Tokens after the last separator are a
    document with ``ended`` false. Two separators in a row enclose an empty document;
    an empty file has none. A byte rest that is shorter than a token is ignored.
    """
    width = np.dtype(dtype).itemsize
    step = max(1, block_bytes // width)
    files = spark.read.format("binaryFile").load(folder).select("path", F.expr(f"length div {width}").alias("tokens")).where("tokens > 0")
    blocks = files.select("path", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(step).cast("long"))).alias("first"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = open_location(row["path"])
                with system.open_input_file(path) as file:
                    data = np.frombuffer(file.read_at(width * min(step, row["tokens"] - row["first"]), width * row["first"]), dtype)
                ends = np.flatnonzero(data == separator) + row["first"]
                yield pa.RecordBatch.from_pylist([row | {"ends": ends}], pa.schema([("path", pa.string()), ("tokens", pa.int64()), ("first", pa.int64()), ("ends", pa.list_(pa.int64()))]))

    # Blocks are small rows that stand for much reading, so they are dealt out evenly.
    found = blocks.repartition("path", "first").mapInArrow(search, "path string, tokens long, first long, ends array<long>")
    before = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "path", "tokens", "first", "ends",
        F.coalesce(F.max(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1)).over(before) + 1, F.lit(0)).alias("open_since"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("earlier"),
    )
    last = F.col("first") + step >= F.col("tokens")
    rest_starts = F.coalesce(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1) + 1, F.col("open_since"))
    marks = F.when(last & (rest_starts < F.col("tokens")), F.concat("ends", F.array("tokens"))).otherwise(F.col("ends"))
    documents = stitched.withColumn("marks", marks).select("*", F.posexplode("marks").alias("at", "end"))
    start = F.when(F.col("at") == 0, F.col("open_since")).otherwise(F.get("marks", F.col("at") - 1) + 1)
    return documents.select("path", (F.col("earlier") + F.col("at")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"), (F.col("end") < F.col("tokens")).alias("ended"))
