"""Read corpus tables and build the keys that identify documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources.storage import hadoop_path

SMALL_TABLE_BYTES = 128 * 2**20

DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``. Repartition small tables with few files, since the scan cannot split them."""
    path = f"{folder}/{name}.parquet"
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    file_system, location = hadoop_path(spark, path)
    summary = file_system.getContentSummary(location)
    is_small = (
        summary.getFileCount() < parallelism
        and summary.getLength() <= SMALL_TABLE_BYTES
    )
    return df.repartition(parallelism) if is_small else df


def doc_key(docs: DataFrame) -> Column:
    """Build a non-null join key. Rows share a key when both their id and text match."""
    # Match the stored key's type exactly so that joins need no cast and can reuse an earlier shuffle.
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"])).cast(DOC_KEY_TYPE)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_key`` and ``text`` for every row."""
    return docs.select(doc_key(docs).alias("doc_key"), "text")


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_key`` and the full row, nested in a ``document`` struct to avoid column name collisions."""
    return docs.select(doc_key(docs).alias("doc_key"), F.struct("*").alias("document"))


def join_on_doc_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_key`` to a narrow table of results that covers a sizeable fraction of the corpus.

    The results grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return docs.join(results.hint("shuffle_hash"), "doc_key", how)


def fold(n_folds: int) -> Column:
    """Assign each row a fold: the CRC-32 of its id as a string, modulo ``n_folds``. Null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
