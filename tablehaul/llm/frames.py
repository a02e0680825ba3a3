"""DataFrame helpers shared by the corpus operators."""

import pickle
import string
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    broadcast,
    col,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    shiftright,
    size,
    struct,
    translate,
    xxhash64,
)

from tablehaul.input_size import can_broadcast, estimate_input_bytes
from tablehaul.operators.skew import skew_aware_join
from tablehaul.storage.folders import Folder
from tablehaul.storage.own_files import OwnedFileTracker
from tablehaul.storage.scratch import scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MODEL_BROADCAST_BYTES = 16 << 20
_BITMAP_FILTER_SLOTS = 1 << 19


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back.

    This truncates lineage and gives downstream joins accurate size statistics. The upstream shuffle files are no
    longer needed after the write, so Spark is configured to clean them up immediately.
    """
    return _write_and_reload(rows, scratch_folder(rows.sparkSession, purpose))


@contextmanager
def materialize_temporarily(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the written files on exit. Materialize any derived results before then."""
    folder = scratch_folder(rows.sparkSession, purpose)
    tracker = OwnedFileTracker()
    materialized = _write_and_reload(rows, folder)
    tracker.claim(folder)
    owned_files = tracker.only_own(folder)
    try:
        yield materialized
    finally:
        tracker.remove(owned_files)


def _write_and_reload(rows: DataFrame, folder: Folder) -> DataFrame:
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(folder.uri, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(folder.uri)


def document_key() -> Column:
    """Build the join key for per-document results: a struct of the document id and a hash of its text.

    Unlike the id alone, this key is null-safe and distinguishes different texts that share an id.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def document_sort_key(*tiebreak_cols: str) -> Column:
    """Build a struct that sorts by the ``key`` column (null ids last), then by ``tiebreak_cols``."""
    return struct(isnull("key.doc_id").alias("unnumbered"), "key", *tiebreak_cols)


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Nest each document in a ``row`` struct alongside its ``key`` to avoid name collisions with intermediate columns."""
    return docs.select(document_key().alias("key"), struct("*").alias("row"))


def unwrap_documents(rows: DataFrame, text: Column) -> DataFrame:
    """Restore the columns nested by ``wrap_documents``, replacing the text with ``text``."""
    return rows.select(col("row").withField("text", text).alias("row")).select("row.*")


def join_documents(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to materialized ``results`` on ``key``, broadcasting small results to avoid shuffling the text."""
    return docs.join(
        broadcast(results) if can_broadcast(results) else results, "key", how
    )


def prefilter_by_id(rows: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Prefilter to rows whose ``id`` may be in ``target_ids``, without shuffling them. An exact join must follow.

    Uses a broadcast bitmap of bounded size. False positives increase as it fills, but there are no false negatives.
    """
    slot = pmod(xxhash64(shiftright("id", 6)), _BITMAP_FILTER_SLOTS)
    bit = expr("shiftleft(1L, int(id & 63))")
    bitmap = broadcast(
        target_ids.groupBy(slot.alias("_slot")).agg(bit_or(bit).alias("_bits"))
    )
    return rows.join(
        bitmap,
        (slot == col("_slot")) & (bit.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def join_model(
    rows: DataFrame, model: DataFrame, on: str, spread_by: Sequence[str], how: str
) -> DataFrame:
    """Join word- or character-level corpus rows to a materialized model with one row per key.

    Shuffling this many rows costs far more than the session's broadcast threshold assumes, so models use a
    separate, higher threshold. Larger models fall back to a salted shuffle join.
    """
    if estimate_input_bytes(model) <= _MODEL_BROADCAST_BYTES:
        return rows.join(broadcast(model), on, how)
    return skew_aware_join(rows, model, [on], spread_by, how)


class _PickleByValue:
    """Unpickles as the wrapped object. Needed because broadcasts use plain pickle, which stores classes by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object to executors that may not have this package installed. The caller must bound its size."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sliding_windows(items: Column, width: int) -> Column:
    """Return all windows of ``width`` consecutive array elements as structs with fields "0", "1" and so on."""
    num_windows = greatest(size(items) - width + 1, lit(0))
    return arrays_zip(
        *(
            F.slice(items, offset + 1, num_windows).alias(str(offset))
            for offset in range(width)
        )
    )
