"""Write pages to WARC archives, and read archives in splits by verifying the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from a well-formed one embedded in a payload. Each task
therefore reports every candidate in its split with its successor's offset, and only candidates reachable from the
start of the file are accepted. Reachability is computed by pointer jumping: first within each split, then across
splits in O(log n) joins for n splits.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.llm.documents import salted_left_join, body
from feedloom.llm.runtime import MAX_SLICE_BYTES, get_shuffle_partitions, materialize
from feedloom.llm.warc_format import GZIP_WBITS, Split, build_page_record, parse_records
from feedloom.operators.skew import split_by_bloom_filter, with_group_summary
from feedloom.sources.storage import Folder, create_empty_df
from feedloom.sources.task_files import Batches, ensure_package_shipped, write_file

SPLIT_BYTES = 4 << 20
SPLITS_PER_TASK = 32
GZIP_LEVEL = 3
DAMAGED = "damaged"

CANDIDATE_SCHEMA = "path string, offset long, successor long, leap long"
RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, refers_to_record string, page_id long, "
    "url string, date string, payload_bytes long, payload_digest string"
)


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate payloads by digest, turning duplicate pages into revisits with `refers_to` and an empty payload.

    Only pages that match a Bloom filter of revisit ids are joined, so response payloads are rarely shuffled.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"),
        body("url").alias("url"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    digests = materialize(pages.drop("payload"), "page-digests")
    grouped = with_group_summary(
        digests, ["sha1"], ["page_id", "url"], F.min("page_id").alias("refers_to")
    )
    revisits = materialize(
        grouped.where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).hint(
            "rebalance"
        ),
        "revisits",
    )
    join_key = F.struct("page_id", "sha1")
    candidates, non_candidates = split_by_bloom_filter(
        pages, F.col("page_id"), revisits, F.col("page_id")
    )
    unmatched = candidates.join(
        revisits.select(join_key.alias("revisit")),
        join_key == F.col("revisit"),
        "left_anti",
    )
    responses = non_candidates.union(unmatched)
    return responses.unionByName(
        revisits.withColumn("payload", F.lit(b"")), allowMissingColumns=True
    )


def write_archives(
    pages: DataFrame, folder: str, compress: bool = True, date: datetime | None = None
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder and return each file's `path`.

    Among pages with identical payloads, the lowest id is written as a response and the rest as revisits of it. Null
    html becomes an empty payload, null ids sort last, and tied rows are all responses. Each task writes one file
    atomically, and a retried task overwrites it. Empty input produces no files.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    root = target.absolute_path()
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def serialize_records(batches: Batches) -> Iterator[bytes]:
        for batch in batches:
            for page, payload in zip(
                batch.drop_columns("payload").to_pylist(), batch["payload"]
            ):
                record = build_page_record(timestamp, payload=payload.as_py(), **page)
                yield (
                    zlib.compress(record, GZIP_LEVEL, GZIP_WBITS)
                    if compress
                    else record
                )

    def write_archive(batches: Batches) -> Batches:
        records = serialize_records(batches)
        if first := next(records, None):
            path = f"{root}/part-{TaskContext.get().partitionId():06}.warc{'.gz' * compress}"
            write_file(path, chain([first], records))
            yield pa.record_batch({"path": [path]})

    return materialize(
        ensure_package_shipped(deduplicate_pages(pages)).mapInArrow(
            write_archive, "path string"
        ),
        "archive-files",
    )


def _find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset in each candidate's chain that is not itself a candidate."""
    next_idx = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    last_idx = np.where(
        offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
    )
    while not np.array_equal(jump_idx := last_idx[last_idx], last_idx):
        last_idx = jump_idx
    return successors[last_idx]


def _find_candidates(batches: Batches) -> Batches:
    """Yield candidate records. `leap` is where the chain enters a later split, or null if it ends or breaks first."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        split = Split(**row)
        links = [
            (offset, record[0])
            for offset in split.magic_offsets()
            if (record := split.record_at(offset))
        ]
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
        chain_ends = _find_chain_ends(offsets, successors)
        jumps = pa.array(
            chain_ends, mask=(chain_ends < split.end) | (chain_ends >= split.size)
        )
        paths = pa.repeat(row["path"], len(offsets))
        yield pa.record_batch(
            {"path": paths, "offset": offsets, "successor": successors, "leap": jumps}
        )


def _find_split_entry_offsets(
    files: DataFrame, splits: DataFrame, max_splits: int
) -> DataFrame:
    """Return the `offset` where each file's record chain enters each split. Each pass doubles the jump distance."""
    entries = files.select("path", F.lit(0).cast("long").alias("offset"))
    candidates = materialize(
        ensure_package_shipped(splits).mapInArrow(_find_candidates, CANDIDATE_SCHEMA),
        "record-candidates",
    )
    jumps = candidates.where(F.col("leap").isNotNull()).select("path", "offset", "leap")
    jumps = jumps.join(
        entries.union(jumps.select("path", "leap")).distinct(),
        ["path", "offset"],
        "left_semi",
    )
    for _ in range((max_splits - 1).bit_length()):
        jumps = materialize(jumps, "leaps")
        entries = materialize(
            entries.union(
                entries.join(jumps, ["path", "offset"]).select("path", "leap")
            ),
            "entries",
        )
        next_jumps = jumps.withColumnsRenamed({"offset": "via"})
        jumps = (
            jumps.withColumnsRenamed({"leap": "via"})
            .join(next_jumps, ["path", "via"])
            .drop("via")
        )
    return entries


def _read_split_records(path: str, start: int, end: int) -> Iterator[dict]:
    split, offset = Split(path, start, end), start
    while offset < split.end:
        raw_record = split.record_at(offset, keep=True)
        for record in parse_records(raw_record[1]) if raw_record else [None]:
            yield {
                "path": path,
                "offset": offset,
                **(record or {"record_type": DAMAGED}),
            }
        offset = raw_record[0] if raw_record else split.end


def read_archives(
    spark: SparkSession,
    folder: str,
    split_bytes: int = SPLIT_BYTES,
    with_payload: bool = True,
) -> DataFrame:
    """Read a folder's `.warc` and `.warc.gz` files as one `RECORD_SCHEMA` row per record, with optional `payload`.

    The payload is the content block without its HTTP headers, and its digest is the base32 SHA-1 of the bytes read.
    A break in a file's record chain produces one `damaged` row, and nothing after it is trusted. A folder without
    archives returns no rows. `split_bytes` bounds task memory and does not affect the result.
    """
    schema = f"{RECORD_SCHEMA}, payload binary" if with_payload else RECORD_SCHEMA
    if not Folder(spark, folder).exists():
        return create_empty_df(spark, schema)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(folder).select(
        "path", F.ceil(F.col("length") / split_bytes).alias("splits")
    )
    total_splits, max_splits = files.agg(F.sum("splits"), F.max("splits")).first()
    if not total_splits:
        return create_empty_df(spark, schema)
    num_partitions = max(
        min(total_splits, get_shuffle_partitions(files)),
        total_splits // SPLITS_PER_TASK,
    )

    def build_splits(starts: DataFrame) -> DataFrame:
        end = F.col("start") - F.col("start") % split_bytes + split_bytes
        return (
            starts.toDF("path", "start")
            .withColumn("end", end)
            .repartitionByRange(num_partitions, "path", "start")
        )

    files = files.where(F.col("splits") > 0)
    starts = F.explode(
        F.sequence(F.lit(0), (F.col("splits") - 1) * split_bytes, F.lit(split_bytes))
    )
    entries = _find_split_entry_offsets(
        files, build_splits(files.select("path", starts)), max_splits
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_records(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for record in (
            rec
            for batch in batches
            for row in batch.to_pylist()
            for rec in _read_split_records(**row)
        ):
            buffer.append(record)
            buffered_bytes += record.get("payload_bytes", 0) + 512
            if buffered_bytes >= MAX_SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return ensure_package_shipped(build_splits(entries)).mapInArrow(
        read_records, schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads and give each revisit the payload size and digest of the response it refers to.

    `refers_to` is that response's `page_id`. All three columns are null if the response is not in `records`.
    """
    records = materialize(records.drop("payload"), "archive-index")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    metadata = F.struct(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    originals = records.where(~is_revisit).groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    originals = originals.agg(F.min(metadata).alias("facts")).select(
        "refers_to_record", "facts.*"
    )
    revisits = records.where(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = salted_left_join(
        revisits, originals, "refers_to_record", ["path", "offset"]
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)
