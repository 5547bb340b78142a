"""Raw response archive: gzipped JSON Lines, one line per response, from which records can always be rebuilt.

    <folder>/batch=<name>/shards=<n>/shard=<hash of source and run>/part-*.json.gz

Partitioning by run would create millions of small files, so runs are hashed into shards instead. A run
lookup reads a single partition of its batch, and a very large run is still split across many files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions import http
from feedloom.model import REQUEST_KEY, RUN_KEY
from feedloom.sources.schemas import HEADERS_TYPE
from feedloom.sources.storage import JSON_OPTIONS, Folder, create_empty_df

LINE_SCHEMA = """
    source string, run_id string, seq int, ingestion_date date, context string,
    request struct<method:string,url:string>,
    response struct<status:int,headers:map<string,string>,fetched_at:timestamp,elapsed_ms:int,attempts:int,
                    body_bytes:bigint,body_sha256:string>,
    body_encoding string, body string, batch string, shards int, shard int"""

# File glob for an external archive with one folder per run, and the regex that extracts the run from each path.
RUN_FILES_GLOB = "*/ingestion_date=*/run_id=*/*.jsonl.gz"
RUN_PATH_PATTERN = r"([^/]+)/ingestion_date=([^/]+)/run_id=([^/]+)/[^/]+\z"

# gzip is not splittable, so file length determines the size of each read task.
LINES_PER_FILE = 10_000


def _shard_id(source: Column | str, run_id: Column | str, num_shards: Column) -> Column:
    return F.pmod(F.xxhash64(source, run_id), num_shards).cast("int")


def to_archived_responses(lines_df: DataFrame) -> DataFrame:
    """Convert `LINE_SCHEMA` rows to the `archived_responses` schema, plus the `batch` column."""
    headers = F.map_entries("response.headers").cast(HEADERS_TYPE).alias("headers")
    meta_cols = [
        f"response.{name}"
        for name in (
            "fetched_at",
            "elapsed_ms",
            "attempts",
            "body_bytes",
            "body_sha256",
        )
    ]
    request_cols = [*REQUEST_KEY, "ingestion_date", "request.url", "context"]
    return lines_df.select(
        *request_cols,
        "response.status",
        headers,
        *meta_cols,
        "body_encoding",
        "body",
        "batch",
    )


class Archive:
    """Sharded store of raw responses. Reads return the `archived_responses` columns plus `batch`."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.shards = int(folder.spark.conf.get("spark.sql.shuffle.partitions"))

    def location(self, batch: str) -> Column:
        """Return the relative partition path where `write` stores each row's run."""
        return F.format_string(
            f"batch={batch}/shards={self.shards}/shard=%d",
            _shard_id(*RUN_KEY, F.lit(self.shards)),
        )

    def write(self, batch: str, attempts_df: DataFrame) -> None:
        """Archive fetch log rows that have an `ingestion_date` and a `place` (position within the run).

        `place` is stored as `seq`. Rows logged more than once are deduplicated.
        """
        body = http.body_or_empty("body")
        encoding = http.body_encoding(body)
        new_cols = {
            "context": F.struct(
                F.col("page_cursor").alias("cursor"), "feed", F.col("seq").alias("page")
            ),
            "attempts": F.col("attempt"),
            "body_bytes": F.octet_length(body),
            "body_sha256": F.sha2(body, 256),
            "body_encoding": encoding,
            "body": http.encode_body(body, encoding),
        }
        self._write_lines(
            batch,
            self._by_shard(attempts_df.withColumn("seq", F.col("place"))).withColumns(
                new_cols
            ),
        )

    def write_responses(self, batch: str, responses_df: DataFrame) -> None:
        """Archive `archived_responses` rows as is, preserving their recorded hashes."""
        self._write_lines(
            batch,
            self._by_shard(responses_df).withColumn(
                "context", F.try_parse_json("context")
            ),
        )

    def _by_shard(self, df: DataFrame) -> DataFrame:
        """Repartition to one task per shard and deduplicate. Runs longer than one file roll over to the next task."""
        shard = _shard_id(*RUN_KEY, F.lit(self.shards))
        task = F.pmod(
            shard + F.floor(F.col("seq") / LINES_PER_FILE), F.lit(self.shards)
        ).cast("int")
        partitioned_df = df.withColumns({"shard": shard, "task": task}).repartitionById(
            self.shards, "task"
        )
        return partitioned_df.dropDuplicates(["shard", *REQUEST_KEY, "task"])

    def _write_lines(self, batch: str, responses_df: DataFrame) -> None:
        meta_cols = (
            "fetched_at",
            "elapsed_ms",
            "attempts",
            "body_bytes",
            "body_sha256",
        )
        lines_df = responses_df.select(
            *REQUEST_KEY,
            "ingestion_date",
            "context",
            F.struct(F.lit("GET").alias("method"), "url").alias("request"),
            F.struct(
                "status",
                http.select_archived_headers("headers").alias("headers"),
                *meta_cols,
            ).alias("response"),
            "body_encoding",
            "body",
            "shard",
        )
        writer = lines_df.write.options(
            compression="gzip", ignoreNullFields="false", **JSON_OPTIONS
        )
        writer = writer.option("maxRecordsPerFile", LINES_PER_FILE).partitionBy("shard")
        writer.json(f"{self.folder.path}/batch={batch}/shards={self.shards}")

    def read(self, locations: Sequence[str]) -> DataFrame:
        """Read all responses under the given partition paths, each a `location` value or "batch=<name>"."""
        if not locations:
            return to_archived_responses(
                create_empty_df(self.folder.spark, LINE_SCHEMA)
            )
        reader = self.folder.spark.read.schema(LINE_SCHEMA).options(
            basePath=self.folder.path, **JSON_OPTIONS
        )
        return to_archived_responses(
            reader.json([f"{self.folder.path}/{location}" for location in locations])
        )

    def find(self, batch: str, source: str, run_id: str) -> DataFrame:
        """Return the responses for one run, scanning only its shard."""
        in_shard = F.col("shard") == _shard_id(
            F.lit(source), F.lit(run_id), F.col("shards")
        )
        return self.read([f"batch={batch}"]).filter(
            in_shard & (F.col("source") == source) & (F.col("run_id") == run_id)
        )


def read_run_folders(folder: Folder) -> DataFrame:
    """Read an archive laid out as `<source>/ingestion_date=<date>/run_id=<run>/*.jsonl.gz` into `archived_responses`.

    Lines use the same format as `Archive`, but the run is identified only by the file path.
    """
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    source, date, run_id = (
        F.regexp_extract(path, RUN_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    reader = folder.spark.read.schema(LINE_SCHEMA).options(
        lineSep="\n", timeZone="UTC", recursiveFileLookup="true"
    )
    lines_df = reader.json(f"{folder.path}/{RUN_FILES_GLOB}")
    keyed_df = lines_df.withColumns(
        {"source": source, "ingestion_date": date.cast("date"), "run_id": run_id}
    )
    return to_archived_responses(keyed_df).drop("batch")
