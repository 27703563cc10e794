"""Write web pages to ``.warc.zst`` archives and read archives into a DataFrame of validated records.

Executors stream the files on any filesystem PyArrow supports, so archive size is unbounded. Each record must fit in
memory, so both the writer and the reader reject records larger than ``max_record_bytes`` (1 GiB by default).

A null html is written as an empty payload and a null url as ``about:blank``. Characters that are invalid in a URI are
percent-encoded. Every row produces a record. Rows with the same id and payload as a response are also written as
responses, and null ids sort last. Extra columns are ignored, and empty input produces a folder with no archives.
"""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct, unhex, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedflow.llm import documents, warc_format
from deedflow.llm.batches import Batches, iter_chunks, map_batches
from deedflow.llm.warc_format import MAX_RECORD_BYTES, Record, WarcError
from deedflow.scaling.joins import salted_lookup
from deedflow.sources.files import Folder
from deedflow.sources.scratch import materialize

SUFFIX = ".warc.zst"
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS_SCHEMA = (
    "archive string, offset bigint, fields map<string, string>, payload binary, payload_bytes bigint,"
    " payload_digest string, error string"
)
_BUFFER_BYTES = 2**20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = UNKNOWN_DATE,
    min_revisit_bytes: int = 100,
    level: int = 3,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to a new or empty folder, with one archive per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as a
    response record and the rest as revisit records. Each archive is written to a temporary file and renamed on
    completion, and a retried task overwrites its own archive. The job fails if a record exceeds
    ``max_record_bytes``, including headers.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{target.uri} is not empty")
    payload = documents.utf8("html")
    page_id = col("page_id").cast("bigint").alias("page_id")
    page_key = struct(page_id, xxhash64(payload).alias("payload_hash")).alias("page")
    pages = pages.select(
        page_key,
        col("url").cast("string").cast("binary").alias("url"),
        payload.alias("payload"),
    )
    records = pages.join(
        documents.broadcast_if_small(_find_revisits(pages, min_revisit_bytes)),
        "page",
        "left",
    )

    date = (
        captured_at.replace(tzinfo=captured_at.tzinfo or UTC)
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive,
        folder=target.uri,
        date=date,
        level=level,
        max_bytes=max_record_bytes,
    )
    archives = map_batches(
        records.select("page.page_id", "url", "payload", "original"),
        write_partition,
        "archive string",
    )
    archives.write.format("noop").mode("append").save()
    target.create("_SUCCESS", b"")


def read_archives(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read all archives in a folder into a DataFrame with one row per record.

    The columns are ``archive``, ``offset`` (of the frame), ``record_type``, ``url``, ``page_id``, ``refers_to``,
    ``fields`` (keyed by lowercase name), ``payload``, ``payload_bytes`` and ``payload_digest`` (SHA-256). For revisit
    records, the last two describe the original payload. A record that is invalid or exceeds ``max_record_bytes``
    fails the job in ``strict`` mode; otherwise it is returned as a row with ``error`` set.
    """
    source = Folder(spark, folder)
    paths = [source / name for name in source.names() if name.endswith(SUFFIX)]
    files = spark.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string())})
    ).repartition(max(len(paths), 1))
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))
    read_partition = partial(
        _read_archives, schema=schema, strict=strict, max_bytes=max_record_bytes
    )
    fields = col("fields")
    return map_batches(files, read_partition, _RECORDS_SCHEMA).withColumns(
        {
            "record_type": fields["warc-type"],
            "url": fields["warc-target-uri"],
            "page_id": fields["page-id"].try_cast("bigint"),
            "refers_to": fields["refers-to-page-id"].try_cast("bigint"),
        }
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(page, original)`` for pages with a duplicate payload. Groups by digest to avoid shuffling payloads."""
    digests = pages.where(length("payload") >= min_bytes).select(
        "page", unhex(sha2("payload", 256)).alias("sha")
    )
    digests = materialize(digests)
    originals = digests.groupBy("sha").agg(
        F.min("page.page_id").alias("original"), count("*").alias("copies")
    )
    duplicates = salted_lookup(
        digests,
        originals.where("copies > 1 AND original IS NOT NULL"),
        "sha",
        "inner",
        "page",
    )
    revisits = duplicates.where(~col("page.page_id").eqNullSafe(col("original")))
    return materialize(revisits.select("page", "original").distinct())


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _format_page(
    date: str,
    max_bytes: int,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = hashlib.sha256(payload).hexdigest()
    is_revisit = original is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or b"about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": original,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_format.format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    if len(record := warc_format.format_record(fields, block)) > max_bytes:
        raise WarcError(
            f"the record of page {page_id} holds more than {max_bytes} bytes"
        )
    return record


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a PyArrow filesystem and path. Hadoop leaves paths unescaped, but PyArrow needs them escaped."""
    return fs.FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def _write_archive(
    batches: Batches, folder: str, date: str, level: int, max_bytes: int
) -> Batches:
    pages = (
        page
        for chunk in iter_chunks(batches, _BUFFER_BYTES, "payload")
        for page in chunk.to_pylist()
    )
    records = (_format_page(date, max_bytes, **page) for page in pages)
    samples, sample_bytes = [], 0
    while sample_bytes < _BUFFER_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += len(record)
    if not samples:
        return

    filesystem, path = _resolve_uri(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    filename = f"part-{TaskContext.get().partitionId():06d}{SUFFIX}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        compressor = warc_format.open_archive(stream, samples, level)
        for record in chain(samples, records):
            stream.write(compressor.compress(record))
    filesystem.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch({"archive": [filename]})


def _read_archives(
    batches: Batches, schema: pa.Schema, strict: bool, max_bytes: int
) -> Batches:
    uris = (uri for batch in batches for uri in batch["path"].to_pylist())
    rows, buffered_bytes = [], 0
    for row in (row for uri in uris for row in _read_rows(uri, strict, max_bytes)):
        rows.append(row)
        buffered_bytes += len(row.get("payload") or b"") + 1024
        if buffered_bytes >= 4 * _BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_rows(uri: str, strict: bool, max_bytes: int) -> Iterator[dict]:
    filesystem, path = _resolve_uri(uri)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for offset, result in warc_format.read_archive(stream, max_bytes):
            location = {"archive": uri, "offset": offset}
            if isinstance(result, Record):
                payload_metadata = {
                    "payload_bytes": result.payload_bytes,
                    "payload_digest": result.payload_sha256,
                }
                yield location | payload_metadata | {
                    "fields": result.fields,
                    "payload": result.payload,
                }
            elif strict:
                raise WarcError(f"{uri}, offset {offset}: {result}")
            else:
                yield location | {"error": str(result)}
