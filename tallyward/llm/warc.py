"""Write web pages to WARC archives and read archives of any size in parallel.

A task that starts in the middle of an archive cannot distinguish a real record from one embedded in a payload.
Each task therefore lists every *candidate* in its split with the offset of its successor, and only candidates
reachable from the start of the file are treated as records. Offset chains are resolved locally within a split,
and by pointer jumping across splits, which takes a logarithmic number of joins.

Tasks open archives through PyArrow's file systems: shared folders, HDFS, S3 and GCS.
"""

import math
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length
from pyspark.sql.pandas.types import from_arrow_schema

from tallyward.functions.expressions import named_columns
from tallyward.llm.frames import with_columns_evaluated_once, task_count
from tallyward.llm.warc_records import Record, Split, base32_sha1, encode_record
from tallyward.operators.relational import broadcast_if_small
from tallyward.sources.filesystem import first_data_file, resolve_path
from tallyward.sources.scratch import materialize

RESPONSE = "response"
REVISIT = "revisit"
DAMAGED = "damaged"
DEFAULT_SPLIT_BYTES = 16 * 1024 * 1024

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_ROWS_PER_BATCH = 256
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    compressed: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return each ``file`` with its ``records`` count.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id is written as a response and the rest as revisits. Null ids sort
    last, and all rows sharing the smallest id are responses. Spaces, control characters and non-ASCII characters
    in a URL are percent-encoded, and a null URL becomes ``about:blank``. The folder must not contain data files.

    Each task writes one archive to a hidden temporary file and renames it on completion, so task retries
    neither duplicate records nor expose partial files.
    """
    spark = pages.sparkSession
    if first_data_file(spark, folder):
        raise FileExistsError(f"{folder} already holds files.")
    filesystem, path = resolve_path(spark, folder)
    filesystem.mkdirs(path)

    page_columns = named_columns(
        page_id="bigint(page_id)",
        url="make_valid_utf8(string(url))",
        payload="binary(coalesce(string(html), ''))",
    )
    hashed_pages = with_columns_evaluated_once(
        pages.select(*page_columns), digest="unhex(sha2(payload, 256))"
    )
    by_digest = hashed_pages.where(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        *named_columns(
            first="min(struct(page_id IS NULL, page_id, url))", pages="count(*)"
        )
    )
    records = hashed_pages.join(
        broadcast_if_small(originals.where("pages > 1")), "digest", "left"
    ).select(
        "page_id",
        "url",
        "payload",
        *named_columns(original="if(first.page_id <=> page_id, NULL, first)"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(
        _write_archive,
        filesystem.makeQualified(path).toUri().toASCIIString(),
        date,
        compressed,
    )
    return materialize(records.mapInArrow(write_fn, "file string, records long"))


def read_archives(
    spark: SparkSession, location: str, split_bytes: int = DEFAULT_SPLIT_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at a location into one row per record.

    Each row has ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``, all header
    ``fields``, the ``payload``, and a ``payload_digest`` computed from the bytes read. If a file's offset chain
    breaks, a ``damaged`` row reports the offset; record boundaries after that point cannot be trusted.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = materialize(
        reader.load(location).select(
            *named_columns(file="_metadata.file_path", size="length")
        )
    )
    total_bytes, max_file_bytes = files.agg(F.sum("size"), F.max("size")).first()
    num_partitions = max(
        task_count(total_bytes or 0, split_bytes), spark.sparkContext.defaultParallelism
    )

    splits = files.selectExpr(
        "file", f"explode(sequence(0L, size - 1, {split_bytes:d}L)) AS offset"
    )
    find_fn = partial(_find_candidates, split_bytes)
    candidates = splits.repartition(num_partitions, "file", "offset").mapInArrow(
        find_fn, "file string, offset long, target long"
    )
    start_offsets = _find_reachable_offsets(
        files.selectExpr("file", "0L AS offset"),
        candidates,
        math.ceil((max_file_bytes or 0) / split_bytes),
    )
    read_fn = partial(_read_records, split_bytes)
    return start_offsets.repartition(num_partitions, "file", "offset").mapInArrow(
        read_fn, from_arrow_schema(_RECORD_SCHEMA)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per response or revisit.

    A revisit inherits the size and digest of the response it references, and ``refers_to`` is that response's
    page id. All three are null if the response is missing.
    """
    derived_columns = named_columns(
        page_id="try_cast(fields['page-id'] AS long)",
        payload_bytes="bigint(length(payload))",
    )
    metadata = materialize(
        records.select(
            "record_type", "record_id", "refers_to", "payload_digest", *derived_columns
        )
    )
    responses = metadata.where(col("record_type") == RESPONSE)
    response_lookup = responses.select(
        *named_columns(refers_to="record_id", original="page_id"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = metadata.where(col("record_type") == REVISIT).select(
        "page_id", "record_type", "refers_to"
    )
    resolved_revisits = revisits.join(
        materialize(response_lookup.distinct()), "refers_to", "left"
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    return responses.select(
        *columns, *named_columns(refers_to="bigint(NULL)")
    ).unionByName(
        resolved_revisits.select(*columns, *named_columns(refers_to="original"))
    )


def to_arrow_uri(location: str) -> str:
    """Convert a Hadoop URI for PyArrow, which only recognises S3 by the ``s3`` scheme."""
    return re.sub("^s3[an]://", "s3://", location)


def _find_reachable_offsets(
    start_offsets: DataFrame, edges: DataFrame, max_chain_length: int
) -> DataFrame:
    """Return every ``file`` and ``offset`` reachable from the start offsets along ``offset`` -> ``target`` edges.

    Uses pointer jumping: each iteration doubles both the known part of the chain and the distance an edge spans.
    """
    reachable = start_offsets
    for _ in range(max(max_chain_length - 1, 0).bit_length()):
        edges = materialize(edges)
        next_offsets = reachable.join(edges, ["file", "offset"]).select(
            "file", *named_columns(offset="target")
        )
        reachable = materialize(reachable.unionByName(next_offsets))
        two_hop_edges = edges.join(
            edges.select("file", *named_columns(target="offset", beyond="target")),
            ["file", "target"],
        )
        edges = two_hop_edges.select("file", "offset", *named_columns(target="beyond"))
    return reachable


def _open_splits(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[tuple[str, int, Split]]:
    """Yield the file URI, file size and a ``Split`` up to the next split boundary for each ``file`` and ``offset``."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = FileSystem.from_uri(to_arrow_uri(row["file"]))
        end = (row["offset"] // split_bytes + 1) * split_bytes
        with filesystem.open_input_file(path) as file:
            yield row["file"], file.size(), Split(
                file, row["offset"], end, compressed=path.endswith(".gz")
            )


def _find_candidates(
    split_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidates whose chain continues into a later split, with the first offset there as ``target``."""
    schema = pa.schema(
        {"file": pa.string(), "offset": pa.int64(), "target": pa.int64()}
    )
    for file_uri, file_size, split in _open_splits(batches, split_bytes):
        targets: dict[int, int] = {}
        for offset, successor in reversed(list(split.candidates())):
            targets[offset] = targets.get(successor, successor)
        outgoing_edges = {
            offset: target
            for offset, target in targets.items()
            if split.end <= target < file_size
        }
        yield pa.record_batch(
            [
                [file_uri] * len(outgoing_edges),
                list(outgoing_edges),
                list(outgoing_edges.values()),
            ],
            schema=schema,
        )


def _read_records(
    split_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_uri, _, split in _open_splits(batches, split_bytes):
        rows, offset = [], split.start
        while offset < split.end:
            record, successor = split.record_at(offset) or (None, split.end)
            rows.append(
                {
                    "file": file_uri,
                    "offset": offset,
                    **(_record_to_row(record) if record else {"record_type": DAMAGED}),
                }
            )
            offset = successor
            if len(rows) == _ROWS_PER_BATCH or offset >= split.end:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows = []


def _record_to_row(record: Record) -> dict[str, object]:
    payload = record.payload
    return {
        "record_type": record.fields.get("warc-type"),
        "record_id": record.fields.get("warc-record-id"),
        "refers_to": record.fields.get("warc-refers-to"),
        "url": record.fields.get("warc-target-uri"),
        "fields": record.fields,
        "payload": payload,
        "payload_digest": base32_sha1(payload),
    }


def _write_archive(
    folder: str, date: str, compressed: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )
    pages = (page for batch_slice in slices for page in batch_slice.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    filesystem, root = FileSystem.from_uri(to_arrow_uri(folder))
    filename = (
        f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' if compressed else ''}"
    )
    temp_path = f"{root}/.{filename}.{uuid.uuid4().hex}"
    record_count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1024 * 1024
    ) as archive:
        for page in chain([first_page], pages):
            archive.write(_encode_page_record(page, date, compressed))
            record_count += 1
    filesystem.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch({"file": [f"{folder}/{filename}"], "records": [record_count]})


def _encode_page_record(page: dict, date: str, compressed: bool) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = base32_sha1(payload)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, digest, date)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original)
        fields["WARC-Refers-To-Date"] = date
    return encode_record(
        fields,
        http_headers if original else http_headers + payload,
        compressed=compressed,
    )


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic record id so that a revisit can reference a response written by another task."""
    capture_key = f"{page['url']} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"
