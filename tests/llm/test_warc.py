"""Round-trip tests for WARC archives. The pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter

import pyarrow as pa
import pytest

from tallyward.llm import queries, warc
from tallyward.llm.warc_records import Split, encode_record
from tallyward.sources.tables import read_table
from tests.comparing import values
from tests.llm.texts import prose


def make_pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.selectExpr("*", "0 AS payload", "0 AS digest", "0 AS first").coalesce(2)


def digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def resource(record_id: str, block: bytes, *, compressed: bool) -> bytes:
    """Encode a resource record, using gzip level 0 if compressed so that magic bytes in the block stay visible."""
    record = encode_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, compressed=False
    )
    return gzip.compress(record, 0) if compressed else record


def index(spark, df, output_dir, **options) -> Counter:
    warc.write_archives(df, str(output_dir), **options)
    return Counter(
        map(
            tuple,
            warc.build_page_index(warc.read_archives(spark, str(output_dir))).collect(),
        )
    )


@pytest.mark.parametrize("compressed", [False, True])
def test_edge_case_pages_round_trip_and_duplicates_refer_to_smallest_id(
    spark, tmp_path, compressed
):
    long_page = prose(1, 60_000)
    warc_like_page = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    rows = [
        (5, "http://a.example/" + "x" * 50_000, long_page),
        (2, "http://b.example/\r\nPage-ID: 7\r\n\r\né", long_page),
        (3, None, None),
        (4, "", ""),
        (6, "http://c.example/", warc_like_page),
        (6, "http://c.example/", warc_like_page),
        (None, "http://d.example/", warc_like_page),
    ]
    assert index(
        spark, make_pages(spark, rows), tmp_path / "with space", compressed=compressed
    ) == {
        (5, *digest(long_page), "revisit", 2): 1,
        (2, *digest(long_page), "response", None): 1,
        (3, *digest(""), "response", None): 1,
        (4, *digest(""), "revisit", 3): 1,
        (6, *digest(warc_like_page), "response", None): 2,
        (None, *digest(warc_like_page), "revisit", 6): 1,
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    spark, tmp_path, as_if_large
):
    rows = [
        (page_id, "http://a.example/", "big page" if page_id % 2 else "tiny")
        for page_id in range(6)
    ]
    page_index = index(spark, make_pages(spark, rows), tmp_path, min_revisit_bytes=8)
    assert {
        page_id: refers_to
        for page_id, *_, refers_to in page_index
        if refers_to is not None
    } == {3: 1, 5: 1}


@pytest.mark.parametrize("compressed", [False, True])
@pytest.mark.parametrize("split_bytes", [97, 1500])
def test_nested_archives_are_not_parsed_as_records(
    spark, tmp_path, compressed, split_bytes
):
    inner_archive = b"".join(
        resource("inner", b"quoted", compressed=compressed) for _ in range(12)
    )
    # Without its trailing CRLFs, an inner record ends at the same offset as the outer record.
    blocks = {
        f"outer-{n}": [inner_archive, inner_archive[:-4], prose(n, n).encode()][n % 3]
        for n in range(15)
    }
    archive = b"".join(
        resource(record_id, block, compressed=compressed)
        for record_id, block in blocks.items()
    )
    (tmp_path / f"nested.warc{'.gz' * compressed}").write_bytes(archive)
    assert (
        values(
            warc.read_archives(spark, str(tmp_path), split_bytes),
            "record_id",
            "payload",
        )
        == blocks
    )


@pytest.mark.parametrize(
    "lure", [b"WARC/1.1\r\n", b"WARC/1.1\r\nContent-Length: 1\r\n"]
)
def test_bytes_read_scale_linearly_with_incomplete_headers(lure):
    class ByteCountingSplit(Split):
        bytes_read = 0

        def _read(self, offset: int, size: int) -> bytes:
            content = super()._read(offset, size)
            self.bytes_read += len(content)
            return content

    def measure_bytes_read(num_headers: int) -> int:
        archive = resource("outer", lure * num_headers + b"\r\nx", compressed=False)
        split = ByteCountingSplit(
            pa.BufferReader(archive), 0, len(archive), compressed=False
        )
        assert dict(split.candidates())[0] == len(archive)
        return split.bytes_read

    assert measure_bytes_read(8000) < 5 * measure_bytes_read(2000)


def test_reads_all_records_when_incomplete_headers_span_splits(spark, tmp_path):
    incomplete_headers = [
        b"WARC/1.1\r\n" * 90,
        b"WARC/1.1\r\nContent-Length: 1\r\n" * 30 + b"\r\nx",
    ]
    blocks = {f"outer-{n}": incomplete_headers[n % 2] for n in range(4)}
    (tmp_path / "lures.warc").write_bytes(
        b"".join(
            resource(*id_and_block, compressed=False) for id_and_block in blocks.items()
        )
    )
    assert (
        values(warc.read_archives(spark, str(tmp_path), 700), "record_id", "payload")
        == blocks
    )


def test_to_arrow_uri_converts_s3a_scheme_to_s3():
    assert warc.to_arrow_uri("s3a://bucket/crawl/a.warc") == "s3://bucket/crawl/a.warc"
    assert warc.to_arrow_uri("hdfs://host/s3a://a.warc") == "hdfs://host/s3a://a.warc"


@pytest.mark.parametrize("compressed", [False, True])
def test_truncated_record_is_reported_at_its_offset(spark, tmp_path, compressed):
    record = resource("whole", b"x" * 300, compressed=compressed)
    (tmp_path / f"cut.warc{'.gz' * compressed}").write_bytes(record + record[:-30])
    types_by_offset = values(
        warc.read_archives(spark, str(tmp_path), 200), "offset", "record_type"
    )
    assert types_by_offset == {0: "resource", len(record): warc.DAMAGED}


def test_archives_are_standard_gzip_and_never_overwritten(spark, tmp_path):
    df = make_pages(spark, [(1, "http://a.example/", "<p>one</p>")])
    assert [
        row.records for row in warc.write_archives(df, str(tmp_path)).collect()
    ] == [1]
    (archive,) = tmp_path.iterdir()
    content = gzip.decompress(archive.read_bytes())
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert content.endswith(b"Content-Length: 10\r\n\r\n<p>one</p>\r\n\r\n")
    with pytest.raises(FileExistsError):
        warc.write_archives(df, str(tmp_path))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert not index(spark, make_pages(spark, []), tmp_path / "new")


def test_query_round_trips_every_page(spark, sample_dir):
    html_by_page_id = values(read_table(spark, sample_dir, "pages"), "page_id", "html")
    expected = {page_id: digest(html) for page_id, html in html_by_page_id.items()}
    assert (
        values(
            queries.archived_pages(spark, sample_dir),
            "page_id",
            "payload_bytes",
            "payload_digest",
        )
        == expected
    )
