import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import prose, with_conflicting_columns
from underwright.errors import DataError
from underwright.llm import tables
from underwright.llm.warc import read_warc, write_warc
from underwright.sources.tables import create_local_table


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_table(spark, rows, "page_id long, url string, html string")
    )


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_gzip_member(block: bytes, *headers: str, length: int | None = None) -> bytes:
    lines = [
        "WARC/1.0",
        "WARC-Type: resource",
        *headers,
        f"content-length:{length or len(block)}",
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


@pytest.mark.parametrize("broadcast_rows", [0, tables.MAX_BROADCAST_ROWS])
def test_edge_case_rows_round_trip(spark, tmp_path, monkeypatch, broadcast_rows):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", broadcast_rows)
    # Synthetic page whose content mimics WARC record framing.
    warc_like_text = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    long_text = prose(0, 400_000)
    rows = [
        (5, "http://a/", "same"),
        (3, "http://b/", "same"),
        (3, "http://b/", "same"),
        (None, "http://c/", "same"),
    ]
    rows += [
        (1, None, None),
        (2, "", ""),
        (6, "http://d/ x\r\nWARC-Type: y", warc_like_text),
        (7, "http://e/", long_text),
    ]
    rows += [(8, "http://f/", "x" * 3_000_000)]
    output_dir = tmp_path / "with blank"
    assert write_warc(make_pages_df(spark, rows), str(output_dir)) == len(rows)
    records = read_warc(spark, str(output_dir), strict=True).collect()
    assert Counter(
        (
            r.headers.get("page-id"),
            r.url,
            r.headers.get("refers-to-page-id"),
            r.payload.decode(),
            r.payload_digest,
        )
        for r in records
    ) == Counter(
        [
            ("5", "http://a/", "3", "", sha1_base32(b"same")),
            *[("3", "http://b/", None, "same", sha1_base32(b"same"))] * 2,
            (None, "http://c/", "3", "", sha1_base32(b"same")),
            ("1", None, None, "", sha1_base32(b"")),
            ("2", "", "1", "", sha1_base32(b"")),
            (
                "6",
                "http://d/%20x%0D%0AWARC-Type:%20y",
                None,
                warc_like_text,
                sha1_base32(warc_like_text.encode()),
            ),
            ("7", "http://e/", None, long_text, sha1_base32(long_text.encode())),
            ("8", "http://f/", None, "x" * 3_000_000, sha1_base32(b"x" * 3_000_000)),
        ]
    )
    response_ids = {
        r.headers["warc-record-id"] for r in records if r.record_type == "response"
    }
    assert {
        r.headers["warc-refers-to"] for r in records if r.record_type == "revisit"
    } <= response_ids
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Record-ID: ") == len(rows)


def test_reader_reports_corrupt_records_and_continues_unless_strict(spark, tmp_path):
    # Interleave deliberately corrupted records with valid ones.
    valid_member = make_gzip_member(
        b"fine",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(b'fine').hexdigest()}",
        "Note: a\r\n  b",
    )
    corrupt_members = {
        "corrupt gzip member": valid_member[:10] + b"\xff" * 20_000,
        "content length does not frame the record": make_gzip_member(
            b"longer than it says", length=3
        ),
        "block digest differs": make_gzip_member(
            b"changed", f"WARC-Block-Digest: sha1:{sha1_base32(b'original')}"
        ),
        "payload digest differs": make_gzip_member(
            b"changed", f"WARC-Payload-Digest: sha1:{sha1_base32(b'original')}"
        ),
        "no WARC header": gzip.compress(b"something else"),
        "truncated gzip member": valid_member[:-12],
    }
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(valid_member + member for member in corrupt_members.values())
    )
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    records = read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    assert [record.error for record in records] == [
        error for message in corrupt_members for error in (None, message)
    ]
    assert {(bytes(r.payload), r.headers["note"]) for r in records if not r.error} == {
        (b"fine", "a b")
    }
    assert records[1].offset == len(valid_member)
    with pytest.raises(PythonException, match="corrupt gzip member"):
        read_warc(spark, str(tmp_path), strict=True).collect()


def test_writer_accepts_empty_input_and_rejects_non_empty_directory(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path)) == 0
    assert read_warc(spark, str(tmp_path)).collect() == []
    with pytest.raises(DataError, match="not empty"):
        write_warc(make_pages_df(spark, []), str(tmp_path))
