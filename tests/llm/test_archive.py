import gzip
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, when

from rainshed.llm import equivalent_sql, queries
from rainshed.llm.archive import read_archive, serialize_record, write_archive
from rainshed.llm.warc import (
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    header_field,
    build_page_records,
)
from rainshed.llm.warc_files import read_warc_files, write_warc_files
from tests.comparing import assert_matches_sql, collect_rows, collect_values
from tests.llm.corpora import make_documents_df

CAPTURED_AT = datetime(2025, 3, 1, 12, tzinfo=UTC)
LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic pages. The URL of page 8 attempts a CRLF header injection.
PAGES = [
    (None, LARGE, "http://example.org/none"),
    (1, LARGE, "http://example.org/1"),
    (2, SMALL, "http://example.org/2"),
    (3, SMALL, None),
    (4, None, ""),
    (5, "", "http://example.org/5"),
    (7, LARGE, "http://example.org/7"),
    (7, LARGE, "http://example.org/7"),
    (8, "WARC/1.1\r\n\r\n" * 200_000, "http://example.org/a b\r\nWARC-Type: evil"),
]


def make_page_records(spark, rows):
    pages_df = make_documents_df(spark, rows, "url string").withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    return build_page_records(pages_df, CAPTURED_AT)


def collect_record_bytes(records_df):
    return collect_values(
        records_df.select(serialize_record().alias("record")), "record"
    )


def test_large_duplicate_payloads_become_revisit_records(spark):
    header_names = (
        PAGE_ID,
        "WARC-Type",
        REFERS_TO_PAGE_ID,
        "WARC-Target-URI",
        "WARC-Record-ID",
        "WARC-Refers-To",
    )
    actual = collect_rows(
        make_page_records(spark, PAGES).select(
            *map(header_field, header_names), header_field("WARC-Payload-Digest")
        )
    )
    assert [row[:3] for row in actual] == [
        (None, "revisit", "7"),
        ("1", "revisit", "7"),
        *((page_id, "response", None) for page_id in "2345778"),
    ]
    assert actual[3][3] == actual[4][3] == "about:blank"
    assert actual[8][3] == "http://example.org/a%20b%0D%0AWARC-Type:%20evil"
    assert actual[1][5] == actual[6][4] and len({row[4] for row in actual}) == 8
    assert [row[6] for row in actual] == [
        f"sha1:{sha1((html or '').encode()).hexdigest()}" for _, html, _ in PAGES
    ]


def test_archive_and_warc_round_trips_preserve_record_bytes(spark, tmp_path):
    records_df = make_page_records(spark, PAGES)
    write_archive(records_df, str(tmp_path / "archive"))
    restored_df = read_archive(spark, str(tmp_path / "archive"))
    assert len(pq.read_table(tmp_path / "archive" / "payloads")) == 4
    assert collect_rows(restored_df) == collect_rows(records_df)
    assert write_warc_files(restored_df, str(tmp_path / "50% files")) == len(PAGES)
    assert collect_record_bytes(
        read_warc_files(spark, str(tmp_path / "50% files"))
    ) == collect_record_bytes(records_df)


def test_preserves_exact_headers_of_external_records(spark, tmp_path):
    # Synthetic records with unusual header casing, whitespace and bytes.
    http_block = b"HTTP/1.0 200 OK\nX: \xff\n\n\x00body"
    external_records = [
        b"WARC/1.0\r\ncontent-length:  5\r\nX-Folded: a\r\n b\r\n\r\n\x00body\r\n\r\n",
        b"WARC/1.0\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(http_block), http_block),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(b"".join(external_records))
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, external_records))
    )
    write_archive(
        read_warc_files(spark, str(tmp_path / "in")), str(tmp_path / "archive")
    )
    assert pq.read_table(tmp_path / "archive" / "payloads")["payload"].to_pylist() == [
        b"\x00body"
    ]
    assert collect_record_bytes(
        read_archive(spark, str(tmp_path / "archive"))
    ) == sorted(external_records * 2)

    (tmp_path / "in" / "a.warc").write_bytes(external_records[0][:-6])
    with pytest.raises(Exception, match="cut short"):
        read_warc_files(spark, str(tmp_path / "in")).count()


def test_detects_corrupt_payload(spark, tmp_path):
    write_archive(make_page_records(spark, PAGES[1:2]), str(tmp_path / "sound"))
    spark.read.parquet(str(tmp_path / "sound" / "headers")).write.parquet(
        str(tmp_path / "headers")
    )
    payloads_df = spark.read.parquet(str(tmp_path / "sound" / "payloads"))
    payloads_df.withColumn("payload", lit(b"rotten")).write.parquet(
        str(tmp_path / "payloads")
    )
    with pytest.raises(Exception, match="no intact payload"):
        read_archive(spark, str(tmp_path)).collect()


def test_rejects_digest_mismatch_and_treats_nulls_as_empty(spark, tmp_path):
    records_df = make_page_records(spark, PAGES[1:2])
    with pytest.raises(Exception, match="not the digest"):
        write_archive(
            records_df.withColumn("payload", lit(b"other")), str(tmp_path / "wrong")
        )
    write_archive(
        records_df.select(
            *(
                when(lit(False), records_df[name]).alias(name)
                for name in records_df.columns
            )
        ),
        str(tmp_path),
    )
    assert collect_record_bytes(read_archive(spark, str(tmp_path))) == [b"\r\n\r\n"]


def test_empty_input(spark, tmp_path):
    write_archive(make_page_records(spark, []), str(tmp_path))
    assert collect_rows(read_archive(spark, str(tmp_path))) == []


def test_query_matches_equivalent_sql(spark, small_corpus, tmp_path):
    pages = small_corpus["pages"]
    duplicates = pages[:20].set_column(
        0, "page_id", pa.array([1000 + n if n % 2 else -1 - n for n in range(20)])
    )
    pages = pa.concat_tables([pages, duplicates.cast(pages.schema)])
    pq.write_table(pages, tmp_path / "pages.parquet")
    assert_matches_sql(
        queries.archived_pages(spark, str(tmp_path)),
        equivalent_sql.ARCHIVED_PAGES,
        {"pages": pages},
    )
