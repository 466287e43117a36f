"""Test WARC format compliance and write/read round trips. All pages are synthetic."""

import struct
from hashlib import sha256

import pytest
import zstandard
from pyspark.errors import PythonException

from fleetdeed.llm.warc import (
    ArchiveConfig,
    build_inventory,
    read_archives,
    write_archives,
)
from tests.llm.corpus import LONG_TEXT, frame, prose
from tests.support import assert_same_rows, collect_rows, collect_sorted_tuples

SCHEMA = "page_id long, url string, html string"
RECORD_LIKE = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n🚜" * 5
PAGES = [
    *(
        (n, f"http://a.example/{n}", f"<html>{prose(n % 150, 40)}</html>")
        for n in range(200)
    ),
    (300, None, None),
    (301, "", ""),
    (302, "http://a.example/é b\r\nWARC-Type: revisit", RECORD_LIKE),
    *[(303, "http://a.example/long", LONG_TEXT)] * 2,
    *((page_id, "http://a.example/99", "é" * 49 + "x") for page_id in (304, 305)),
    *((page_id, "http://a.example/100", "é" * 50) for page_id in (307, None, 306)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    pages = frame(spark, PAGES, SCHEMA, "digest", "original", "size")
    small_file_config = ArchiveConfig(file_bytes=8000, dictionary_bytes=4000)
    return archive_dir, collect_rows(
        write_archives(pages, str(archive_dir), small_file_config)
    )


def test_round_trip_returns_all_pages_and_resolves_revisits(spark, archive):
    def build_expected_row(
        page_id: int | None, _url: str | None, html: str | None
    ) -> dict:
        payload = (html or "").encode()
        original_id = min(
            n for n, _, other_html in PAGES if other_html == html and n is not None
        )
        is_revisit = len(payload) >= 100 and page_id != original_id
        return {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": sha256(payload).hexdigest(),
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": original_id if is_revisit else None,
        }

    records = read_archives(spark, str(archive[0]))
    assert_same_rows(
        build_inventory(records), [build_expected_row(*page) for page in PAGES]
    )
    assert collect_sorted_tuples(
        records.where("page_id IN (300, 302, 307)"), "page_id", "url", "payload"
    ) == [
        (300, "about:blank", b""),
        (
            302,
            "http://a.example/%C3%A9%20b%0D%0AWARC-Type:%20revisit",
            RECORD_LIKE.encode(),
        ),
        (307, "http://a.example/100", b""),
    ]


def test_records_support_random_access_with_offset_and_dictionary(archive):
    archive_dir, index = archive
    assert len(index) == len(PAGES) and len({entry["file"] for entry in index}) > 3
    bytes_with_dict = bytes_without_dict = 0
    for entry in index:
        content = (archive_dir / entry["file"]).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
        compressed = content[entry["offset"] :][: entry["length"]]
        parameters = zstandard.get_frame_parameters(compressed)
        assert magic == 0x184D2A5D and parameters.has_checksum
        assert parameters.dict_id == dictionary.dict_id() != 0

        record = zstandard.ZstdDecompressor(dictionary).decompress(
            compressed, allow_extra_data=False
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        if entry["page_id"] in range(200):
            assert f"WARC-Page-ID: {entry['page_id']}\r\n".encode() in record
            bytes_with_dict += len(compressed)
            bytes_without_dict += len(zstandard.compress(record, 6))
    assert bytes_with_dict < 0.7 * bytes_without_dict


@pytest.mark.parametrize("sample_bytes", [16 << 20, 1_500_000], ids=["whole", "ends"])
def test_dictionary_trained_only_on_large_pages_compresses_boilerplate(
    spark, tmp_path, sample_bytes
):
    pages = [
        (n, "u", prose(-2, 1800) + prose(n, 2200) + prose(-3, 1800)) for n in range(60)
    ]
    assert min(len(html) for *_, html in pages) > 32 << 10
    config = ArchiveConfig(sample_bytes=sample_bytes)
    index = collect_rows(
        write_archives(frame(spark, pages, SCHEMA), str(tmp_path), config)
    )
    bytes_without_dict = sum(
        len(zstandard.compress(html.encode(), config.level)) for *_, html in pages
    )
    assert sum(entry["length"] for entry in index) < 0.6 * bytes_without_dict


def test_reading_truncated_file_raises(spark, archive, tmp_path):
    archive_dir, index = archive
    (tmp_path / "cut.warc.zst").write_bytes(
        (archive_dir / index[0]["file"]).read_bytes()[:-5]
    )
    with pytest.raises(PythonException, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "pages", [[], [(1, None, None)], [(1, "u", LONG_TEXT)]], ids=len
)
def test_handles_too_few_dictionary_samples_and_rejects_existing_output(
    spark, tmp_path, pages
):
    write_archives(frame(spark, pages, SCHEMA), str(tmp_path))
    assert build_inventory(read_archives(spark, str(tmp_path))).count() == len(pages)
    with pytest.raises(FileExistsError):
        write_archives(frame(spark, pages, SCHEMA), str(tmp_path))


def test_archives_without_index_are_not_overwritten(spark, tmp_path):
    existing_file = tmp_path / "part-00000-000.warc.zst"
    existing_file.write_bytes(b"earlier")
    with pytest.raises(FileExistsError):
        write_archives(frame(spark, PAGES, SCHEMA), str(tmp_path))
    assert existing_file.read_bytes() == b"earlier"
