"""Web archives: what is written comes back, and the ZIP reader on its own."""

from __future__ import annotations

import io
import zipfile

from votestar.llm import archives
from votestar.llm.common import shared_folder


class Memory(io.BytesIO):
    def size(self) -> int:
        return len(self.getvalue())


def test_directory_gives_ranges_of_stored_members():
    file = Memory()
    with zipfile.ZipFile(file, "w") as package:
        package.comment = b"a note behind the directory"
        for name in ("one", "two/é"):
            with package.open(zipfile.ZipInfo(name), "w", force_zip64=True) as member:
                member.write(name.encode() * 50)
        package.writestr("packed", b"0" * 500, zipfile.ZIP_DEFLATED)
    members = archives.zip_members(file)
    assert set(members) == {"one", "two/é"}
    for name, (begin, length) in members.items():
        assert file.getvalue()[begin:begin + length] == name.encode() * 50


def test_pages_come_back(spark):
    rows = [(1, "http://a", b"same"), (2, None, b"same"), (3, "http://c d", b""), (4, "x", b""), (5, "y", b"\r\n\r\nodd\0"), (None, "z", b"same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload binary")
    folder = shared_folder(spark, "archives")
    packages = archives.write_archives(archives.with_revisits(pages, "payload"), folder)
    got = {r.page_id: r for r in archives.read_archives(packages, folder).collect()}
    assert len(got) == 6 and {i: r.refers_to for i, r in got.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, None: 2}
    for page, _, payload in rows:
        r = got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), archives.payload_digest(payload))
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == payload
    assert archives.read_archives(archives.write_archives(archives.with_revisits(pages.limit(0), "payload"), folder), folder).count() == 0


def test_many_members_are_found_through_the_wide_directory():
    file = Memory()
    with zipfile.ZipFile(file, "w") as package:
        for i in range(66_000):
            package.writestr(str(i), str(i))
    members = archives.zip_members(file)
    assert len(members) == 66_000
    begin, length = members["65999"]
    assert file.getvalue()[begin:begin + length] == b"65999"


def test_packages_are_read_by_several_tasks(spark):
    pages = spark.range(0, 40, 1, 8).selectExpr("id page_id", "'u' url", "cast(cast(id as string) as binary) payload")
    folder = shared_folder(spark, "archives")
    packages = archives.write_archives(archives.with_revisits(pages, "payload").repartition(8, "page_id"), folder)
    read = archives.read_archives(packages, folder).selectExpr("page_id", "spark_partition_id() task").collect()
    assert packages.count() > 3 and len({r.task for r in read}) > 2 and len(read) == 40
